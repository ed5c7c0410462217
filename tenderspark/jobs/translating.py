"""Process the backlog of untranslated texts."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tenderspark.operators.lookups import Lookups
from tenderspark.operators.translate import add_translations
from tenderspark.sinks.journal import Journal

# A model or service that takes a source language and texts, and returns English translations (None where unavailable).
Translator = Callable[[str, list[str]], Sequence[str | None]]


def translate_backlog(
    backlog_df: DataFrame,
    lookups: Lookups,
    folder: str,
    translator: Translator,
    batch_size: int = 100,
) -> DataFrame:
    """Translate the backlog on the executors and write a new version of ``lookups`` that includes the results.

    Texts that cannot be translated are not added, so they remain in the backlog. Return the ``translations`` table.
    """

    def translate_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for language, group_pdf in pdf.groupby("main_language"):
                for start in range(0, len(group_pdf), batch_size):
                    batch_pdf = group_pdf.iloc[start : start + batch_size]
                    yield batch_pdf.assign(
                        english=list(
                            translator(language, batch_pdf["source_text"].tolist())
                        )
                    )

    schema = "main_language string, source_text string, english string"
    translated_df = backlog_df.select("main_language", "source_text").mapInPandas(
        translate_partition, schema
    )
    with Journal(backlog_df.sparkSession, folder).new_batch() as batch:
        translations_df = batch.write("translations", translated_df)
        batch.write("lookups", add_translations(lookups, translations_df))
    return translations_df
