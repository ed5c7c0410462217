"""Helpers for building document join keys and applying operator results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.functions.arrays import let
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join


def sanitize_text(docs: DataFrame) -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(docs["text"], F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build the join key between documents and findings. The text hash disambiguates null or duplicate ids."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), sanitize_text(docs).alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join ``key`` and the sanitized ``text``."""
    return docs.select(
        document_key(docs).alias("key"), sanitize_text(docs).alias("text")
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` on ``key``, returning ``doc_id`` and the finding columns (null if unmatched)."""
    joined = skew_safe_join(
        docs.select(document_key(docs).alias("key")), findings, ["key"]
    )
    return joined.select("key.doc_id", *findings.drop("key").columns)


def keep_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose ``key`` is in ``keys``. Small key sets are broadcast to avoid a shuffle."""
    return _filter_by_keys(docs, keys, "left_semi")


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``keys``. Small key sets are broadcast to avoid a shuffle."""
    return _filter_by_keys(docs, keys, "left_anti")


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return (
        _pack_rows(docs)
        .join(broadcast_if_result_small(keys.select("key")), "key", how)
        .select("doc.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with operator columns."""
    return docs.select(document_key(docs).alias("key"), F.struct("*").alias("doc"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, end)`` rows into a sorted ``spans`` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(
            "key", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace byte spans in the text. Spans must be sorted and non-overlapping; a null array is treated as empty."""

    def apply_replacements(text_bytes: Column) -> Column:
        def get_preceding_text(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.substr(text_bytes, start + 1, span["start"] - start).cast("string")

        segments = F.transform(
            spans,
            lambda span, index: F.concat(
                get_preceding_text(span, index), replacement(span)
            ),
        )
        return F.concat_ws(
            "",
            segments,
            F.substr(text_bytes, F.element_at(spans, -1)["end"] + 1).cast("string"),
        )

    return F.when(
        F.array_size(spans) > 0, let(text.cast("binary"), apply_replacements)
    ).otherwise(text)


def replace_document_spans(
    docs: DataFrame, spans: DataFrame, replacement: Callable[[Column], Column]
) -> DataFrame:
    """Replace each document's byte ``spans``, joined on ``key``. Documents without spans are unchanged."""
    joined = skew_safe_join(_pack_rows(docs), broadcast_if_result_small(spans), ["key"])
    text = F.col("doc.text")
    replaced_text = replace_spans(F.make_valid_utf8(text), F.col("spans"), replacement)
    updated_doc = F.col("doc").withField(
        "text", F.when(F.isnull("spans"), text).otherwise(replaced_text)
    )
    return joined.select(updated_doc.alias("doc")).select("doc.*")
