"""Enrich stored notices with English translations and lots from attached documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.operators.cells import Headers, concat_table_pages, extract_table_lots
from tenderspark.operators.conform import union_sources
from tenderspark.operators.document_lots import (
    DETAIL_HEADERS,
    LOT_ORIGINS,
    attach_lots,
    find_new_document_lots,
)
from tenderspark.operators.translate import (
    LOT_TEXTS,
    NOTICE_TEXTS,
    fill_english,
    translation_outcomes,
)
from tenderspark.sources.tables import Tables
from tenderspark.storage import materialize

TRANSLATION_LOG_SCHEMA = schemas.record(
    (schemas.STRING, "row_key main_language field_name source_text status")
)
BACKLOG_SCHEMA = schemas.record(
    (schemas.STRING, "main_language source_text"), (schemas.BIGINT, "occurrences")
)
LINKS_SCHEMA = schemas.select_fields(LOT_ORIGINS, "attachment_id", "doc_id")


def apply_stored_translations(tables: Tables) -> Tables:
    """Populate English titles, descriptions and lot titles from stored translations.

    ``translation_log`` records the outcome for each field. ``backlog`` lists texts with no translation
    yet, which a later run fills in once they have been translated. Returns the updated tables.
    """
    tender = tables.notices.tender
    lots = tables.notices.lot_details
    translated_notices = fill_english(tender, tables.lookups, NOTICE_TEXTS)
    lots_with_language = lots.join(
        tender.select("posting_id", "main_language"), "posting_id", "left"
    )
    translated_lots = fill_english(lots_with_language, tables.lookups, LOT_TEXTS)
    translation_log = union_sources(
        translation_outcomes(translated_notices, "posting_id", NOTICE_TEXTS),
        translation_outcomes(translated_lots, "lot_id", LOT_TEXTS),
    )
    with tables.change() as batch:
        updated_tables = {
            "tender": translated_notices.selectExpr(*tender.columns),
            "lot_details": translated_lots.selectExpr(*lots.columns),
        }
        missing_translations = batch.write_all(
            updated_tables | {"translation_log": translation_log}
        )["translation_log"].filter("status = 'missed'")
        batch.write(
            "backlog",
            missing_translations.groupBy("main_language", "source_text").agg(
                F.count("*").alias("occurrences")
            ),
        )
    return tables.refreshed()


def attach_document_lots(
    tables: Tables, links: DataFrame, headers: Headers = DETAIL_HEADERS
) -> Tables:
    """Add lots from attached documents to stored notices, using ``links`` to map ``attachment_id`` to ``doc_id``.

    ``document_lots`` records the provenance of each new lot, and ``documents_without_lots`` lists the
    links that produced no lots. Reruns are idempotent. Returns the updated tables.
    """
    rows = materialize(concat_table_pages(tables.read("table_cells")))
    lots = materialize(extract_table_lots(rows, tables.lookups, headers))
    links = links.select(*LINKS_SCHEMA.names).distinct()
    new_lots = find_new_document_lots(tables.notices, links, lots)
    updated_tables = attach_lots(tables.notices, new_lots)
    with tables.change() as batch:
        batch.write_all(
            {
                "tender": updated_tables.tender,
                "lot_details": updated_tables.lot_details,
                "document_lots": new_lots.select(*LOT_ORIGINS.names),
                "documents_without_lots": links.join(
                    lots.select("doc_id").distinct(), "doc_id", "left_anti"
                ),
            }
        )
    return tables.refreshed()
