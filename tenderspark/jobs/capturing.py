"""Build notices from crawler output: portal pages, scraped rows and tables in attached documents."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.csv import format_csv_record
from tenderspark.functions.text import cleaned
from tenderspark.operators import capture
from tenderspark.operators.audit import select_backfill
from tenderspark.operators.cells import concat_table_pages
from tenderspark.operators.cpv import enrich_cpvs, unmapped_categories
from tenderspark.operators.crawl_runs import add_identifier, with_identity
from tenderspark.operators.dates import PUBLISH_DATE, normalize_dates
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.normalize import Step, normalize_source, build_scraped_text
from tenderspark.operators.profiles import with_profile
from tenderspark.operators.projection import spread
from tenderspark.operators.translate import translate_columns
from tenderspark.sinks.batches import write_notice_files
from tenderspark.sinks.files import Framing, write_files
from tenderspark.sinks.journal import Journal
from tenderspark.sources.pages import extract_listing_rows
from tenderspark.storage import run_in_parallel

CAPTURED_NOTICES_SCHEMA = schemas.concat_schemas(capture.ORIGIN, schemas.NOTICE)
FIELD_ERRORS_SCHEMA = schemas.record(
    (schemas.STRING, "script_name field"),
    (schemas.BIGINT, "page_id"),
    (schemas.INT, "position"),
)
AUDIT_FIELDS = (
    "script_name notice_no notice_type local_title publish_date notice_deadline notice_url crawled_at main_language"
).split()
RECOVERED_FIELDS = "script_name notice_no local_title notice_url publish_date notice_type crawled_at".split()
FEED_FIELDS = ("identifier", "main_language", "notice_title", "notice_text")


def listed_rows(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Extract rows from flat listing pages, join their source profile and map their cells to field names."""
    return capture.name_cells(
        with_profile(extract_listing_rows(spread(pages)), profiles)
    )


def capture_notices(
    pages: DataFrame,
    profiles: DataFrame,
    lookups: Lookups,
    folder: str,
    run_time: datetime,
    source: str | None = None,
) -> DataFrame:
    """Extract fresh notices from crawled pages, optionally filtered by ``source``, and write them as notice files.

    Delivered notices are tracked in the ``notices`` table so that reruns are idempotent. Fields that
    fail to parse are logged to ``field_errors``. Returns all notices captured so far.
    """
    journal = Journal(pages.sparkSession, folder)
    listings = pages if source is None else pages.filter(F.col("script_name") == source)
    fresh_notices = capture.fresh_notices(
        capture.read_listed_notices(listed_rows(listings, profiles), lookups)
    )
    undelivered_notices = fresh_notices.join(
        journal.read_all("notices", CAPTURED_NOTICES_SCHEMA), "identifier", "left_anti"
    )
    enriched_notices = capture.complete_from_details(
        undelivered_notices, pages, profiles, lookups
    )
    provenance_columns = {
        "received": "crawled_at",
        "input_id": "page_id",
        "position": "position",
    }
    with journal.new_batch() as batch:
        notices = batch.write(
            "notices",
            capture.ready_to_land(
                enriched_notices, lookups, "portal", **provenance_columns
            ),
        )
        errors = notices.withColumn("field", F.explode("field_errors")).select(
            *FIELD_ERRORS_SCHEMA.names
        )
        run_in_parallel(
            journal.spark,
            lambda: write_notice_files(
                notices, batch.file_folder("files"), ["page_id", "position"], run_time
            ),
            lambda: batch.write("field_errors", errors),
        )
    return journal.read_all("notices", CAPTURED_NOTICES_SCHEMA)


def capture_audit(
    pages: DataFrame,
    profiles: DataFrame,
    lookups: Lookups,
    folder: str,
    run_time: datetime,
) -> DataFrame:
    """Write audit files for older notices that are still listed on portals, and return the audit rows."""
    older_notices = capture.older_notices(
        capture.read_listed_notices(listed_rows(pages, profiles), lookups)
    )
    with Journal(pages.sparkSession, folder).new_batch() as batch:
        audit_rows = batch.write(
            "audit_rows", older_notices.select("page_id", "position", *AUDIT_FIELDS)
        )
        write_notice_files(
            audit_rows, batch.file_folder("files"), ["page_id", "position"], run_time
        )
    return audit_rows


def normalize_rows(
    scraped_rows: DataFrame,
    profiles: DataFrame,
    lookups: Lookups,
    folder: str,
    extra_steps: Mapping[str, Step] | None = None,
) -> DataFrame:
    """Normalize distinct scraped rows into nested notices, then overwrite and return the ``notices`` table."""
    with Journal(scraped_rows.sparkSession, folder).new_batch() as batch:
        return batch.write(
            "notices",
            normalize_source(
                with_profile(scraped_rows, profiles), lookups, extra_steps
            ),
        )


def normalize_with_cpvs(
    scraped_rows: DataFrame, profiles: DataFrame, lookups: Lookups, folder: str
) -> DataFrame:
    """Normalize rows as in :func:`normalize_rows` and add CPV codes derived from categories and keywords.

    Categories missing from the crosswalk are written to the ``unmapped_categories`` table.
    """
    notices = enrich_cpvs(
        normalize_source(with_profile(scraped_rows, profiles), lookups),
        scraped_rows,
        lookups,
    )
    with Journal(scraped_rows.sparkSession, folder).new_batch() as batch:
        written_notices = batch.write("notices", notices)
        batch.write(
            "unmapped_categories", unmapped_categories(written_notices, lookups)
        )
    return written_notices


def backfill_notices(
    scraped_rows: DataFrame,
    missing_notices: DataFrame,
    profiles: DataFrame,
    lookups: Lookups,
    folder: str,
    run_time: datetime,
) -> DataFrame:
    """Rebuild notices that an audit found missing from scraped rows, regardless of age, and write notice files."""
    backfill_rows = with_identity(
        with_profile(select_backfill(scraped_rows, missing_notices), profiles)
    )
    text_columns = {
        "local_title": cleaned("title"),
        "notice_text": build_scraped_text(),
    }
    normalized_rows = normalize_dates(
        add_identifier(backfill_rows), lookups, PUBLISH_DATE
    ).select("*", "profile.main_language")
    translated_rows = translate_columns(
        normalized_rows.withColumns(text_columns),
        lookups,
        {"notice_title": "local_title"},
    )
    with Journal(scraped_rows.sparkSession, folder).new_batch() as batch:
        notices = batch.write(
            "notices", translated_rows.select("row_id", *RECOVERED_FIELDS, *FEED_FIELDS)
        )
        write_notice_files(notices, batch.file_folder("files"), ["row_id"], run_time)
    return notices


def save_document_tables(cells: DataFrame, folder: str) -> DataFrame:
    """Rebuild each document's table, stream it to ``<doc_id>.csv`` with a header row, and return the rows."""
    with Journal(cells.sparkSession, folder).new_batch() as batch:
        rows = batch.write("table_rows", concat_table_pages(cells))
        file_name = F.format_string("%d.csv", "doc_id")
        lines = rows.select(file_name, "row_index", format_csv_record("cells")).toDF(
            "path", "row_index", "content"
        )
        write_files(
            lines,
            batch.file_folder("csv"),
            Framing(separator=b"\r\n", closing=b"\r\n"),
            ["row_index"],
        )
    return rows
