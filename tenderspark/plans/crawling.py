"""Queries that parse saved portal pages and filter crawl runs down to new notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.functions.urls import resolve_link
from tenderspark.jobs import capturing
from tenderspark.operators import crawl_runs, dates
from tenderspark.operators.profiles import get_publish_threshold, with_profile
from tenderspark.operators.projection import explode_numbered, spread
from tenderspark.plans import RUN_TIME
from tenderspark.sinks.batches import CAPTURE_FILE_SIZE
from tenderspark.sources import pages
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder


def capture_portal_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Capture recent, deduplicated notices from the saved pages of every portal."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "captured")
    notices = capturing.capture_notices(
        tables.read("portal_pages"),
        tables.profiles,
        tables.lookups,
        output_dir,
        RUN_TIME,
    )
    return notices.selectExpr(
        "page_id",
        "position",
        "script_name",
        "notice_no",
        "local_title",
        "customer_details[0].org_name AS buyer_name",
        "publish_date",
        "notice_deadline",
        "notice_url",
        "notice_type",
        "currency",
        "type_of_procedure",
        "size(attachments) AS attachments",
    )


def capture_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Capture older notices that portals still list, for reconciliation against the loaded data."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "audit")
    rows = capturing.capture_audit(
        tables.read("portal_pages"),
        tables.profiles,
        tables.lookups,
        output_dir,
        RUN_TIME,
    )
    return rows.drop("main_language")


def extract_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract table rows and cards from the saved listing pages."""
    rows = pages.extract_listing_rows(
        spread(Tables(spark, folder).read("portal_pages"))
    )
    return rows.select(
        "page_id", "position", "script_name", "cells", "link", "row_html"
    )


def attach_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Join each listing row to its saved detail page, falling back to the row's own HTML."""
    tables = Tables(spark, folder)
    portal_pages = tables.read("portal_pages")
    rows = with_profile(
        pages.extract_listing_rows(spread(portal_pages)), tables.profiles
    )
    joined = pages.attach_details(
        rows.withColumn("notice_url", resolve_link("link", F.col("profile"))),
        portal_pages,
    )
    return joined.select(
        "page_id", "position", "notice_url", "detail_page_id", "notice_text"
    )


def extract_labelled_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the values that follow known labels on detail pages."""
    tables = Tables(spark, folder)
    exploded_fields = F.explode(pages.labelled_fields("html", tables.lookups)).alias(
        "field_name", "field_value"
    )
    detail_pages = spread(pages.filter_detail_pages(tables.read("portal_pages")))
    return tables.lookups.with_lists(detail_pages, "page_label").select(
        "page_id", exploded_fields
    )


def extract_attachment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract document links from detail pages."""
    tables = Tables(spark, folder)
    detail_pages = with_profile(
        spread(pages.filter_detail_pages(tables.read("portal_pages"))), tables.profiles
    )
    detail_pages = tables.lookups.with_lists(detail_pages, "skip_caption")
    links = pages.extract_document_links("html", F.col("profile"), tables.lookups)
    return explode_numbered(detail_pages, ["page_id"], links, "link").select(
        "page_id", "position", "link.*"
    )


def filter_recent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keep scraped rows published since their source's threshold and flag those with an open deadline."""
    tables = Tables(spark, folder)
    date_cols = {**dates.PUBLISH_DATE, "deadline_date": "deadline_text"}
    return crawl_runs.filter_recent(
        dates.normalize_dates(tables.profiled_listing(), tables.lookups, date_cols)
    ).select(
        "row_id",
        "publish_date",
        get_publish_threshold("crawled_at").alias("threshold"),
        crawl_runs.is_recent("deadline_date").alias("is_open"),
    )


def cut_run_at_stale(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each crawl run at its first stale notice."""
    return crawl_runs.truncate_at_first_stale(
        _listing_with_publish_date(Tables(spark, folder))
    )


def cap_and_batch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Limit each crawl run to its first 2,000 recent rows and split them into batches of 50."""
    recent_rows = crawl_runs.filter_recent(
        _listing_with_publish_date(Tables(spark, folder))
    )
    return crawl_runs.cap_and_batch_runs(recent_rows, CAPTURE_FILE_SIZE)


def drop_seen_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate scraped notices against stored and previously listed ones, and add the deduplication key."""
    tables = Tables(spark, folder)
    rows = crawl_runs.with_identity(tables.profiled_listing())
    keys = rows.select(
        "row_id", "script_name", "notice_no", "notice_url", "notice_type", "crawled_at"
    )
    return crawl_runs.add_identifier(
        crawl_runs.deduplicate_against_history(keys, tables.read("tender"))
    ).drop("crawled_at")


def cut_run_after_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each crawl run at its fourth duplicate notice."""
    tables = Tables(spark, folder)
    return crawl_runs.truncate_after_duplicates(
        crawl_runs.with_identity(tables.profiled_listing()), tables.read("tender")
    )


def _listing_with_publish_date(tables: Tables) -> DataFrame:
    return dates.normalize_dates(
        tables.profiled_listing(), tables.lookups, dates.PUBLISH_DATE
    )
