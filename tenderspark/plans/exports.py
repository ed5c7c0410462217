"""Queries that run the customer feed and the XML and JSON exports, then summarize the output files."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.documents.feed import export_feed
from tenderspark.documents.summary import build_summary
from tenderspark.functions.arrays import count_entries
from tenderspark.functions.text import cleaned, clean_entries
from tenderspark.jobs import exporting, feed_cycle
from tenderspark.operators.joins import skew_safe_join
from tenderspark.operators.shredding import LOT_LISTS, NOTICE_LISTS
from tenderspark.operators.validation import FEED_RULES, validate_records
from tenderspark.plans import EARLIER_RUN_TIME, RUN_TIME
from tenderspark.sources.exported import read_json_documents, read_xml_documents
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder

FEED_START = datetime(2024, 4, 26, 0, 0, 53, 771000)
RUN_TIMES = (EARLIER_RUN_TIME, RUN_TIME, RUN_TIME)
FULL_EXPORT_DAYS = (date(2024, 4, 25), date(2024, 5, 31))


def export_json_feed(
    spark: SparkSession,
    folder: str,
    start: datetime = FEED_START,
    end: datetime = RUN_TIME,
    compat: bool = False,
) -> DataFrame:
    """Build the customer feed, with one nested document per publishable notice and buyer country."""
    tables = Tables(spark, folder)
    return export_feed(tables.notices, tables.profiles, start, end, compat)


def export_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer feed to files and read back one row per document."""
    files = exporting.write_feed(
        export_json_feed(spark, folder), scratch_folder(spark, "feed"), RUN_TIME
    )
    schema = (
        "identifier string, country string, sourceName string, lots array<struct<>>"
    )
    return read_json_documents(spark, files, schema).selectExpr(
        "identifier",
        "country",
        "sourceName",
        "file_no",
        "size(json_object_keys(document)) AS key_count",
        "coalesce(array_size(lots), 0) AS lot_count",
        "document",
    )


def feed_legacy_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed values affected by compatibility mode and the number of copies of each document."""
    legacy_values = export_json_feed(spark, folder, compat=True).selectExpr(
        *"identifier country grossBudgetEuro grossBudgetLC netBudgetEuro netBudgetLC vat".split(),
        *"minQuantity maxQuantity isCanceled currency submissionDeadline".split(),
        "lots.number AS lot_numbers",
        "lots.quantity AS lot_quantities",
        "tenderCPVCodes",
        "quantity",
    )
    return legacy_values.groupBy(*legacy_values.columns).agg(
        F.expr("CAST(count(*) AS INT) AS copies")
    )


def validate_feed_and_unpublish(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed and return each notice's updated published flag, document counts and failed rules."""
    files = exporting.write_feed(
        export_json_feed(spark, folder), scratch_folder(spark, "feed"), RUN_TIME
    )
    result = exporting.validate_feed(
        files, Tables(spark, folder).read("tender"), scratch_folder(spark, "validated")
    )
    error_exprs = (
        f"max(IF(find_in_set('{rule.key}', errors) > 0, '{rule.key}', NULL))"
        for rule in FEED_RULES
    )
    summary = result.documents.groupBy("posting_id").agg(
        F.expr("CAST(count(*) AS INT) AS documents"),
        F.expr("CAST(count_if(status = 'invalid') AS INT) AS invalid_documents"),
        F.expr(f"concat_ws(',', {', '.join(error_exprs)}) AS errors"),
    )
    notices = result.tender.select("posting_id", "is_published").join(
        summary, "posting_id", "left"
    )
    return notices.fillna({"documents": 0, "invalid_documents": 0, "errors": ""})


def feed_delivery_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run three feed cycles and return the delivery status of each document in the valid and invalid files."""
    store = Tables(spark, folder, scratch_folder(spark, "store"))
    output_dir = scratch_folder(spark, "feed-cycle")
    for run_time in RUN_TIMES:
        store = feed_cycle.run_feed_cycle(store, output_dir, run_time)

    schema = "identifier string, country string, sourceName string"
    path_parts = F.reverse(F.split("path", "/"))
    documents = read_json_documents(spark, f"{output_dir}/runs", schema).filter(
        path_parts[2] != "files"
    )
    run_no = F.array_position(
        F.lit([f"{time:{feed_cycle.RUN_NAME_FORMAT}}" for time in RUN_TIMES]),
        path_parts[3],
    ).cast("int")
    derived_cols = {
        "run_no": run_no,
        "json_text": F.col("document"),
        "record": F.try_parse_json("document"),
    }
    delivered = read_json_documents(spark, f"{output_dir}/feed", schema).select(
        "identifier",
        "country",
        F.array_join(F.slice(F.split("path", "/"), -5, 4), "/").alias("feed_folder"),
    )
    published_flags = store.read("tender").selectExpr(
        "string(posting_id) AS identifier", "is_published"
    )
    validated = validate_records(documents.withColumns(derived_cols), FEED_RULES)
    delivery_results = skew_safe_join(validated, delivered, ["identifier", "country"])
    return delivery_results.join(published_flags, "identifier").selectExpr(
        *("identifier", "country", "sourceName", "run_no", "file_no", "errors"),
        "IF(status = 'invalid', status, nvl2(feed_folder, 'delivered', 'withheld')) AS status",
        *("feed_folder", "is_published"),
    )


def export_xml_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental XML export three times and read back the exported notices."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "xml-export")
    files_per_run = [
        exporting.export_changed_xml(tables.notices, output_dir, run_time)
        for run_time in RUN_TIMES
    ]
    # Map batches to run numbers, since a run without changes writes no batch.
    run_numbers = F.lit(
        [run_no for run_no, files in enumerate(files_per_run, 1) if files]
    ).cast("array<int>")
    repeated_elements = {
        "documents": "notice_documents",
        "fundings": "notice_fundings",
        "awards": "award_informations",
        "contacts": "notice_contacts",
    }
    text_cols = (
        "notice_type",
        "procurement_method",
        "notice_title",
        "performance_country",
        "city",
    )
    return read_xml_documents(spark, f"{output_dir}/files").select(
        "notice_id",
        F.try_element_at(run_numbers, "batch").alias("run_no"),
        "notice_source",
        "file_no",
        *(cleaned(name).alias(name) for name in text_cols),
        clean_entries("notice_cpv_mapping.cpv_code").alias("cpv_codes"),
        *(
            count_entries(element).alias(name)
            for name, element in repeated_elements.items()
        ),
        F.json_array_length("lot_details").alias("lots"),
    )


def export_full_json(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full JSON export and read back the exported notices."""
    tables = Tables(spark, folder)
    files = exporting.export_full_json(
        tables.notices, scratch_folder(spark, "full-export"), *FULL_EXPORT_DAYS
    )
    array_cols = [name for name in NOTICE_LISTS if name != "lot_details"]
    lot_ddl = ", ".join(
        [
            "lot_id string",
            "lot_grossbudget_lc double",
            *(f"{name} array<struct<>>" for name in LOT_LISTS),
        ]
    )
    fields = [
        "posting_id bigint",
        "script_name string",
        "publish_date string",
        f"lot_details array<struct<{lot_ddl}>>",
    ]
    fields += [f"{name} array<struct<>>" for name in array_cols]
    budgets_expr = "array_compact(lot_details.lot_grossbudget_lc)"
    return read_json_documents(spark, files, ", ".join(fields)).selectExpr(
        "posting_id",
        "script_name",
        "file_no",
        "publish_date",
        "lot_details.lot_id AS lot_ids",
        f"aggregate({budgets_expr}, CAST(NULL AS DOUBLE), (total, each) -> coalesce(total, 0) + each) AS lot_gross_total",
        *(f"size({name}) AS {name}" for name in array_cols),
        *(f"size(flatten(lot_details.{name})) AS {name}" for name in LOT_LISTS),
        "document",
    )


def notice_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build a text summary of 40 labelled values for each notice."""
    return (
        Tables(spark, folder)
        .read("tender")
        .select("posting_id", build_summary().alias("notice_summary"))
    )
