"""Queries over the notice store for completeness checks, record linkage and coverage metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.jobs import enriching, learning, storing
from tenderspark.operators import coverage, linking, lots
from tenderspark.operators.conform import union_sources
from tenderspark.operators.publishing import completeness_report
from tenderspark.operators.translate import LOT_TEXTS, NOTICE_TEXTS
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder


def completeness_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Report which notices and child records pass the completeness rules, and write out those that do."""
    notices = Tables(spark, folder).notices
    storing.store_complete(notices, scratch_folder(spark, "complete"))
    return completeness_report(notices)


def extract_publishable_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the publishable notices to a new store and return each row's table name, key and notice ID."""
    publishable = storing.store_publishable(
        Tables(spark, folder).notices, scratch_folder(spark, "publishable")
    )
    tables = dict(publishable.items())
    awards = publishable.award_details.drop("posting_id").join(
        publishable.lot_details.select("lot_id", "posting_id"), "lot_id"
    )
    tables["award_details"] = awards.select("id", "posting_id")
    return union_sources(
        *(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"CAST({df.columns[0]} AS STRING) AS row_key",
                "posting_id",
            )
            for name, df in tables.items()
        )
    )


def add_default_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Return consecutively numbered, titled lots for every notice, adding defaults where needed."""
    return lots.add_default_lots(Tables(spark, folder).notices)


def notice_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lot codes and buyer phone numbers for each notice."""
    return lots.notice_code_lists(Tables(spark, folder).notices)


def link_awards_to_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Link each award notice to its corresponding tender."""
    return linking.link_awards_to_tenders(Tables(spark, folder).notices)


def notice_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Link each notice to the first and latest notices of the same procurement."""
    return linking.build_notice_chains(Tables(spark, folder).read("tender"))


def duplicate_notice_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each notice to a duplicate group, matching within and across portals."""
    return linking.find_duplicate_groups(Tables(spark, folder).read("tender"))


def approx_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of notices, buyers and winners, per source and overall."""
    return coverage.compute_source_coverage(Tables(spark, folder).notices)


def approx_capture_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the delay between publication and capture for each source."""
    return coverage.compute_capture_delay(Tables(spark, folder).read("tender"))


def learn_cpv_division(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on notices that have CPV codes and predict each notice's CPV division."""
    return learning.train_division_classifier(
        Tables(spark, folder).read("tender"), scratch_folder(spark, "divisions")
    )


def translate_stored_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Translate stored titles, descriptions and lot titles, and return each English value with its status."""
    store = enriching.apply_stored_translations(
        Tables(spark, folder, scratch_folder(spark, "store"))
    )

    def unpivot_fields(table_name: str, fields: Iterable[str]) -> DataFrame:
        df = store.read(table_name)
        return df.unpivot(
            df[0].cast("string").alias("row_key"), list(fields), "field_name", "english"
        )

    translations = unpivot_fields("tender", NOTICE_TEXTS).union(
        unpivot_fields("lot_details", LOT_TEXTS)
    )
    log = store.journal.read_latest("translation_log", enriching.TRANSLATION_LOG_SCHEMA)
    backlog = store.journal.read_latest("backlog", enriching.BACKLOG_SCHEMA).withColumn(
        "status", F.lit("missed")
    )
    log_with_counts = log.join(
        backlog, ["main_language", "source_text", "status"], "left"
    ).fillna({"occurrences": 0})
    return log_with_counts.join(translations, ["field_name", "row_key"]).select(
        "field_name",
        "row_key",
        "main_language",
        "source_text",
        "english",
        "status",
        "occurrences",
    )
