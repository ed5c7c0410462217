"""Route processed notice files to customer directories and build the daily delivery manifest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.text import first_match
from tenderspark.operators.joins import first_per_key, skew_safe_join
from tenderspark.operators.profiles import with_profile

SOURCE_NAME_PATTERN = "[^_]+_[^_].*"
FILE_NAME_PATTERN = (
    rf"(?s)\A({SOURCE_NAME_PATTERN})_[0-9]{{4}}(?:-[0-9]{{2}}){{5}}\.json\z"
)
SKIPPED_COUNTRY = "eu"


def delivery_tier(source_col: str) -> Column:
    """Return the source's tier, the top-level feed directory. Requires the ``profile`` column."""
    source_name = F.col(source_col)
    return (
        F.when(
            F.isnull(source_name) | ~source_name.rlike(rf"\A{SOURCE_NAME_PATTERN}"),
            "rejected",
        )
        .when(source_name.startswith(f"{SKIPPED_COUNTRY}_"), "skipped")
        .when(source_name.contains("archive"), "archive")
        .when(F.col("profile.is_live"), "live")
        .otherwise("staging")
    )


def route_segments(source_col: str, delivery_date: Column) -> Column:
    """Return the path segments below the tier, in order: country, site and date."""
    return F.concat(
        F.slice(F.split(source_col, "_"), 1, 2),
        F.array(delivery_date.cast("date").cast("string")),
    )


def feed_route(source_col: str, delivery_date: Column) -> Column:
    """Return the feed path segments, starting with the tier, or null for a skipped or rejected source."""
    tier = delivery_tier(source_col)
    return F.when(
        ~tier.isin("skipped", "rejected"),
        F.array_prepend(route_segments(source_col, delivery_date), tier),
    )


def route_deliveries(files_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``source_name`` and ``tier``, plus ``feed_route`` and ``partner_route`` as arrays of path segments.

    If the source cannot be parsed from the file name, the file is ``rejected`` and has no route.
    Partner routes have no tier and are also set for files that the feed has ``skipped``.
    """
    with_source_df = files_df.withColumn(
        "source_name", first_match("file_name", FILE_NAME_PATTERN)
    )
    routes = {
        "tier": delivery_tier("source_name"),
        "partner_route": route_segments("source_name", F.col("modified")),
        "feed_route": feed_route("source_name", F.col("modified")),
    }
    return (
        with_profile(with_source_df, profiles_df, "source_name")
        .withColumns(routes)
        .drop("profile")
    )


def find_resent_files(new_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each new file that duplicates an earlier file's name and ``landed_on`` date."""
    key_cols = ["file_name", "landed_on"]
    candidates_df = delivered_df.selectExpr(
        *key_cols, "0 AS turn", "file_id AS owner"
    ).union(new_df.selectExpr(*key_cols, "1", "file_id"))
    originals_df = first_per_key(candidates_df, key_cols, ["turn", "owner"])
    return (
        skew_safe_join(new_df, originals_df, key_cols)
        .filter("file_id <> owner")
        .select("file_id")
    )


def files_to_forward(records_df: DataFrame) -> DataFrame:
    """Aggregate validated records per file and status, with ``run_date`` and a count of non-failed ``records``."""
    return records_df.groupBy(
        F.to_date("modified").alias("run_date"), "status", "file_id", "file_name"
    ).agg(F.expr("count_if(status <> 'failed') AS records"))


def build_delivery_manifest(files_df: DataFrame) -> DataFrame:
    """Aggregate :func:`files_to_forward` output into file and record counts and sorted names per date and status."""
    return files_df.groupBy("run_date", "status").agg(
        F.count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
    )
