"""Daily run health per source, derived from its logs and landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.text import before
from tenderspark.functions.variants import json_integer, get_json_field
from tenderspark.operators.projection import with_computed
from tenderspark.operators.reports import cross_join_days
from tenderspark.sources.json_files import with_json_elements

MONITORED_STATUSES = (1, 2, 4, 13, 15, 16, 17)
LOG_KEY = ["script_name", "log_date"]
HEALTH_KEY = ["internal_code", "visit_date"]

# Log phrases that determine a run's status, in descending order of precedence.
STATUS_PHRASES = {
    "No new record": "No new record",
    "Message:": "Error",
    "No such file": "Error",
    "Exception in next_page": "Next page exception",
    "Finished processing": "Done",
}
UNREADABLE = "Log Not Found"
UNFINISHED = "Not Completed"
NO_LOG = "Not Executed"
START_PHRASE = "INFO: Scraping from or greater than:"
END_PHRASE = "Finished processing."
NO_TIME = "NA"


def extract_log_signals(log_lines_df: DataFrame) -> DataFrame:
    """Extract per-line status and timing signals that :func:`aggregate_log_signals` can merge in any order."""
    line_text = F.col("line_text")
    status_conditions = [
        F.isnull(line_text),
        *(F.contains(line_text, F.lit(phrase)) for phrase in STATUS_PHRASES),
        F.lit(True),
    ]
    is_start = F.contains(line_text, F.lit(START_PHRASE))
    line_timestamp = F.struct("line_id", before(line_text, ",").alias("time"))
    return log_lines_df.select(
        *LOG_KEY,
        F.lit(1).cast("bigint").alias("lines"),
        F.coalesce(
            *(
                F.when(condition, rank)
                for rank, condition in enumerate(status_conditions)
            )
        ).alias("strength"),
        F.when(is_start, line_timestamp).alias("started"),
        F.when(
            ~is_start & F.contains(line_text, F.lit(END_PHRASE)), line_timestamp
        ).alias("ended"),
    )


def aggregate_log_signals(signals_df: DataFrame) -> DataFrame:
    """Reduce each log to one fixed-size row with the same schema: line count, top-ranked status, last start and end."""
    agg_funcs = {"lines": F.sum, "strength": F.min, "started": F.max, "ended": F.max}
    return signals_df.groupBy(*LOG_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def summarize_logs(aggregated_df: DataFrame) -> DataFrame:
    """Derive each log's ``lines``, ``log_status``, ``start_time`` and ``end_time`` from its aggregated signals."""
    return aggregated_df.select(
        *LOG_KEY,
        "lines",
        F.get(
            F.lit([UNREADABLE, *STATUS_PHRASES.values(), UNFINISHED]), "strength"
        ).alias("log_status"),
        F.coalesce("started.time", F.lit(NO_TIME)).alias("start_time"),
        F.coalesce("ended.time", F.lit(NO_TIME)).alias("end_time"),
    )


def compute_run_status(
    log_lines_df: DataFrame,
    app_sources_df: DataFrame,
    dates_df: DataFrame | None = None,
) -> DataFrame:
    """Return each monitored source's status for every date in ``dates_df`` (by default, every date with a log)."""
    monitored_df = app_sources_df.filter(
        f"status IN {MONITORED_STATUSES} AND internal_code IS NOT NULL"
    )
    dates_df = (log_lines_df.select("log_date") if dates_df is None else dates_df).toDF(
        "visit_date"
    )
    log_summary_df = summarize_logs(
        aggregate_log_signals(extract_log_signals(log_lines_df))
    ).withColumnsRenamed(dict(zip(LOG_KEY, HEALTH_KEY)))
    return (
        cross_join_days(monitored_df.select("internal_code").distinct(), dates_df)
        .join(log_summary_df.drop("lines"), HEALTH_KEY, "left")
        .fillna({"log_status": NO_LOG, "start_time": NO_TIME, "end_time": NO_TIME})
    )


def build_health_digest(statuses_df: DataFrame) -> DataFrame:
    """Return the count and sorted names of monitored sources per date and status."""
    return statuses_df.groupBy("visit_date", "log_status").agg(
        F.expr("CAST(count(*) AS INT) AS sources"),
        F.expr("sort_array(collect_list(internal_code)) AS source_names"),
    )


def files_by_source_and_day(files_df: DataFrame) -> DataFrame:
    """Parse ``internal_code`` and ``visit_date`` from the prefix of each JSON file name.

    Source names can contain arbitrary text, so a file name with several dates yields one row per possible parse.
    """
    file_name = F.col("file_name")
    name_parts = F.split(file_name, "_(?=[0-9]{4}-[0-9]{2}-[0-9]{2})")
    return (
        files_df.filter(file_name.endswith(".json"))
        .select("*", F.posexplode(name_parts).alias("_place", "_piece"))
        .filter("_place > 0")
        .withColumns(
            {
                "internal_code": F.array_join(
                    F.slice(name_parts, 1, F.col("_place")), "_"
                ),
                "visit_date": F.expr("try_cast(left(_piece, 10) AS DATE)"),
            }
        )
        .drop("_place", "_piece")
    )


def count_notice_types(files_df: DataFrame) -> DataFrame:
    """Count files, total records and records by notice type for each ``internal_code`` and ``visit_date``."""
    notice_types = F.transform(
        "elements",
        lambda element: json_integer(get_json_field(element["record"], "notice_type")),
    )
    bucket_exprs = {"notice_count": "types"} | {
        bucket: f"filter(types, code -> code IN ({', '.join(map(str, type_codes))}))"
        for bucket, type_codes in codes.HEALTH_BUCKETS.items()
    }
    return (
        with_computed(with_json_elements(files_df), types=notice_types)
        .groupBy(*HEALTH_KEY)
        .agg(
            F.count("*").alias("files"),
            *(
                F.expr(f"sum(array_size({array_expr})) AS {name}")
                for name, array_expr in bucket_exprs.items()
            ),
            F.expr("sort_array(collect_list(file_name)) AS file_names"),
        )
    )


def build_source_health(statuses_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Build the health table by joining run statuses to daily counts, marking each row as pending a cross-check."""
    return (
        statuses_df.join(counts_df, HEALTH_KEY, "left")
        .fillna(0, ["files", "notice_count", *codes.HEALTH_BUCKETS])
        .withColumns(
            {
                "file_names": F.expr("coalesce(file_names, array())"),
                "cross_check_status": F.lit("to_be_checked"),
            }
        )
    )
