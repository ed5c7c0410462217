"""Field fill rates and logged error counts per source, used to detect silently broken extraction rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from tenderspark import schemas
from tenderspark.functions.text import WHITE_SPACE
from tenderspark.operators.conform import union_sources
from tenderspark.sources.tables import NoticeTables

FAILED_FIELD_PATTERN = r"Exception in (\w+):"


def compute_field_quality(tables: NoticeTables, log_lines_df: DataFrame) -> DataFrame:
    """Compute row counts, fill rate, last populated time and logged errors per source and column of the five tables.

    Child rows are attributed to their notice's source. Rows are reduced to boolean flags before any
    shuffle, and aggregated to one row per source before being unpivoted to one row per column.
    """
    notices_df = tables.tender.filter("script_name IS NOT NULL")
    notice_sources_df = notices_df.select("posting_id", "script_name", "crawled_at")

    def compute_table_metrics(table_name: str, df: DataFrame) -> DataFrame:
        flags_expr = f"array({', '.join(map(_is_populated, df.schema))}) AS filled"
        if table_name == "tender":
            flags_df = notices_df.selectExpr("script_name", "crawled_at", flags_expr)
        else:
            flags_df = notice_sources_df.join(
                df.selectExpr("posting_id", flags_expr), "posting_id", "left"
            )
        metrics_expr = ", ".join(
            f"struct('{column}' AS field_name, count_if(filled[{index}]) AS filled_rows,"
            f" max(IF(filled[{index}], crawled_at, NULL)) AS last_filled)"
            for index, column in enumerate(df.columns)
        )
        grouped_by_source = flags_df.groupBy("script_name")
        totals_df = grouped_by_source.agg(
            F.count("filled").alias("total_rows"),
            F.expr(f"array({metrics_expr})").alias("fields"),
        )
        return totals_df.selectExpr(
            "script_name",
            f"'{table_name}' AS table_name",
            "total_rows",
            "inline(fields)",
        )

    failed_field = F.explode(
        F.array_distinct(F.regexp_extract_all("line_text", F.lit(FAILED_FIELD_PATTERN)))
    ).alias("field_name")
    error_counts_df = (
        log_lines_df.select("script_name", failed_field)
        .groupBy("script_name", "field_name")
        .count()
    )
    return (
        union_sources(
            *(
                compute_table_metrics(table_name, df)
                for table_name, df in tables.items()
            )
        )
        .join(error_counts_df, ["script_name", "field_name"], "left")
        .selectExpr(
            *("script_name", "table_name", "field_name", "total_rows", "filled_rows"),
            "try_divide(filled_rows, total_rows) AS fill_rate",
            "last_filled",
            "zeroifnull(count) AS logged_errors",
        )
    )


def _is_populated(field: StructField) -> str:
    if field.dataType == schemas.STRING:
        return f"btrim({field.name}, '{WHITE_SPACE}') <> ''"
    return (
        f"array_size({field.name}) > 0"
        if isinstance(field.dataType, ArrayType)
        else f"{field.name} IS NOT NULL"
    )
