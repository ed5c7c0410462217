"""Extract and enrich eight-digit CPV product classification codes, stored as strings to preserve leading zeros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, coalesce_to_empty, struct_of
from tenderspark.functions.text import (
    all_matches,
    clean_entries,
    join_with_commas,
    words,
)
from tenderspark.operators.joins import (
    broadcast_if_result_small,
    broadcast_if_files_small,
)
from tenderspark.operators.lookups import Lookups

CLASSIFICATION = "CPV"
CPV_CODE_PATTERN = "(?<![0-9])([0-9]{8})(?![0-9])"


def codes_in(text: ColumnOrName) -> Column:
    """Extract CPV codes from text in order of appearance, without check digits or labels."""
    return coalesce_to_empty(all_matches(text, CPV_CODE_PATTERN))


def map_cpv(
    rows: DataFrame,
    lookups: Lookups,
    column: str = "category",
    lookup_name: str = "category_cpv",
) -> DataFrame:
    """Add ``category_cpvs``: the distinct CPV codes that a crosswalk maps a category or non-CPV product code to."""
    mapped = lookups.map_values(rows, column, lookup_name, "category_cpvs")
    return mapped.withColumn(
        "category_cpvs", F.array_distinct(clean_entries(F.split("category_cpvs", "#")))
    )


def assign_cpv_from_title(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Infer CPV codes from the title and category: one row per ``row_id`` and code, with the matched ``keywords``."""
    blocked_codes = lookups.entries("cpv_blocked").selectExpr("key AS blocked")
    keywords = (
        lookups.entries("cpv_keyword")
        .join(blocked_codes, F.expr("lower(value) = blocked"), "left_anti")
        .selectExpr("key AS word", "value AS cpv_code")
    )
    return (
        rows.select("row_id", F.explode(words("title", "category")).alias("word"))
        .join(broadcast_if_files_small(keywords), "word")
        .groupBy("row_id", "cpv_code")
        .agg(F.sort_array(F.collect_set("word")).alias("keywords"))
    )


def enrich_cpvs(notices: DataFrame, scraped: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich the ``cpvs`` of normalized notices and record each code's provenance in ``cpv_origins``.

    ``stated`` codes come first, then ``category`` codes. ``keyword`` codes from the scraped row are appended
    only when the crosswalk has no match. Because they are inferred, they are excluded from ``cpv_at_source``.
    """
    unmapped = map_cpv(scraped, lookups).filter("size(category_cpvs) = 0")
    matches_by_row = assign_cpv_from_title(unmapped, lookups).groupBy("row_id")
    inferred_codes = matches_by_row.agg(
        F.sort_array(F.collect_list("cpv_code")).alias("guessed")
    )
    source_codes = F.array_union("stated", "category_cpvs")
    codes = F.array_union(source_codes, coalesce_to_empty("guessed"))

    def get_origin(code: Column) -> Column:
        when_stated = F.when(F.array_contains("stated", code), "stated")
        return when_stated.when(
            F.array_contains("category_cpvs", code), "category"
        ).otherwise("keyword")

    cpv_columns = {
        "cpvs": F.transform(
            codes,
            lambda code: struct_of(
                cpv_code=code, is_primary=F.lit(None).cast("boolean")
            ),
        ),
        "cpv_origins": F.transform(codes, get_origin),
        "cpv_at_source": join_with_commas(source_codes),
        "class_at_source": F.when(F.size(source_codes) > 0, CLASSIFICATION),
    }
    mapped_notices = map_cpv(
        notices.withColumn("stated", F.col("cpvs.cpv_code")), lookups
    )
    enriched = mapped_notices.join(
        broadcast_if_result_small(inferred_codes), "row_id", "left"
    ).withColumns(cpv_columns)
    return enriched.selectExpr(*notices.columns, "cpv_origins")


def unmapped_categories(notices: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each ``category`` that has no code in the crosswalk, with its ``notices`` count."""
    categories = (
        notices.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.count("*").alias("notices"))
    )
    return (
        map_cpv(categories, lookups)
        .filter("size(category_cpvs) = 0")
        .drop("category_cpvs")
    )
