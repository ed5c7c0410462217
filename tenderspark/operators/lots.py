"""Derived views of stored lots: consecutively numbered lots and lot codes aggregated per notice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.text import cleaned, clean_entries, join_with_commas
from tenderspark.operators.nesting import nest_children
from tenderspark.operators.sequence import with_row_numbers
from tenderspark.sources.tables import NoticeTables


def add_default_lots(tables: NoticeTables) -> DataFrame:
    """Return at least one titled lot per notice, numbered from 1.

    Untitled lots are retained only if awarded, and fall back to the notice's title. A notice with no remaining
    lots gets a default lot built from its own fields. Lots inherit contract type and cancellation status.
    """
    awarded_lots_df = tables.award_details.selectExpr(
        "lot_id", "true AS is_awarded"
    ).distinct()
    valid_lots_df = (
        tables.lot_details.filter("posting_id IS NOT NULL")
        .join(awarded_lots_df, "lot_id", "left")
        .withColumns(
            {
                "is_default": F.isnull(cleaned("lot_title")),
                "codes": F.col("lot_cpvs.lot_cpv_code"),
            }
        )
        .filter("NOT is_default OR is_awarded")
    )
    notice_defaults_df = tables.tender.select(
        "posting_id", "local_title", "notice_contract_type", "tender_is_canceled"
    )
    numbered_lots_df = (
        with_row_numbers(valid_lots_df, ["posting_id"], ["lot_id"], "place")
        .join(notice_defaults_df, "posting_id")
        .selectExpr(
            "posting_id",
            "CAST(place AS INT) AS lot_number",
            "lot_id",
            "IF(is_default, local_title, lot_title) AS lot_title",
            "lot_description",
            "contract_duration",
            "coalesce(contract_type, notice_contract_type) AS contract_type",
            "codes AS cpv_codes",
            "is_default",
            "(lot_is_canceled OR tender_is_canceled) IS TRUE AS is_canceled",
        )
    )
    default_lots_df = tables.tender.join(
        valid_lots_df.select("posting_id").distinct(), "posting_id", "left_anti"
    ).selectExpr(
        "posting_id",
        "1 AS lot_number",
        "local_title AS lot_title",
        "local_description AS lot_description",
        "contract_duration",
        "notice_contract_type AS contract_type",
        "cpvs.cpv_code AS cpv_codes",
        "true AS is_default",
        "tender_is_canceled IS TRUE AS is_canceled",
    )
    lots_df = numbered_lots_df.unionByName(default_lots_df, allowMissingColumns=True)
    return lots_df.withColumn("cpv_codes", clean_entries("cpv_codes"))


def notice_code_lists(tables: NoticeTables) -> DataFrame:
    """Return each notice's lot CPV codes (in stored order and as a sorted set) and buyer phone numbers."""
    notices_df = tables.tender.select("posting_id")
    cpv_codes = clean_entries("lot_cpvs.lot_cpv_code")
    notices_df = nest_children(
        notices_df, tables.lot_details, ["posting_id"], "codes", cpv_codes
    )
    notices_df = nest_children(
        notices_df,
        tables.customer_details,
        ["posting_id"],
        "phones",
        cleaned("org_phone"),
    )
    return notices_df.select(
        "posting_id",
        join_with_commas(F.flatten("codes")).alias("lot_codes_joined"),
        F.sort_array(F.array_distinct(F.flatten("codes"))).alias("lot_code_set"),
        join_with_commas("phones").alias("buyer_phones"),
    )
