"""Standardize portal-specific values and fill in defaults. Input rows must include the ``profile`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.arrays import struct_of
from tenderspark.functions.identity import source_suffix
from tenderspark.functions.numbers import parse_unsigned_integer
from tenderspark.functions.text import cleaned, clean_entries, extract_after_label
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join
from tenderspark.operators.lookups import LISTS, Lookups
from tenderspark.operators.projection import with_computed

MIN_TITLE_LENGTH = 5
PROFILE_DEFAULTS = ("main_language", "currency", "country", "procurement_method")


def apply_source_defaults(rows: DataFrame) -> DataFrame:
    """Fill language, currency, country, method and buyer from the profile.

    ``local_title`` falls back to the notice number when the title is too short to be meaningful.
    """
    title = cleaned("title")
    return rows.withColumns(
        {
            **{name: F.expr(f"profile.{name}") for name in PROFILE_DEFAULTS},
            "buyer_name": F.coalesce(cleaned("buyer_name"), "profile.buyer_name"),
            "local_title": F.when(F.length(title) >= MIN_TITLE_LENGTH, title).otherwise(
                cleaned("notice_no")
            ),
        }
    )


def classify_by_keywords(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Derive notice type, contract type, funder, method and cancellation status from ordered keyword rules.

    Rows whose notice type rule returns ``drop``, such as job vacancies, are not notices and are filtered out.
    """
    rows = lookups.with_lists(rows, "notice_type", "contract_type", "funder", "method")
    return (
        with_computed(rows, _type_rule=lookups.first_rule("notice_type", "type_text"))
        .filter("NOT _type_rule <=> 'drop'")
        .withColumns(
            {
                "notice_type": F.coalesce(
                    parse_unsigned_integer("_type_rule"), "profile.notice_type"
                ),
                "contract_type": lookups.first_rule("contract_type", "type_text"),
                "funding_agency": parse_unsigned_integer(
                    lookups.first_rule("funder", "type_text")
                ),
                "procurement_method": F.coalesce(
                    parse_unsigned_integer(
                        lookups.first_rule("method", "procedure_text")
                    ),
                    F.lit(codes.OTHER_METHOD),
                ),
                "is_canceled": F.expr(
                    "contains(lower(type_text), 'cancelled') IS TRUE"
                ),
            }
        )
        .withColumn("source_suffix", source_suffix("notice_type"))
        .drop("_type_rule", LISTS)
    )


def map_lookup_values(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Look up the standard ``type_of_procedure``, ``country`` and ``org_state`` (from the buyer's city)."""
    rows = lookups.map_values(rows, "procedure_text", "procedure", "type_of_procedure")
    rows = lookups.map_values(
        rows, extract_after_label("contact_text", "City:"), "city_state", "org_state"
    )
    rows = lookups.map_values(rows, "country_text", "country", "_country")
    return rows.withColumn("country", F.coalesce("_country", "profile.country")).drop(
        "_country"
    )


def list_countries(
    rows: DataFrame, lookups: Lookups, first_only: bool = False
) -> DataFrame:
    """Add ``countries``: a non-empty array with one ``(country, is_default)`` struct per comma-separated name.

    Unknown or missing names default to the source's country. Each distinct ``country_text`` is mapped once.
    """
    names = F.posexplode_outer(clean_entries(F.split("country_text", ","))).alias(
        "place", "name"
    )
    mapped = lookups.map_values(
        rows.select("country_text").distinct().select("*", names),
        "name",
        "country",
        "code",
    )
    ordered_codes = F.sort_array(F.collect_list(F.struct("place", "code")))["code"]
    codes_by_text = broadcast_if_result_small(
        mapped.groupBy("country_text").agg(ordered_codes.alias("_codes"))
    )
    countries = F.transform(
        F.slice("_codes", 1, 1) if first_only else "_codes",
        lambda code: struct_of(
            country=F.coalesce(code, "profile.country"), is_default=F.isnull(code)
        ),
    )
    return (
        skew_safe_join(rows, codes_by_text, ["country_text"])
        .withColumn("countries", countries)
        .drop("_codes")
    )
