"""Extract fields and child rows from the free text of scraped rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions import contacts
from tenderspark.functions.criteria import extract_weighted_criteria
from tenderspark.functions.lots import find_award_blocks_for_lot, parse_lots_by_marker
from tenderspark.functions.text import extract_before_marker, cleaned
from tenderspark.functions.urls import extract_url_id, resolve_link
from tenderspark.operators.projection import explode_numbered

CASE_FUNCTIONS = {"upper": F.upper, "lower": F.lower, "title": F.initcap}


@dataclass(frozen=True)
class MarkerRule:
    """Rule for extracting the ``output`` field from the text in ``column``. Markers are literal and case-sensitive.

    The value follows the ``after`` marker and is null if that marker is not found. It ends at the first
    ``before`` marker that is present. If none is, it ends after ``length`` characters, or at the end of
    the line if ``length`` is unset. A rule with neither ``after`` nor ``length`` falls back to the full text.
    """

    output: str
    column: str
    after: str = ""
    before: tuple[str, ...] = ()
    length: int | None = None
    case: str | None = None

    def extract(self) -> Column:
        if self.after or self.length:
            value_patterns = [f".*?(?={re.escape(marker)})" for marker in self.before]
            value_patterns.append(f".{{0,{self.length}}}" if self.length else r"[^\n]*")
            value = cleaned(
                F.regexp_extract(
                    self.column,
                    f"(?s){re.escape(self.after)}({'|'.join(value_patterns)})",
                    1,
                )
            )
        else:
            value = extract_before_marker(self.column, *self.before)
        return CASE_FUNCTIONS[self.case](value) if self.case else value


LISTING_MARKERS = (
    MarkerRule("contact_person", "contact_text", after="Name:", before=("Email:",)),
    MarkerRule("org_city", "contact_text", after="City:", case="upper"),
    MarkerRule("postal_code", "contact_text", after="Postcode: ", length=5),
    MarkerRule("local_title", "title", before=("https", "www")),
)


def extract_text_fields(
    rows: DataFrame, rules: Sequence[MarkerRule] = LISTING_MARKERS
) -> DataFrame:
    """Add one column per marker rule."""
    return rows.withColumns({rule.output: rule.extract() for rule in rules})


def extract_contacts(rows: DataFrame) -> DataFrame:
    """Add the buyer's ``org_email``, ``org_phone``, ``org_address`` and ``company_id``."""
    return rows.withColumns(
        {
            "org_email": contacts.extract_email("contact_text"),
            "org_phone": contacts.extract_phone_number("contact_text"),
            "org_address": contacts.extract_postal_address("contact_text"),
            "company_id": contacts.company_id("contact_text"),
        }
    )


def derive_urls(rows: DataFrame) -> DataFrame:
    """Add ``notice_url`` and ``url_id``, and fill a missing ``notice_no`` with that ID. Requires ``profile``."""
    return (
        rows.withColumn("notice_url", resolve_link("link", F.col("profile")))
        .withColumn("url_id", extract_url_id("notice_url"))
        .withColumn("notice_no", F.coalesce(cleaned("notice_no"), "url_id"))
    )


def split_lots(rows: DataFrame) -> DataFrame:
    """Add a ``lots`` array by splitting ``lots_text`` on lot markers. Requires ``profile``."""
    return rows.withColumn(
        "lots",
        parse_lots_by_marker("lots_text", "title", F.col("profile.decimal_mark")),
    )


def extract_criteria(rows: DataFrame) -> DataFrame:
    """Add ``criteria``, rounding fractional weights to integers as configured in the source's ``profile``."""
    round_up = F.expr("profile.weight_rounding <=> 'up'")
    criteria = extract_weighted_criteria(
        "criteria_text", "criteria_titles", "criteria_weights", round_up
    )
    return rows.withColumn("criteria", criteria)


def match_blocks_to_lots(rows: DataFrame) -> DataFrame:
    """Return one row per lot and award block that references it. Unmatched lots get ``block_position`` 0."""

    def with_awards(lot_ref: Column) -> Column:
        return F.struct(
            lot_ref.alias("lot_ref"),
            find_award_blocks_for_lot(lot_ref, "award_blocks").alias("awards"),
        )

    lots = F.transform(F.transform("lot_refs", cleaned), with_awards)
    return (
        explode_numbered(rows, ["row_id"], lots, "lot")
        .filter("lot.lot_ref IS NOT NULL")
        .selectExpr(
            "row_id",
            "position AS lot_position",
            "lot.lot_ref",
            "inline_outer(lot.awards)",
        )
        .selectExpr(
            "row_id",
            "lot_position",
            "zeroifnull(block_position) AS block_position",
            "lot_ref",
            "bidder_name",
        )
    )
