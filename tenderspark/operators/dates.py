"""Parse publish dates and deadlines from scraped rows. The input must include the source's ``profile`` column."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import names_of_true_conditions
from tenderspark.functions.dates import (
    extract_timestamp,
    extract_minute_of_day,
    convert_to_gregorian_date,
    truncate_to_day,
)
from tenderspark.functions.text import cleaned, first_match
from tenderspark.operators.lookups import LISTS, Lookups
from tenderspark.operators.profiles import get_publish_threshold
from tenderspark.operators.projection import with_computed

# Map each output date column to the text column it is parsed from.
LISTING_DATES = {
    "publish_date": "published_text",
    "deadline_date": "deadline_text",
    "opening_date": "opening_text",
}
PUBLISH_DATE = {"publish_date": "published_text"}
HIJRI_DAYS = {"publish_day": "published_text", "deadline_day": "deadline_text"}

PERIOD_IN_DAYS = "(?i)(?<![0-9])([0-9]{1,4}) *+(?:days|dias)"


def normalize_dates(
    rows: DataFrame, lookups: Lookups, column_mapping: Mapping[str, str] = LISTING_DATES
) -> DataFrame:
    """Parse timestamps using the source's date formats. ``column_mapping`` maps output columns to text columns."""
    month_map = lookups.inline_map("month")
    timestamps = F.transform(
        F.array(*column_mapping.values()),
        lambda text: extract_timestamp(text, "profile.date_formats", month_map),
    )
    return _unpack_to_columns(
        lookups.with_lists(rows, "month"), timestamps, column_mapping
    )


def find_unparsed_fields(column_mapping: Mapping[str, str]) -> Column:
    """Return the names of the output columns that are null even though their input text is not blank."""
    return names_of_true_conditions(
        {
            name: F.isnull(name) & F.isnotnull(cleaned(text_col))
            for name, text_col in column_mapping.items()
        }
    )


def derive_deadlines(df: DataFrame) -> DataFrame:
    """Add ``notice_deadline`` and its ``basis`` to rows with normalised dates.

    A period in days is added to the publish date (``relative``), a blank deadline falls back to the
    opening date (``opening``), and a ``stated`` date takes its time of day from the separate time field.
    """
    period_days = first_match("deadline_text", PERIOD_IN_DAYS).cast("int")
    minute_of_day = extract_minute_of_day("deadline_time_text")
    stated_deadline = F.coalesce(
        truncate_to_day(F.col("deadline_date"))
        + F.make_dt_interval(mins=minute_of_day),
        "deadline_date",
    )
    basis = F.col("basis")
    return df.withColumn(
        "basis",
        F.when(F.isnotnull(period_days), "relative")
        .when(F.isnull(cleaned("deadline_text")), "opening")
        .otherwise("stated"),
    ).withColumn(
        "notice_deadline",
        F.when(
            basis == "relative", F.col("publish_date") + F.make_dt_interval(period_days)
        )
        .when(basis == "opening", F.col("opening_date"))
        .otherwise(stated_deadline),
    )


def convert_calendar(
    rows: DataFrame, lookups: Lookups, column_mapping: Mapping[str, str] = HIJRI_DAYS
) -> DataFrame:
    """Convert Hijri date strings to Gregorian dates. ``column_mapping`` maps output columns to text columns.

    Hijri month starts are set by proclamation, so this uses the ``hijri_month`` lookup instead of a formula.
    The output is null for sources that use another calendar.
    """
    month_map = lookups.inline_map("hijri_month")
    gregorian_dates = F.transform(
        F.array(*column_mapping.values()),
        lambda text: convert_to_gregorian_date(text, month_map),
    )
    return _unpack_to_columns(
        lookups.with_lists(rows, "hijri_month"),
        F.when(uses_hijri_calendar(), gregorian_dates),
        column_mapping,
    )


def _unpack_to_columns(
    df: DataFrame, values: Column, output_cols: Iterable[str]
) -> DataFrame:
    columns = {name: F.get("_values", index) for index, name in enumerate(output_cols)}
    return with_computed(df, _values=values).withColumns(columns).drop("_values", LISTS)


def with_notice_dates(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``publish_date`` and ``notice_deadline``, parsed according to the source's calendar."""
    converted_df = convert_calendar(
        derive_deadlines(normalize_dates(rows, lookups)), lookups
    )
    return converted_df.withColumns(
        {
            name: F.when(
                uses_hijri_calendar(), truncate_to_day(F.col(converted_col))
            ).otherwise(F.col(name))
            for name, converted_col in (
                ("publish_date", "publish_day"),
                ("notice_deadline", "deadline_day"),
            )
        }
    )


def uses_hijri_calendar() -> Column:
    return F.expr("profile.calendar <=> 'hijri'")


def impute_missing_dates(df: DataFrame) -> DataFrame:
    """Fill null publish dates with the crawl date and null deadlines with the publish threshold, flagging both."""
    return df.withColumns(
        {
            "is_publish_assumed": F.isnull("publish_date"),
            "is_deadline_assumed": F.isnull("notice_deadline"),
            "publish_date": F.coalesce(
                "publish_date", truncate_to_day(F.col("crawled_at"))
            ),
            "notice_deadline": F.coalesce(
                "notice_deadline", get_publish_threshold("crawled_at")
            ),
        }
    )
