"""Extract dates from scraped text and parse the fixed timestamp formats used by file feeds.

All timestamps are timezone-naive, and no result depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, nested_literal, let
from tenderspark.functions.text import (
    all_matches,
    escape_regex,
    first_match,
    null_if_empty,
)

# Timestamp format used in JSON notice files.
LANDING_TIMESTAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"

# Regex for each directive supported in a source's date formats.
DIRECTIVE_PATTERNS = {
    "%Y": "([0-9]{4})",
    "%y": "([0-9]{2})",
    "%m": "([0-9]{1,2})",
    "%B": r"(?<!\p{L})(\p{L}++)",
    "%d": "([0-9]{1,2})",
    "%H": "([0-9]{1,2})",
    "%I": "([0-9]{1,2})",
    "%p": "([AaPp][Mm])",
    "%M": "([0-9]{2})",
    "%S": "([0-9]{2})",
}
ORDINAL_SUFFIX_PATTERN = "(?<=[0-9])(?:st|nd|rd|th|er)"
FIRST_YEAR, LAST_YEAR = 1900, 2099
# Pivot for two-digit years: 69 is 1969 and 68 is 2068.
TWO_DIGIT_YEAR_START = 1969

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = "[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"


def timestamp_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def compile_date_format(date_format: Column) -> Column:
    """Compile a format such as ``%d/%m/%Y`` into the struct used by :func:`extract_timestamp`.

    ``pattern`` matches the format's leftmost occurrence, and ``layout`` is a regex replacement with one
    field per directive. Keeping formats as data means the query plan does not grow with their number.
    """
    patterns = nested_literal(DIRECTIVE_PATTERNS, "map<string,string>")
    directive_regex = "|".join(DIRECTIVE_PATTERNS)
    tokens = all_matches(date_format, f"(?s){directive_regex}|.", 0)
    regexes = F.transform(
        tokens,
        lambda token: F.coalesce(
            F.try_element_at(patterns, token), escape_regex(token)
        ),
    )
    directives = all_matches(date_format, directive_regex, 0)
    backreferences = F.transform(
        F.map_keys(patterns),
        lambda name: F.concat(
            F.lit("$"), F.nullifzero(F.array_position(directives, name)).cast("string")
        ),
    )
    return F.struct(
        F.concat(
            F.lit(r"(?s)\A(?:.*?(?<![0-9])"),
            F.array_join(regexes, ""),
            F.lit("(?![0-9]))?.*"),
        ).alias("pattern"),
        F.array_join(backreferences, ";", "").alias("layout"),
    )


def _to_24_hour(hour: Column, am_pm: Column) -> Column:
    """Convert an hour from 12-hour to 24-hour format. Return null if it is outside 1-12."""
    return F.when(
        hour.between(1, 12), hour % 12 + F.when(F.upper(am_pm) == "PM", 12).otherwise(0)
    )


def _timestamp_from_parts(parts: Column, month_numbers: Column) -> Column:
    str_parts = {
        name: F.get(parts, index) for index, name in enumerate(DIRECTIVE_PATTERNS)
    }
    int_parts = {name: value.cast("int") for name, value in str_parts.items()}
    zero = F.lit(0)
    year = F.coalesce(
        int_parts["%Y"],
        F.pmod(int_parts["%y"] - TWO_DIGIT_YEAR_START, 100) + TWO_DIGIT_YEAR_START,
    )
    month = F.coalesce(
        int_parts["%m"],
        F.try_element_at(month_numbers, F.lower(str_parts["%B"])).try_cast("int"),
    )
    hour = F.nvl2(
        str_parts["%I"],
        _to_24_hour(int_parts["%I"], str_parts["%p"]),
        F.coalesce(int_parts["%H"], zero),
    )
    minute = F.coalesce(int_parts["%M"], zero)
    second = F.coalesce(int_parts["%S"], zero)
    return F.when(
        year.between(FIRST_YEAR, LAST_YEAR) & (second < 60),
        F.try_make_timestamp_ntz(year, month, int_parts["%d"], hour, minute, second),
    )


def extract_timestamp(
    text: ColumnOrName, formats: ColumnOrName, month_numbers: Column
) -> Column:
    """Try each compiled format in order and return the first valid timestamp found in the text.

    ``month_numbers`` maps lowercase month names in any language to month numbers.
    """

    def try_format(clean_text: Column, date_format: Column) -> Column:
        parts = F.split(
            F.regexp_replace(clean_text, date_format["pattern"], date_format["layout"]),
            ";",
        )
        return let(
            F.transform(parts, null_if_empty),
            lambda values: _timestamp_from_parts(values, month_numbers),
        )

    def try_all_formats(clean_text: Column) -> Column:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        return F.aggregate(
            formats,
            null_timestamp,
            lambda acc, fmt: F.coalesce(acc, try_format(clean_text, fmt)),
        )

    return F.when(
        F.isnotnull(text),
        let(F.regexp_replace(text, ORDINAL_SUFFIX_PATTERN, ""), try_all_formats),
    )


def convert_to_gregorian_date(text: Column, month_lookup: Column) -> Column:
    """Convert the first year-month-day in the text from a non-Gregorian calendar to a Gregorian date.

    ``month_lookup`` maps the source calendar's ``yyyy-MM`` to the month's Gregorian start date and
    length in days, as ``yyyy-MM-dd#length``.
    """
    year, month, day = (
        first_match(text, "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", group)
        for group in (1, 2, 3)
    )

    def resolve_date(entry: Column) -> Column:
        start, length = (
            first_match(entry, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})#([0-9]+)\z", group)
            for group in (1, 2)
        )
        day_number = day.cast("int")
        return F.when(
            day_number.between(1, length.try_cast("int")),
            F.date_add(start.try_cast("date"), day_number - 1),
        )

    return let(
        F.try_element_at(
            month_lookup, F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))
        ),
        resolve_date,
    )


def extract_minute_of_day(text: ColumnOrName) -> Column:
    """Extract the first time of day in the text as minutes since midnight. Return null if invalid."""
    pattern = "([0-9]{1,2}):([0-9]{2})(?: ([AaPp][Mm]))?"
    hour, minute = (first_match(text, pattern, group).cast("int") for group in (1, 2))
    am_pm = first_match(text, pattern, 3)
    hour = F.nvl2(am_pm, _to_24_hour(hour, am_pm), F.when(hour < 24, hour))
    return F.when(minute < 60, hour * 60 + minute)


def landed_time(text: ColumnOrName) -> Column:
    """Strictly parse a timestamp in :data:`LANDING_TIMESTAMP_FORMAT`. Return null if invalid."""
    timestamp_text = first_match(
        text, r"\A((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"
    )
    return F.translate(timestamp_text, "/", "-").try_cast("timestamp_ntz")


def parse_leading_timestamp(text: ColumnOrName) -> Column:
    """Parse a leading ISO date and optional time. Fractional seconds and UTC offsets are ignored."""
    return first_match(
        text, rf"\A\s*({ISO_DATE_PATTERN}(?:[ T]{TIME_PATTERN})?)"
    ).try_cast("timestamp_ntz")


def leading_day(text: ColumnOrName) -> Column:
    """Parse a leading date in ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``yyyyMMdd`` format."""
    date_text = first_match(text, r"\A\s*([0-9]{4}([-/]?)[0-9]{2}\2[0-9]{2})")
    return F.regexp_replace(
        date_text, "([0-9]{4})[-/]?([0-9]{2})[-/]?([0-9]{2})", "$1-$2-$3"
    ).try_cast("date")


def parse_day_month_year(text: ColumnOrName) -> Column:
    """Strictly parse a date in ``d/M/yyyy`` format. Return null if invalid."""
    date_text = first_match(text, r"\A([0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})\z")
    return F.array_join(F.reverse(F.split(date_text, "/")), "-").try_cast("date")
