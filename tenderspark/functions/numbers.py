"""Parse numbers in locale-specific formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName
from tenderspark.functions.text import all_matches, first_match

# Digits joined by single grouping or decimal separators, such as 1.234,50 or 1,23,456.00 or 12 000.
GROUPED_NUMBER_PATTERN = "[0-9]++(?:[., \u00a0][0-9]++)*+"
DOT_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
DOT_OR_COMMA_DECIMAL_PATTERN = "(?<![0-9])[0-9]++(?:[.,][0-9]++)?"


def parse_grouped_number(number: ColumnOrName, decimal_mark: Column) -> Column:
    """Parse a number with grouping separators as a double. Return null if it has multiple decimal marks.

    The decimal mark is a dot unless ``decimal_mark`` is a comma. All other separators are treated as grouping.
    """
    from_comma_decimal = F.translate(number, ",. \u00a0", ".")
    from_dot_decimal = F.translate(number, ", \u00a0", "")
    return (
        F.when(decimal_mark == ",", from_comma_decimal)
        .otherwise(from_dot_decimal)
        .try_cast("double")
    )


def parse_decimal(number: ColumnOrName) -> Column:
    """Parse a number as a double, accepting a dot or a comma as the decimal mark."""
    return F.translate(number, ",", ".").try_cast("double")


def extract_max_amount(text: ColumnOrName, decimal_mark: Column) -> Column:
    """Extract the largest number in the text, ignoring percentages. A range yields its upper bound."""
    numbers = F.array_remove(
        all_matches(text, f"{GROUPED_NUMBER_PATTERN} ?%|({GROUPED_NUMBER_PATTERN})"), ""
    )
    return F.array_max(
        F.transform(numbers, lambda number: parse_grouped_number(number, decimal_mark))
    )


def extract_first_percentage(text: ColumnOrName) -> Column:
    return parse_decimal(first_match(text, f"({DOT_OR_COMMA_DECIMAL_PATTERN}) ?%"))


def parse_leading_number(text: ColumnOrName) -> Column:
    """Parse the unsigned number at the start of a string, using a dot as the decimal mark."""
    return first_match(text, rf"\A({DOT_DECIMAL_PATTERN})").cast("double")


def parse_unsigned_number(text: ColumnOrName) -> Column:
    """Parse the entire string as an unsigned number, using a dot as the decimal mark."""
    return first_match(text, rf"\A({DOT_DECIMAL_PATTERN})\z").cast("double")


def parse_numeric_literal(text: ColumnOrName) -> Column:
    """Parse a numeric literal with an optional sign and exponent."""
    return first_match(
        text, r"\A\s*([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*\z"
    ).cast("double")


def parse_unsigned_integer(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    return first_match(text, r"\A([0-9]+)\z").try_cast("bigint")
