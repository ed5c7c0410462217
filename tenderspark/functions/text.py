"""Text cleaning and marker-based value extraction."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, coalesce_to_empty

# Scraped text is padded with line breaks and non-breaking spaces as well as regular spaces.
WHITE_SPACE = " \t\r\n\u00a0"


def null_if_empty(text: ColumnOrName) -> Column:
    # Avoid Spark's nullif: it adds a full-row projection and evaluates its input twice inside a lambda.
    return F.get(F.array_remove(F.array(text), ""), 0)


def trimmed(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def cleaned(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def caseless(text: ColumnOrName) -> Column:
    """Clean and lowercase a string for case-insensitive comparison."""
    return F.lower(cleaned(text))


def clean_entries(texts: ColumnOrName) -> Column:
    """Trim each array element and drop nulls and blanks. Never returns null."""
    return coalesce_to_empty(
        F.array_remove(F.array_compact(F.transform(texts, trimmed)), "")
    )


def join_with_commas(texts: ColumnOrName) -> Column:
    """Join array elements with commas, returning null if the result is empty."""
    return null_if_empty(F.array_join(texts, ","))


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def all_matches(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(*texts: ColumnOrName) -> Column:
    """Tokenize the columns into distinct lowercase words (sequences of letters)."""
    return F.array_distinct(
        F.transform(all_matches(F.concat_ws(" ", *texts), r"\p{L}+", 0), F.lower)
    )


def escape_regex(text: ColumnOrName) -> Column:
    """Escape a string so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def before(text: ColumnOrName, marker: str) -> Column:
    """Return the substring before the first ``marker``, or the whole string if it is not found."""
    return F.substring_index(text, marker, 1)


def after(text: ColumnOrName, marker: str) -> Column:
    """Return the substring after the first ``marker``, or an empty string if it is not found."""
    return F.regexp_extract(text, f"(?s){re.escape(marker)}(.*)", 1)


def extract_before_marker(text: ColumnOrName, *markers: str) -> Column:
    """Try the markers in order and return the cleaned text before the first that matches, or all of it if none do."""
    prefixes = (
        F.when(F.contains(text, F.lit(marker)), before(text, marker))
        for marker in markers
    )
    return cleaned(F.coalesce(*prefixes, text))


def extract_after_label(text: ColumnOrName, label: str) -> Column:
    """Return the cleaned remainder of the line after the first occurrence of ``label``."""
    return cleaned(F.regexp_extract(text, rf"{re.escape(label)}([^\n]*)", 1))


def map_by_keyword(text: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Return the value for the first keyword, in mapping order, that the text contains."""
    return F.coalesce(
        *(
            F.when(F.contains(text, F.lit(keyword)), value)
            for keyword, value in mapping.items()
        )
    )


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content)


def from_latin_1_to_windows_1252(text: Column) -> Column:
    """Repair Windows-1252 text that was decoded as Latin-1. The encodings differ in only 32 byte values."""
    differing_bytes = bytes(range(0x80, 0xA0))
    corrected = F.translate(
        text,
        differing_bytes.decode("latin-1"),
        differing_bytes.decode("cp1252", errors="replace"),
    )
    # translate is slow, so first check for 0xC2, the UTF-8 lead byte of every affected character.
    return F.when(F.contains(text.cast("binary"), F.lit(b"\xc2")), corrected).otherwise(
        text
    )
