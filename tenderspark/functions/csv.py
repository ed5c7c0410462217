"""Splitting and writing CSV text that is held in a column, where the file readers do not reach."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName
from tenderspark.functions.text import all_matches

# A quote opens a field only at its start, and a backslash is plain text.
QUOTED_TEXT_PATTERN = '(?:[^"]+|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?)?+(?>[^,\r\n]*)'


def split_csv_records(text: ColumnOrName) -> Column:
    """The non-empty records of a CSV text. Line breaks inside quotes stay within their record."""
    return all_matches(text, rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+", 0)


def csv_fields(record: ColumnOrName) -> Column:
    """The unquoted fields of one record, however many it has."""

    def unquote(field: Column) -> Column:
        inner, rest = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(
        all_matches(F.concat(F.lit(","), record), f",({FIELD_PATTERN})"), unquote
    )


def format_csv_record(fields: ColumnOrName) -> Column:
    """One record with every field quoted."""
    escaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))
