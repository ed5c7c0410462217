"""Parse the file name, type and size of notice attachments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import (
    ColumnOrName,
    coalesce_to_empty,
    map_code,
    struct_of,
)
from tenderspark.functions.numbers import DOT_OR_COMMA_DECIMAL_PATTERN, parse_decimal
from tenderspark.functions.text import cleaned, first_match

# Bytes per file size unit, covering the abbreviations used by English and French portals.
SIZE_UNITS = {
    "bytes": 1,
    "kb": 1024,
    "ko": 1024,
    "mb": 1024**2,
    "mo": 1024**2,
    "gb": 1024**3,
    "go": 1024**3,
}
EXTENSION_PATTERN = r"\.([^.]*+)\z"


def parse_size_bytes(text: ColumnOrName) -> Column:
    """Parse the first file size in the text, such as ``1,5 Mo``, into bytes."""
    pattern = f"(?i)({DOT_OR_COMMA_DECIMAL_PATTERN}) *+({'|'.join(SIZE_UNITS)})"
    return parse_decimal(first_match(text, pattern)) * map_code(
        F.lower(first_match(text, pattern, 2)), SIZE_UNITS
    )


def parse_attachment_metadata(attachments: ColumnOrName) -> Column:
    """Convert an array of ``(file_name, size_text)`` structs to ``(file_name, file_type, file_size)``."""

    def parse_attachment(attachment: Column) -> Column:
        name = attachment.file_name
        return struct_of(
            file_name=cleaned(F.regexp_replace(name, EXTENSION_PATTERN, "")),
            file_type=cleaned(F.regexp_extract(name, EXTENSION_PATTERN, 1)),
            file_size=parse_size_bytes(attachment.size_text),
        )

    return coalesce_to_empty(F.transform(attachments, parse_attachment))
