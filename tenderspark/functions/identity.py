"""Names and keys that identify sources, portals and notices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.arrays import ColumnOrName, map_code

# Natural key of a notice. These columns are compared with null-safe equality.
NOTICE_KEY_COLUMNS = ("script_name", "notice_no", "notice_type", "notice_url")


def extract_portal(source_name: ColumnOrName) -> Column:
    """Extract the lowercase ``<country>_<site>`` prefix from a source name."""
    return F.lower(F.substring_index(source_name, "_", 2))


def source_suffix(notice_type: ColumnOrName) -> Column:
    """Map a notice type to its source name suffix."""
    return map_code(notice_type, codes.SOURCE_SUFFIXES, codes.TENDER_SUFFIX)


def build_source_name(portal: str, notice_type: ColumnOrName) -> Column:
    return F.concat(F.lit(f"{portal}_"), source_suffix(notice_type))


def hash_columns(*columns: str) -> Column:
    """Return a SHA-256 hash of the columns. JSON encoding keeps nulls and column boundaries unambiguous."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
