"""Validate and parse the notice files landed by scrapers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderspark import schemas
from tenderspark.operators.validation import LANDING_RULES, Rule, validate_records
from tenderspark.sources.json_files import (
    allow_duplicate_json_keys,
    read_json_records,
    unpack_records,
)

# Lineage columns. Sorting by them in this order also ranks records from oldest to newest.
RECORD_ORIGIN = ("modified", "file_id", "position")


def validate_landed_files(
    files: DataFrame, rules: Sequence[Rule] = LANDING_RULES
) -> DataFrame:
    """Return every record with its validation ``status`` and ``errors``, plus one row per unparseable file."""
    return validate_records(
        read_json_records(files.select("file_id", "file_name", "modified", "content")),
        rules,
    )


def parse_valid_notices(
    records: DataFrame, schema: StructType = schemas.NOTICE, *keep_cols: str
) -> DataFrame:
    """Parse valid records, newly validated or staged, into typed notices. A narrower schema is cheaper to read."""
    valid_records = records.filter("status = 'valid'")
    if "record" not in valid_records.columns:
        allow_duplicate_json_keys(records.sparkSession)
        valid_records = valid_records.withColumn("record", F.parse_json("json_text"))
    return unpack_records(valid_records, schema, *RECORD_ORIGIN, *keep_cols)
