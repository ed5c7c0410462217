"""Read two-column CSV lookup files, which source maintainers upload individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.csv import csv_fields, split_csv_records
from tenderspark.functions.text import cleaned
from tenderspark.operators.joins import last_per_key
from tenderspark.operators.projection import explode_numbered


def read_lookups(files: DataFrame) -> DataFrame:
    """Return one lookup table row per key from the latest version of each file.

    The first record for a key provides the value, and its position in the file is the ``entry_id``.
    ``has_conflict`` flags keys with more than one distinct value.
    """
    latest_files = last_per_key(files, ["file_name"], ["modified", "file_id"])
    text = F.regexp_replace(F.make_valid_utf8("content"), r"\A\x{FEFF}", "")
    records = F.transform(
        split_csv_records(text), lambda record: F.transform(csv_fields(record), cleaned)
    )
    return (
        explode_numbered(latest_files, ["file_name"], records, "fields")
        .withColumns(
            {
                "lookup_name": F.regexp_replace("file_name", r"\.csv\z", ""),
                "lookup_key": F.lower(F.get("fields", 0)),
                "value": F.get("fields", 1),
            }
        )
        .filter("lookup_key IS NOT NULL AND value IS NOT NULL")
        .filter("NOT (position = 1 AND lookup_key = 'key' AND lower(value) = 'value')")
        .groupBy("lookup_name", "lookup_key")
        .agg(
            F.expr("min_by(value, struct(position, file_name)) AS lookup_value"),
            F.expr("CAST(count(*) AS INT) AS entries"),
            F.expr("min(value) <> max(value) AS has_conflict"),
            F.expr("CAST(min(position) AS BIGINT) AS entry_id"),
        )
    )
