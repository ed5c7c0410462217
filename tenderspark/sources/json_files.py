"""Read files containing a JSON array of records: landed notices, audit re-crawls and exported documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderspark import schemas
from tenderspark.functions import variants
from tenderspark.functions.arrays import let, struct_of
from tenderspark.functions.dates import timestamp_literal
from tenderspark.functions.identity import hash_columns
from tenderspark.functions.text import decode_utf8
from tenderspark.operators.projection import with_computed

AUDIT_RECORD = schemas.record(
    (schemas.STRING, "script_name notice_no local_title notice_url"),
    (schemas.TIMESTAMP, "publish_date notice_deadline crawled_at"),
)
AUDIT_ROWS = schemas.record(
    (schemas.BIGINT, "file_id"),
    (schemas.INT, "position"),
    (schemas.STRING, "id script_name notice_no"),
    (schemas.BIGINT, "notice_type"),
    (schemas.STRING, "local_title notice_url"),
    (schemas.TIMESTAMP, "publish_date notice_deadline crawled_at update_date"),
    (schemas.STRING, "method_name"),
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate JSON key instead of rejecting the document.

    Spark reads this setting each time a plan executes, so it must stay enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_elements(files: DataFrame) -> DataFrame:
    """Add ``elements``, each with its raw ``json_text`` and parsed ``record``. Null if the file is not a JSON array.

    Elements are parsed individually. A well-formed element that is too large for the parser has a null ``record``.
    """

    def parse_element(text: Column) -> Column:
        return struct_of(json_text=text, record=F.try_parse_json(text))

    def null_if_malformed(elements: Column) -> Column:
        all_valid = F.forall(
            elements,
            lambda elem: F.isnotnull(elem.record) | variants.is_json(elem.json_text),
        )
        return F.when(all_valid, elements)

    allow_duplicate_json_keys(files.sparkSession)
    raw_elements = let(decode_utf8("content"), variants.split_json_array)
    return with_computed(
        files, elements=let(F.transform(raw_elements, parse_element), null_if_malformed)
    )


def read_json_records(files: DataFrame) -> DataFrame:
    """Return one row per array element, with the file's columns plus ``position``, ``json_text`` and ``record``.

    A file that is not a JSON array yields a single row at position 0 with null ``json_text`` and ``record``.
    ``content`` is set only when ``record`` is null, and holds the invalid file or the oversized element.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    return (
        with_json_elements(files)
        .selectExpr(
            *metadata_cols, "IF(elements IS NULL, content, NULL) AS content", "elements"
        )
        .selectExpr(*files.columns, "posexplode_outer(elements) AS (position, element)")
        .filter("position IS NOT NULL OR content IS NOT NULL")
        .selectExpr(
            *metadata_cols,
            "IF(element.record IS NULL, coalesce(content, binary(element.json_text)), NULL) AS content",
            "coalesce(position + 1, 0) AS position",
            "element.*",
        )
    )


def unpack_records(
    records: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Expand the variant ``record`` into the columns of ``schema``, retaining ``keep_cols``.

    Values that cannot be cast become null. Arrays drop elements that cannot be cast and are never null.
    """
    typed = F.col("record").try_cast(variants.with_temporal_types_as_strings(schema))
    unpacked = with_computed(records, _typed=typed).select(*keep_cols, "_typed.*")
    return unpacked.withColumns(
        {
            field.name: variants.convert_json_value(F.expr(field.name), field.dataType)
            for field in schema
            if variants.needs_conversion(field.dataType)
        }
    )


def build_audit_rows(records: DataFrame, run_time: datetime) -> DataFrame:
    """Build audit table rows from re-crawl records. IDs are deterministic across retries."""
    notice_type = variants.json_integer(
        variants.get_json_field("record", "notice_type")
    )
    objects = records.filter(variants.is_json_object(F.col("record"))).withColumn(
        "notice_type", notice_type
    )
    return (
        unpack_records(objects, AUDIT_RECORD, "file_id", "position", "notice_type")
        .withColumns(
            {
                "id": hash_columns("file_id", "position"),
                "update_date": timestamp_literal(run_time),
            }
        )
        .to(AUDIT_ROWS)
    )
