"""Read exported batch files back to verify what customers will receive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import storage
from tenderspark.functions.text import before
from tenderspark.operators.projection import with_computed

XML_NOTICE_SCHEMA = """
    notice_id bigint, notice_no string, notice_title string, notice_source string, notice_type string,
    procurement_method string, performance_country string, city string, lot_details string,
    notice_documents array<struct<external_url: string>>,
    notice_fundings array<struct<funding_agency: string>>,
    award_informations array<struct<bidder_name: string>>,
    notice_cpv_mapping array<struct<cpv_code: string>>,
    notice_contacts array<struct<org_name: string>>
"""


def read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and ``content`` of all files under a folder. A missing folder yields no rows."""
    if not storage.exists(spark, folder):
        return storage.empty_frame(spark, "struct<path string, content binary>")
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select("path", "content")
    )


def read_json_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read each JSON ``document`` under a folder with its ``path``, ``batch``, ``file_no`` and ``schema`` fields."""
    lines = _read_delimited_text(spark, folder, "\n").filter("startswith(value, '{')")
    # The parser stops at the end of the object, so the trailing comma is stripped only for callers using the raw text.
    parsed = with_computed(
        lines, _fields=F.from_json("value", schema, {"mode": "FAILFAST"})
    )
    document = F.expr(
        "left(value, length(value) - int(endswith(value, ','))) AS document"
    )
    return parsed.select(*lines.drop("value").columns, document, "_fields.*")


def read_xml_documents(
    spark: SparkSession, folder: str, schema: str = XML_NOTICE_SCHEMA
) -> DataFrame:
    """Read each XML ``Notice`` under a folder with its ``batch``, ``file_no`` and ``schema`` fields."""
    fragments = _read_delimited_text(spark, folder, "<Notice>").filter(
        "contains(value, '</Notice>')"
    )
    document = F.concat(F.lit("<Notice>"), before("value", "</Notices>"))
    parsed = F.from_xml(
        document, schema, {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}
    )
    return with_computed(fragments, _elements=parsed).select(
        "batch", "file_no", "_elements.*"
    )


def _read_delimited_text(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    if storage.exists(spark, folder):
        records = spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)
        records = records.select("value", "_metadata.file_path")
    else:
        records = storage.empty_frame(spark, "struct<value string, file_path string>")
    return records.selectExpr(
        "value",
        "url_decode(replace(file_path, '+', '%2B')) AS path",
        r"CAST(nullif(regexp_extract(file_path, r'/batch=([0-9]+)/[^/]*/[^/]*\z'), '') AS INT) AS batch",
        r"CAST(nullif(regexp_extract(file_path, r'/file_no=([0-9]+)/[^/]*\z'), '') AS INT) AS file_no",
    )
