"""Read daily CSV dumps of notices, encoded as windows-1252 with an optional preamble and multiline fields."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.arrays import first_entry, let, compact_array, struct_of
from tenderspark.functions.csv import csv_fields, split_csv_records
from tenderspark.functions.dates import parse_leading_timestamp
from tenderspark.functions.numbers import parse_numeric_literal
from tenderspark.functions.text import (
    map_by_keyword,
    cleaned,
    from_latin_1_to_windows_1252,
    trimmed,
)
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.projection import with_computed
from tenderspark.sources.inbox import landed_file_id
from tenderspark.storage import materialize

# Maps each output column to its CSV header. A dump may have extra columns and any column order.
HEADERS = {
    "solicitation_no": "Sol#",
    "local_title": "Title",
    "document_type_description": "Type",
    "posted": "PostedDate",
    "response_deadline": "ResponseDeadLine",
    "buyer_name": "Department/Ind.Agency",
    "place_of_performance": "PopCountry",
    "primary_contact": "PrimaryContactFullname",
    "secondary_contact": "SecondaryContactFullname",
    "award_no": "AwardNumber",
    "awardee": "Awardee",
    "award_amount": "Award$",
    "notice_url": "Link",
    "local_description": "Description",
}

# Maps keywords in the Type column to notice types, in match priority order.
NOTICE_TYPE_BY_LABEL = {
    "Sources Sought": codes.TENDER,
    "Solicitation": codes.TENDER,
    "Presolicitation": codes.TENDER,
    "Special Notice": codes.TENDER,
    "Sale of Surplus Property": codes.TENDER,
    "Award Notice": codes.AWARD,
    "Justification": codes.AMENDMENT,
    "Modification/Amendment/Cancel": codes.AMENDMENT,
}

HEADER_START = "Sol#,"
RAW_RECORD_CSV_OPTIONS = {
    "encoding": "ISO-8859-1",
    "multiLine": "true",
    "escape": '"',
    "columnNameOfCorruptRecord": "record",
    "columnPruning": "false",
}

LANGUAGE, CURRENCY, COUNTRY = "EN", "USD", "US"


def read_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per data record with its ``record_no``, raw ``record`` text and cleaned values.

    ``is_whole`` is true when the record has the same field count as the header. Records are
    repartitioned before their fields are parsed, so each dump is processed in parallel.
    """
    body = F.regexp_extract(
        F.decode("content", "ISO-8859-1"), f"(?msd)^{HEADER_START}.*", 0
    )
    records = (
        with_computed(files, records=split_csv_records(body))
        .select(
            "file_id",
            "records",
            _parse_header_layout(first_entry("records")).alias("layout"),
        )
        .selectExpr("file_id", "layout", "posexplode(records) AS (record_no, record)")
    )
    return _with_values(records)


def stream_csv_records(
    spark: SparkSession, folder: str, file_ids: Collection[int]
) -> DataFrame:
    """Like :func:`read_csv_records`, but read selected files from a folder without loading a whole dump into memory."""
    # With a single data column, the reader treats every wider record as corrupt and returns its raw text.
    reader = spark.read.schema("only_field string, record string").options(
        **RAW_RECORD_CSV_OPTIONS
    )
    lines = materialize(
        reader.csv(folder, recursiveFileLookup=True)
        .select(
            landed_file_id().alias("file_id"),
            F.coalesce("record", "only_field", F.lit("")).alias("record"),
        )
        .filter(F.col("file_id").isin(*file_ids))
        .withColumn("line", F.monotonically_increasing_id())
    )
    headers = (
        lines.filter(F.col("record").startswith(HEADER_START))
        .groupBy("file_id")
        .agg(
            F.min("line").alias("header_line"),
            F.min_by("record", "line").alias("header"),
        )
        .select(
            "file_id",
            "header_line",
            _parse_header_layout(F.col("header")).alias("layout"),
        )
    )
    records = skew_safe_join(
        lines, broadcast_if_result_small(headers), ["file_id"], "inner"
    )
    return _with_values(
        records.selectExpr(
            "file_id", "layout", "int(line - header_line) AS record_no", "record"
        )
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the header's field count and the zero-based index of each column in :data:`HEADERS`."""

    def build_layout(names: Column) -> Column:
        indices = F.transform(
            F.lit(list(HEADERS.values())),
            lambda name: F.array_position(names, name).cast("int") - 1,
        )
        return struct_of(width=F.array_size(names), places=indices)

    return let(F.transform(csv_fields(header), trimmed), build_layout)


def _with_values(records: DataFrame) -> DataFrame:
    repartitioned = records.filter("record_no > 0").repartition("file_id", "record_no")
    decoded = repartitioned.withColumn(
        "record", from_latin_1_to_windows_1252(F.col("record"))
    )
    values = {
        name: cleaned(F.expr(f"get(fields, layout.places[{index}])"))
        for index, name in enumerate(HEADERS)
    }
    return (
        with_computed(decoded, fields=csv_fields("record"))
        .withColumns(values)
        .selectExpr(
            "file_id",
            "record_no",
            "record",
            "size(fields) = layout.width AS is_whole",
            *HEADERS,
        )
    )


def build_csv_notices(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Build one notice per well-formed record. Awards use the award number and reference their solicitation."""
    is_award = F.expr(f"notice_type <=> {codes.AWARD}")
    notice_no_from_url = cleaned(
        F.regexp_extract("notice_url", "(?s)opp/(.*?)/view", 1)
    )
    return (
        lookups.map_values(
            records.filter("is_whole"), "place_of_performance", "country", "country"
        )
        .withColumn(
            "notice_type",
            map_by_keyword("document_type_description", NOTICE_TYPE_BY_LABEL).cast(
                "bigint"
            ),
        )
        .withColumns(
            {
                "notice_no": F.coalesce(
                    F.when(is_award, F.col("award_no")).otherwise(
                        F.col("solicitation_no")
                    ),
                    notice_no_from_url,
                ),
                "related_tender_id": F.when(is_award, F.col("solicitation_no")),
                "bidder_name": F.when(is_award, F.col("awardee")),
                "award_value": F.when(is_award, parse_numeric_literal("award_amount")),
                "publish_date": parse_leading_timestamp("posted"),
                "notice_deadline": parse_leading_timestamp("response_deadline"),
                "country": F.coalesce("country", F.lit(COUNTRY)),
                "contacts": F.concat(
                    F.array("primary_contact"), compact_array("secondary_contact")
                ),
            }
        )
    )


def nest_csv_notices(notices: DataFrame) -> DataFrame:
    """Add constant and nested columns to CSV notices: one buyer per contact, and one lot if there is an award."""

    def build_buyer(contact):
        return struct_of(
            org_name="buyer_name", org_country=F.lit(COUNTRY), contact_person=contact
        )

    awarded_lot = F.expr(
        "struct(1 AS lot_number, local_title AS lot_title, array() AS lot_cpvs, array() AS lot_criteria,"
        " array(struct(bidder_name, award_value AS netawardvaluelc)) AS award_details)"
    )
    has_award = F.expr("bidder_name IS NOT NULL OR award_value IS NOT NULL")
    return notices.withColumns(
        {
            "main_language": F.lit(LANGUAGE),
            "currency": F.lit(CURRENCY),
            "notice_text": F.col("record"),
            "notice_summary_english": F.col("local_description"),
            "performance_country": F.array(struct_of(performance_country="country")),
            "customer_details": F.transform("contacts", build_buyer),
            "is_lot_default": has_award,
            "lot_details": F.when(has_award, F.array(awarded_lot)),
        }
    )
