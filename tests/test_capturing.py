"""Tests for extracting notices from saved pages and scraped rows, and tables from attached documents."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.jobs import capturing
from tenderspark.sinks.journal import Journal
from tests import odd_rows
from tests.building import (
    NOW,
    read_files,
    make_df,
    read_json_documents,
    lookups,
    profiles,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

PROFILE = {
    "notice_type": 4,
    "buyer_name": "Town",
    "base_url": "https://a.example",
    "date_formats": ["%d/%m/%Y"],
    "cell_fields": ["notice_no", "published"],
}
DETAIL_HTML = (
    "<dt>Procedure</dt><dd>open call</dd><a href='t.pdf'>Terms</a><a href='p'>Print</a>"
)


def make_portal_pages():
    listing_html = """<tr><td><a href="/1">N1</a></td><td>20/5/2024</td></tr>
        <tr><td>N2</td><td>31/2/2024</td></tr><tr><td>N3</td><td>1/1/2020</td></tr>"""
    return table(
        "portal_pages",
        (1, "xx_a", "listing", "list", NOW, listing_html),
        (2, "xx_a", "detail", "https://a.example/1", NOW, DETAIL_HTML),
        (3, "xx_b", "listing", "list", NOW, "<tr><td>M1</td></tr>"),
    )


def test_capture_nests_notices_logs_field_errors_and_skips_delivered_notices(
    spark, output
):
    lookup_tables = lookups(
        page_label={"Procedure": "procedure"},
        procedure={"Open call": "Open"},
        skip_caption={"print": "x"},
    )
    source_profiles = profiles(xx_a=PROFILE, xx_b=PROFILE)
    capturing.capture_notices(
        make_portal_pages(), source_profiles, lookup_tables, output, NOW, source="xx_a"
    )
    first, second = read_json_documents(f"{output}/files")
    assert (first["notice_text"], first["type_of_procedure"]) == (DETAIL_HTML, "Open")
    assert first["attachments"] == [
        {"file_name": "Terms", "external_url": "https://a.example/t.pdf"}
    ]
    assert (second["notice_no"], second["customer_details"]) == (
        "N2",
        [{"org_name": "Town"}],
    )
    errors_df = Journal(spark, output).read_all(
        "field_errors", capturing.FIELD_ERRORS_SCHEMA
    )
    assert values(errors_df, "position", "field") == [(2, "publish_date")]

    capturing.capture_notices(
        make_portal_pages(), source_profiles, lookup_tables, output, NOW
    )
    assert [
        notice["notice_no"] for notice in read_json_documents(f"{output}/files")
    ] == ["N1", "N2", "M1"]


def test_normalize_rows_applies_source_specific_transform_and_keeps_field_errors(
    output,
):
    row = {
        "run_id": 1,
        "crawled_at": NOW,
        "title": "Road salt",
        "published_text": "soon",
        "amount_text": "12",
    }
    listing_df = table(
        "listing_rows",
        row | {"row_id": 1, "script_name": "xx_a"},
        row | {"row_id": 2, "script_name": "xx_b"},
    )
    source_transforms = {
        "xx_b": lambda df: df.withColumn("local_title", F.upper("local_title")).drop(
            "grossbudgetlc"
        )
    }
    notices_df = capturing.normalize_rows(
        listing_df, profiles(xx_a=PROFILE), lookups(), output, source_transforms
    )
    assert notices_df.columns == ["row_id", "field_errors", *schemas.NOTICE.names]
    assert values(
        notices_df, "row_id", "local_title", "grossbudgetlc", "field_errors"
    ) == [
        (1, "Road salt", 12, ["publish_date"]),
        (2, "ROAD SALT", None, ["publish_date"]),
    ]


def test_backfill_writes_missing_notices(output):
    row = {
        "run_id": 1,
        "crawled_at": NOW,
        "script_name": "xx_a",
        "title": "Salt",
        "published_text": "1/1/2020",
    }
    listing_df = table(
        "listing_rows",
        row | {"row_id": 1, "notice_no": " N1 "},
        row | {"row_id": 2, "notice_no": "N2"},
    )
    missing_df = make_df(
        "portal string, notice_no string",
        [("xx_a", "N1"), ("xx_a", "N1"), ("xx_b", "N2")],
    )
    capturing.backfill_notices(
        listing_df, missing_df, profiles(xx_a=PROFILE), lookups(), output, NOW
    )
    (notice,) = read_json_documents(f"{output}/files")
    assert (notice["notice_no"], notice["publish_date"]) == (
        "N1",
        "2020/01/01 00:00:00",
    )
    assert (
        notice["notice_title"],
        notice["notice_text"],
        len(notice["identifier"]),
    ) == ("Salt", "Salt\n1/1/2020", 64)


def test_document_tables_round_trip_through_csv(output):
    rows_df = capturing.save_document_tables(
        table("table_cells", *odd_rows.TABLE_CELLS), output
    )
    files = read_files(f"{output}/csv/batch=1", "*.csv")
    assert set(files) == {f"{doc_id}.csv" for doc_id in values(rows_df, "doc_id")}
    csv_rows = list(csv.reader(io.StringIO(files["1.csv"].decode(), newline="")))
    assert csv_rows == [
        cells for _, cells in values(rows_df.filter("doc_id = 1"), "row_index", "cells")
    ]
    assert csv_rows[:2] == [
        ["Article", " full WORDING", ""],
        ['sterile gauze, "pad"\r\nwide', "", ""],
    ]
