"""Tests for exported documents and files, verified with standard library parsers."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tenderspark import schemas
from tenderspark.documents.feed import PER_LOT_KEYS, export_feed
from tenderspark.jobs import exporting
from tenderspark.jobs.feed_cycle import run_feed_cycle
from tenderspark.plans import exports
from tenderspark.sinks.journal import Journal
from tenderspark.sources.tables import NoticeTables
from tests.building import (
    NOW,
    read_files,
    read_json_documents,
    read_json_files,
    make_notice_tables,
    profiles,
    create_store,
    stored_notice,
    values,
)
from tests.comparing import collect_as_dicts, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run_feed_export(store, **options):
    return export_feed(store, profiles(xx_a={"is_live": True}), **options)


def make_store_with_children(**overrides):
    criteria = [{"lot_criteria_title": title} for title in "abc"]
    return make_notice_tables(
        tender=[
            stored_notice(
                1, funding_agencies=[5], cpvs=[{"cpv_code": "03"}], **overrides
            )
        ],
        customer_details=[
            {"address_id": n, "posting_id": 1, "org_country": c}
            for n, c in [(2, "NA"), (1, "FR")]
        ],
        lot_details=[
            {
                "lot_id": "l",
                "posting_id": 1,
                "lot_title": 'A "lot"',
                "lot_criteria": criteria,
            }
        ],
        award_details=[
            {"id": name, "lot_id": "l", "posting_id": 1, "bidder_name": name}
            for name in "yx"
        ],
    )


def test_feed_rows_round_trip_through_json(tables, output):
    feed_df = export_feed(tables.notices, tables.profiles)
    expected = [
        {
            key: value
            for key, value in row.items()
            if row["lots"] is None or key not in PER_LOT_KEYS
        }
        for row in collect_as_dicts(feed_df)
    ]
    assert {len(document) for document in expected} == {35, 47}
    assert_same_rows(
        read_json_documents(exporting.write_feed(feed_df, output, NOW)), expected
    )


def test_write_feed_batches_500_documents_per_file_in_numeric_order_and_logs_them(
    spark, output
):
    store = make_notice_tables(tender=map(stored_notice, range(1001)))
    files = read_json_files(exporting.write_feed(run_feed_export(store), output, NOW))
    assert list(files) == [
        f"file_no={n}/xx_a_2024-05-20-12-30-00.json" for n in (1, 2, 3)
    ]
    ids = [
        [int(document["identifier"]) for document in documents]
        for documents in files.values()
    ]
    assert ids == [list(range(500)), list(range(500, 1000)), [1000]]
    assert values(
        Journal(spark, output).read_all("export_log", exporting.FEED_LOG_SCHEMA),
        "posting_id",
    ) == list(range(1001))


def test_compatibility_mode_duplicates_documents_and_fills_defaults():
    store = make_store_with_children(
        performance_country=["A", "B", "C"],
        tender_quantity="1.5 t",
        cpv_at_source="03000000",
    )
    columns = (
        "country",
        "quantity",
        "tenderCPVCodes",
        "vat",
        "lots[0].awardCriteria.weight",
    )
    assert values(run_feed_export(store), *columns) == [
        (c, 1.5, "03000000", None, [None] * 3) for c in ("FR", "NA")
    ]
    compat_rows = values(run_feed_export(store, compat=True), *columns)
    assert compat_rows == [
        (c, 15, "3000000", 0, [0] * 3) for c in ["FR"] * 3 + ["NA"] * 3
    ]


def test_validation_quarantines_invalid_documents_and_updates_only_is_published(output):
    notices = [
        stored_notice(1, notice_url="https://a.example"),
        stored_notice(2),
        stored_notice(3, is_published=None),
    ]
    store = make_notice_tables(
        tender=notices,
        customer_details=[{"address_id": 1, "posting_id": 1, "org_country": "NA"}],
    )
    feed_dir = exporting.write_feed(run_feed_export(store), f"{output}/feed", NOW)
    # Simulate a truncated file.
    Path(feed_dir, "file_no=1", "xx_b.json").write_text('[{"identifier": "1"')
    validation = exporting.validate_feed(feed_dir, store.tender, f"{output}/checked")
    assert values(validation.documents, "status", "posting_id", "errors") == [
        ("failed", None, None),
        ("invalid", 2, "country,tenderURL"),
        ("valid", 1, ""),
    ]
    expected = (
        row | {"is_published": False} if row["posting_id"] == 2 else row
        for row in collect_as_dicts(store.tender)
    )
    assert_same_rows(collect_as_dicts(validation.tender), expected)
    ids_by_path = {
        path: [document["identifier"] for document in documents]
        for path, documents in read_json_files(validation.files).items()
    }
    relative_path = "file_no=1/xx_a_2024-05-20-12-30-00.json"
    assert ids_by_path == {
        f"valid/{relative_path}": ["1"],
        f"invalid/{relative_path}": ["2"],
    }


def test_quantities_are_parsed_with_source_decimal_separator():
    quantity_texts = [
        ("xx_a", "1,200 pcs"),
        ("xx_a", "12 000.5 kg"),
        ("xx_b", "1.200,5 t"),
        ("xx_b", "some"),
    ]
    notices = [
        stored_notice(n, script_name=source, tender_quantity=text)
        for n, (source, text) in enumerate(quantity_texts)
    ]
    source_profiles = profiles(
        xx_a={"is_live": True}, xx_b={"is_live": True, "decimal_mark": ","}
    )
    feed_df = export_feed(make_notice_tables(tender=notices), source_profiles)
    assert [quantity for _, quantity in values(feed_df, "identifier", "quantity")] == [
        1200,
        12000.5,
        1200.5,
        None,
    ]


def test_feed_cycle_retries_interrupted_run_and_unpublishes_invalid_notices(
    output, stopped_before_commit
):
    tomorrow = NOW + timedelta(days=1)
    url_field = {"notice_url": "https://a.example"}
    store = create_store(
        output,
        tender=[
            stored_notice(1, **url_field),
            stored_notice(2),
            stored_notice(3, **url_field, update_date=tomorrow),
        ],
        customer_details=[
            {"address_id": n, "posting_id": n, "org_country": "NA"} for n in (1, 2, 3)
        ],
        app_sources=[{"appsource_dataid": 1, "internal_code": "xx_a", "is_live": True}],
    )
    with stopped_before_commit():
        run_feed_cycle(store, output, NOW)
    first_attempt_files = read_files(f"{output}/feed")
    for _ in range(2):
        store = run_feed_cycle(store, output, tomorrow)
    assert first_attempt_files.items() < read_files(f"{output}/feed").items()
    ids_by_path = {
        path: [document["identifier"] for document in documents]
        for path, documents in read_json_files(f"{output}/feed").items()
    }
    assert ids_by_path == {
        "live/xx/a/2024-05-20/xx_a_2024-05-20-12-30-00_1.json": ["1"],
        "live/xx/a/2024-05-21/xx_a_2024-05-21-12-30-00_1.json": ["3"],
    }
    log_df = store.journal.read_all("feed_log", exporting.FEED_LOG_SCHEMA)
    assert values(log_df, "posting_id", "created_time") == [
        (1, NOW),
        (2, NOW),
        (3, tomorrow),
    ]
    assert values(export_feed(store.notices, store.profiles), "identifier") == [
        "1",
        "3",
    ]


def read_xml_notices(folder: str) -> list:
    return [
        notice
        for content in read_files(folder, "*.xml").values()
        for notice in ElementTree.fromstring(content)
    ]


def test_xml_is_escaped_complete_and_embeds_valid_json(output):
    store = make_store_with_children(
        notice_title="a < b & \x01c", est_amount=1.5e10, eligibility="x\r\ny"
    )
    (notice,) = read_xml_notices(exporting.export_changed_xml(store, output, NOW))
    tags = (
        "notice_title",
        "currency",
        "est_amount",
        "qualification",
        "official_text",
        "publish_date",
    )
    expected = [
        "a < b & c",
        "",
        "15000000000",
        "x\r\ny",
        "<p>Sel</p>",
        "2024-05-20T12:30:00",
    ]
    assert [notice.findtext(tag) for tag in tags] == expected
    summary = notice.findtext("notice_summary")
    assert summary.startswith(
        "notice_summary_english:  crawled_at :  additional_source_name:"
    )
    assert [element.text for element in notice.findall("notice_contacts/country")] == [
        "FR",
        "NA",
    ]
    assert [
        element.text for element in notice.findall("award_informations/bidder_name")
    ] == ["x", "y"]
    (lot,) = json.loads(notice.findtext("lot_details"))
    assert (lot["title"], len(lot["awardDetails"]), len(lot["awardCriteria"])) == (
        'A "lot"',
        2,
        3,
    )


def test_xml_export_retries_uncommitted_run_without_data_loss_or_duplicates(
    spark, output, stopped_before_commit
):
    updated_at = NOW + timedelta(microseconds=1)
    store = make_notice_tables(
        tender=[stored_notice(1), stored_notice(2, update_date=updated_at)]
    )
    exporting.export_changed_xml(store, output, NOW)
    with stopped_before_commit():
        exporting.export_changed_xml(store, output, updated_at)
    exporting.export_changed_xml(store, output, datetime(2024, 6, 1))
    assert exporting.export_changed_xml(store, output, datetime(2024, 6, 2)) is None
    assert [notice.findtext("notice_id") for notice in read_xml_notices(output)] == [
        "1",
        "2",
    ]
    log_df = Journal(spark, output).read_all("export_log", exporting.XML_LOG_SCHEMA)
    assert values(log_df, "created_time", "script_name") == [
        (NOW, "xx_a"),
        (datetime(2024, 6, 1), "xx_a"),
    ]


def test_full_export_includes_all_columns_and_child_records(output):
    store = make_store_with_children(document_opening_time=date(2024, 1, 2))
    (notice,) = read_json_documents(
        exporting.export_full_json(
            store, output, NOW.date(), NOW.date(), sources=["xx_a"]
        )
    )
    assert list(notice) == schemas.NOTICE.names
    assert (notice["publish_date"], notice["document_opening_time"]) == (
        "2024/05/20 12:30:00",
        "2024-01-02",
    )
    assert (notice["vat"], notice["attachments"], notice["funding_agencies"]) == (
        None,
        [],
        [{"funding_agency": 5}],
    )
    (lot,) = notice["lot_details"]
    assert (list(lot), lot["lot_cpvs"]) == (schemas.NESTED_LOT.names, [])
    assert [award["id"] for award in lot["award_details"]] == ["x", "y"]


def test_full_export_rerun_with_fewer_rows_leaves_no_stale_files(output):
    for count in (5, 3):
        store = make_notice_tables(tender=map(stored_notice, range(count)))
        exporting.export_full_json(store, output, NOW.date(), NOW.date(), file_size=2)
    assert [notice["posting_id"] for notice in read_json_documents(output)] == [0, 1, 2]


@pytest.mark.parametrize(
    "query", [exports.export_xml_incremental, exports.validate_feed_and_unpublish]
)
def test_empty_store_exports_no_rows(spark, tmp_path, query):
    for name in (*NoticeTables.names(), "app_sources"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).isEmpty()
