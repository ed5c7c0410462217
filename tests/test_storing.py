"""Tests for the notice store: shredding, upserts, publishable tables and typed dumps."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tenderspark import schemas
from tenderspark.jobs import storing
from tenderspark.operators.nesting import nest_notices
from tenderspark.operators.shredding import assemble_notice_tables
from tenderspark.sinks.journal import Journal
from tenderspark.sources.landing import validate_landed_files, parse_valid_notices
from tenderspark.sources.typed_dump import as_text_type, count_cast_failures, read_dump
from tests.building import (
    NOW,
    make_df,
    make_inbox_file,
    make_valid_notice,
    make_notice_tables,
    create_store,
    stored_notice,
    table,
    values,
)
from tests.comparing import collect_as_dicts, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def strip_ids(value):
    if isinstance(value, dict):
        id_fields = ("posting_id", "lot_id", "id", "address_id", "ord")
        return {
            key: strip_ids(item) for key, item in value.items() if key not in id_fields
        }
    return [strip_ids(item) for item in value] if isinstance(value, list) else value


def test_store_shredded_round_trips_and_is_idempotent(tables, output):
    notices_df = parse_valid_notices(validate_landed_files(tables.inbox("notices")))
    initial_lot_ids = values(
        storing.store_shredded(notices_df, output)["lot_details"], "lot_id"
    )
    storing.store_shredded(notices_df, output)
    shredded_tables = storing.read_shredded(tables.spark, output)
    assert len(shredded_tables) == 13
    assert (
        values(shredded_tables["lot_details"], "lot_id")
        == initial_lot_ids
        == sorted(set(initial_lot_ids))
    )
    restored_notices = collect_as_dicts(
        nest_notices(assemble_notice_tables(shredded_tables))
    )
    assert_same_rows(
        strip_ids(restored_notices),
        strip_ids(collect_as_dicts(notices_df.select(*schemas.NOTICE.names))),
    )


def test_upsert_atomically_replaces_child_rows_and_provided_columns(
    spark, output, stopped_before_commit
):
    store = create_store(
        output,
        tender=[
            stored_notice(
                1,
                notice_type=4,
                is_published=False,
                currency="EUR",
                vat=5.0,
                performance_state=["A"],
            )
        ],
        customer_details=[{"address_id": 9, "posting_id": 1}],
        lot_details=[
            {"lot_id": "old", "posting_id": 1},
            {"lot_id": "other", "posting_id": 2},
        ],
        award_details=[
            {"id": "x", "lot_id": "old"},
            {"id": "y", "lot_id": "other", "posting_id": 1},
        ],
    )
    lots = [
        {"lot_title": str(n), "award_details": [{"bidder_name": str(n)}]}
        for n in range(11)
    ]
    record = make_valid_notice(
        vat=None, is_published=True, lot_details=lots, cpvs=[{"cpv_code": "03000000"}]
    )
    files_df = table(
        "inbox_files", make_inbox_file(1, [record], modified=NOW + timedelta(hours=1))
    )
    with stopped_before_commit("store"):
        storing.import_and_upsert(files_df, store)
    assert values(store.refreshed().read("lot_details"), "lot_id") == ["old", "other"]

    updated_store = storing.import_and_upsert(files_df, store)
    tables = updated_store.notices
    columns = (
        "posting_id",
        "is_published",
        "notice_title",
        "currency",
        "vat",
        "performance_state",
        "cpvs.cpv_code",
    )
    assert values(tables.tender, *columns) == [
        (1, False, None, "EUR", None, ["A"], ["03000000"])
    ]
    awarded_lots_df = tables.lot_details.join(tables.award_details, "lot_id")
    assert [
        row[1:] for row in values(awarded_lots_df, "lot_id", "lot_title", "bidder_name")
    ] == [
        *((str(n), str(n)) for n in range(11)),
        (None, None),
    ]
    assert (tables.customer_details.count(), tables.award_details.count()) == (0, 12)
    with pytest.raises(RuntimeError, match="another job"):
        store.change()

    # Corrupt the staged files to verify that later runs do not depend on them.
    for staged_file in Path(output).rglob("status=*/*.parquet"):
        staged_file.write_bytes(b"unreadable")
    new_files_df = table(
        "inbox_files", make_inbox_file(2, [record | {"notice_no": "N"}])
    )
    final_store = storing.import_and_upsert(files_df.union(new_files_df), updated_store)
    assert values(final_store.read("tender"), "notice_no", "is_published") == [
        (None, False),
        ("N", True),
    ]


def make_small_store():
    criteria = [{"tender_criteria_weight": weight} for weight in (0, None, 5)]
    deleted_notice = stored_notice(2, completed_steps="Deleted", local_title=None)
    return make_notice_tables(
        tender=[stored_notice(1, tender_criteria=criteria), deleted_notice],
        lot_details=[
            {"lot_id": "a", "posting_id": 1, "lot_title": " "},
            {"lot_id": "b", "posting_id": 1},
        ],
        award_details=[
            {"id": "x", "lot_id": "b", "posting_id": 2},
            {"id": "y", "posting_id": 1},
        ],
        attachments=[{"id": "p", "posting_id": 2}],
    )


def test_store_publishable_preserves_schemas_and_reports_dropped_rows(spark, output):
    publishable_tables = storing.store_publishable(make_small_store(), output)
    assert all(
        df.schema == schemas.TABLES[name] for name, df in publishable_tables.items()
    )
    row_counts_df = Journal(spark, output).read_latest(
        "dropped_rows", storing.DROPPED_ROWS_SCHEMA
    )
    assert values(row_counts_df, "table_name", "kept", "dropped") == [
        ("attachments", 0, 1),
        ("award_details", 1, 1),
        ("customer_details", 0, 0),
        ("lot_details", 2, 0),
        ("tender", 1, 1),
    ]


def test_complete_notices_are_written_with_valid_child_rows(output):
    complete_tables = storing.store_complete(make_small_store(), output)
    assert values(
        complete_tables.tender, "posting_id", "tender_criteria.tender_criteria_weight"
    ) == [(1, [5])]
    assert (
        values(complete_tables.lot_details, "lot_id"),
        values(complete_tables.award_details, "id"),
    ) == (["a"], [])


def test_read_dump_casts_to_declared_schema(spark, output):
    schema = schemas.select_fields(
        schemas.TENDER,
        "posting_id",
        "update_date",
        "pre_bid_meeting_date",
        "notice_no",
        "cpvs",
    )
    rows = [
        (
            str(2**63 - 1),
            "2017-10-15 00:30:00.000007 UTC",
            "2024-02-29",
            " 007\r\n",
            [{"is_primary": "false"}],
        ),
        ("1.5", "never", None, "", [{"cpv_code": "03", "is_primary": "maybe"}]),
    ]
    make_df(as_text_type(schema), rows).write.parquet(f"{output}/full")
    typed_df = read_dump(spark, f"{output}/full", schema)
    assert values(typed_df, *schema.names) == [
        (None, None, None, "", [("03", None)]),
        (
            2**63 - 1,
            datetime(2017, 10, 15, 0, 30, 0, 7),
            date(2024, 2, 29),
            " 007\r\n",
            [(None, False)],
        ),
    ]
    assert count_cast_failures(typed_df) == 3

    make_df(as_text_type(schema), []).write.json(f"{output}/empty")
    empty_df = read_dump(spark, f"{output}/empty", schemas.TENDER, "json").drop(
        "unfit_values"
    )
    assert (empty_df.count(), empty_df.schema) == (0, schemas.TENDER)
