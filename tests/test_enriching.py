"""Tests for enriching notices with CPV codes, translations and lots from attached documents."""

import pytest

from tenderspark import schemas
from tenderspark.jobs import capturing, enriching, storing
from tenderspark.sinks.journal import Journal
from tests.building import (
    NOW,
    make_df,
    make_inbox_file,
    lookups,
    profiles,
    create_store,
    stored_notice,
    table,
    values,
)
from tests.comparing import collect_as_dicts, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_cpv_codes_come_from_text_then_category_with_keyword_fallback(spark, output):
    row = {
        "run_id": 1,
        "script_name": "xx_a",
        "crawled_at": NOW,
        "title": "Road SALT and grit",
    }
    listing_df = table(
        "listing_rows",
        row | {"row_id": 1, "cpv_text": "03000000-1, 03000000", "category": "farming"},
        row | {"row_id": 2, "cpv_text": "34927100", "category": " Winter "},
        row | {"row_id": 3, "title": "Nothing known", "category": "Winter"},
    )
    lookup_tables = lookups(
        category_cpv={"Farming": "16000000#03000000"},
        cpv_keyword={"salt": "34927100", "grit": "14212100", "road": "45000000"},
        cpv_blocked={"45000000": "too broad", "16000000": "too broad"},
    )
    notices_df = capturing.normalize_with_cpvs(
        listing_df, profiles(), lookup_tables, output
    )
    assert values(
        notices_df,
        "row_id",
        "cpvs.cpv_code",
        "cpv_origins",
        "cpv_at_source",
        "class_at_source",
    ) == [
        (
            1,
            ["03000000", "16000000"],
            ["stated", "category"],
            "03000000,16000000",
            "CPV",
        ),
        (2, ["34927100", "14212100"], ["stated", "keyword"], "34927100", "CPV"),
        (3, [], [], None, None),
    ]
    report_schema = schemas.record(
        (schemas.STRING, "category"), (schemas.BIGINT, "notices")
    )
    assert values(
        Journal(spark, output).read_latest("unmapped_categories", report_schema),
        *report_schema.names,
    ) == [("Winter", 2)]


def test_uploaded_lookup_backfills_missing_translations(output):
    french_notice = stored_notice(
        1,
        main_language="FR",
        notice_title=None,
        local_title=" SEL ",
        local_description="Du sel",
    )
    store = create_store(
        output,
        tender=[
            french_notice,
            stored_notice(2, main_language="FR", notice_title="Eau", local_title="Eau"),
        ],
        lot_details=[
            {"lot_id": "a", "posting_id": 1, "lot_title": "Eau"},
            {"lot_id": "b", "lot_title": "Orphan"},
        ],
        lookups=[(1, "translate_FR", "sel", "salt")],
    )
    store = enriching.apply_stored_translations(store)
    translated_columns = ("notice_title", "notice_summary_english")
    assert values(store.read("tender"), *translated_columns) == [
        ("Eau", None),
        ("salt", None),
    ]
    backlog_df = store.journal.read_latest("backlog", enriching.BACKLOG_SCHEMA)
    assert values(backlog_df, *backlog_df.columns) == [
        ("FR", "Du sel", 1),
        ("FR", "Eau", 3),
    ]

    upload_df = table(
        "inbox_files", make_inbox_file(1, b"eau,water", "translate_FR.csv")
    )
    store = enriching.apply_stored_translations(
        storing.upload_lookups(upload_df, store)
    )
    assert values(store.read("tender"), *translated_columns) == [
        ("salt", None),
        ("water", "water"),
    ]
    assert values(store.read("lot_details"), "lot_title_english") == ["Orphan", "water"]


def test_attach_document_lots_replaces_default_lot_and_is_idempotent(output):
    header = ["Item", "full wording", " Long Description", "Contract Period"]
    table_rows = [header, ["Gauze", "a", "b", "1 year"], ["Tape", "c"]]
    cells = [
        (7, 1, row, col, text)
        for row, texts in enumerate(table_rows, 1)
        for col, text in enumerate(texts, 1)
    ]
    store = create_store(
        output,
        tender=[
            stored_notice(1, is_lot_default=True),
            stored_notice(2, notice_type=16),
            stored_notice(3),
        ],
        lot_details=[
            {"lot_id": f"l{n}", "posting_id": n, "lot_title": "Stored"} for n in (1, 2)
        ],
        attachments=[{"id": f"a{n}", "posting_id": n} for n in (1, 2, 3)],
        table_cells=cells,
        lookups=[(1, "header_title", "item", "yes")],
    )
    links_df = make_df(
        enriching.LINKS_SCHEMA, [("a1", 7), ("a2", 7), ("a2", 7), ("a3", 8)]
    )
    store = enriching.attach_document_lots(store, links_df)
    columns = (
        "posting_id",
        "lot_title",
        "lot_description",
        "contract_duration",
        "lot_is_canceled",
    )
    assert values(store.read("lot_details"), *columns) == [
        (1, "Gauze", "b", "1 year", False),
        (1, "Tape", "c", None, False),
        (2, "Gauze", "b", "1 year", True),
        (2, "Stored", None, None, None),
        (2, "Tape", "c", None, True),
    ]
    assert values(store.read("tender"), "posting_id", "is_lot_default") == [
        (1, False),
        (2, False),
        (3, None),
    ]
    assert values(
        store.journal.read_latest("documents_without_lots", enriching.LINKS_SCHEMA),
        "doc_id",
    ) == [8]
    rerun_store = enriching.attach_document_lots(store, links_df)
    assert_same_rows(
        collect_as_dicts(rerun_store.read("lot_details")),
        collect_as_dicts(store.read("lot_details")),
    )
