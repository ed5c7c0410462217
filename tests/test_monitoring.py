"""Tests for the daily reports, the health table, the schedule and the job CLI."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tenderspark.__main__ import main
from tenderspark.jobs import monitoring
from tenderspark.operators.audit import find_missing_notices
from tenderspark.sinks.journal import Journal
from tenderspark.sources.json_files import AUDIT_ROWS
from tenderspark.sources.tables import NoticeTables
from tests.building import (
    NOW,
    make_df,
    make_inbox_file,
    make_valid_notice,
    lookups,
    stored_notice,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

TODAY = NOW.date()
YESTERDAY = NOW.date() - timedelta(days=1)


def test_report_rerun_overwrites_only_its_date_partition(spark, output):
    notices = [
        stored_notice(1, notice_type=4),
        stored_notice(2, notice_type=7, update_date=NOW - timedelta(days=1)),
    ]
    buyers_df = table(
        "customer_details",
        *({"address_id": n, "posting_id": 1, "org_country": "NA"} for n in (1, 2)),
    )
    country_names = lookups(country_name={"NA": "Namibia"})
    initial_df = monitoring.write_country_report(
        table("tender", *notices), buyers_df, country_names, output
    )
    assert (TODAY, "NA", "Namibia", 2, 0, 1) in values(initial_df, *initial_df.columns)
    monitoring.write_country_report(
        table("tender"), buyers_df, country_names, output, TODAY
    )
    assert values(
        Journal(spark, output).read_days("country_report", initial_df.schema),
        *initial_df.columns,
    ) == [
        (YESTERDAY, None, "None", 0, 1, 1),
        (YESTERDAY, "NA", "Namibia", 0, 0, 1),
        (TODAY, "NA", "Namibia", 0, 0, 0),
    ]


def test_source_report_is_ordered_by_line_number(output):
    registry_df = table("app_sources", (1, "a_idle", 1), (2, "xx_a", 1))
    tender_df = table("tender", stored_notice(1), stored_notice(2, script_name=None))
    report_df = monitoring.write_source_report(
        tender_df, registry_df, lookups(status={"1": "Running"}), output, TODAY
    )
    assert [(row.line_no, row.script_name) for row in report_df.collect()] == [
        (1, "xx_a"),
        (2, None),
        (3, "a_idle"),
    ]


def test_health_upsert_preserves_other_sources_and_dates(output):
    log_lines = [
        (1, "xx_a", YESTERDAY, "Message: No new record"),
        (2, "xx_b", TODAY, None),
    ]
    registry_df = table("app_sources", (1, "xx_a", 1), (2, "xx_b", 1))
    monitoring.update_health(
        table("log_lines", *log_lines),
        table("inbox_files"),
        registry_df,
        output,
        YESTERDAY,
        TODAY,
    )
    files_df = table(
        "inbox_files",
        make_inbox_file(
            1, [make_valid_notice(notice_type=16), make_valid_notice(notice_type="1")]
        ),
    )
    new_logs_df = table("log_lines", (3, "xx_a", TODAY, "Finished processing."))
    health_df = monitoring.update_health(
        new_logs_df, files_df, registry_df.filter("appsource_dataid = 1"), output, TODAY
    )
    assert values(
        health_df,
        "internal_code",
        "visit_date",
        "log_status",
        "notice_count",
        "other",
        "file_names",
    ) == [
        ("xx_a", YESTERDAY, "No new record", 0, 0, []),
        ("xx_a", TODAY, "Done", 2, 1, ["xx_a_2024-05-20-12-00-00.json"]),
        ("xx_b", YESTERDAY, "Not Executed", 0, 0, []),
        ("xx_b", TODAY, "Log Not Found", 0, 0, []),
    ]


def test_schedule_is_published_as_json_keyed_by_region(output):
    registry_df = table(
        "app_sources", (1, None, 1, None, None, '{"e}'), (2, "b", 13, 1, "01:00", "w")
    )
    monitoring.publish_schedule(registry_df, output)
    assert json.loads(Path(output, "schedule.json").read_text()) == {
        '{"e}': [{"script_name": None, "scheduled_time": None, "server": "Linux"}],
        "w": [{"script_name": "b", "scheduled_time": "01:00", "server": "Windows"}],
    }


def test_stored_null_notice_no_does_not_mask_missing_notices():
    audit_keys = [("XX_A_ca", "A"), ("XX_A_ca", "B"), ("yy_b", "C")]
    audit_df = make_df(
        AUDIT_ROWS,
        (
            {"script_name": name, "notice_no": notice_no, "publish_date": NOW}
            for name, notice_no in audit_keys
        ),
    )
    tender_df = table("tender", stored_notice(1, notice_no="A"), stored_notice(2))
    assert values(
        find_missing_notices(
            audit_df, tender_df, date(2024, 1, 1), source_prefix="xx_"
        ),
        "notice_no",
    ) == ["B"]


def test_cli_merge_output_is_visible_to_downstream_job(spark, tmp_path, monkeypatch):
    for name in NoticeTables.names():
        (tmp_path / f"{name}.parquet").mkdir()
    table("inbox_files", make_inbox_file(1, [make_valid_notice()])).write.parquet(
        f"{tmp_path}/inbox_files.parquet"
    )
    monkeypatch.setattr("tenderspark.__main__.build_session", lambda: spark)
    for job in ("merge", "export-xml"):
        main([job, "--tables", str(tmp_path)])
    (xml_path,) = (tmp_path / "output" / "export_xml").rglob("*.xml")
    assert xml_path.read_text().count("<Notice>") == 1
