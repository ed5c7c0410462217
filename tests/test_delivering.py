"""Tests for delivery directories, manifests and the end-to-end pipeline from landing to delivery."""

from pathlib import Path

import pytest

from tenderspark.jobs.chain import run_landing_to_delivery, run_sources_to_feed
from tenderspark.jobs.delivering import deliver_files, write_manifests
from tenderspark.sources.landing import validate_landed_files
from tests.building import (
    NOW,
    read_files,
    read_json_documents,
    read_json_files,
    make_inbox_file,
    make_valid_notice,
    profiles,
    create_store,
    table,
    values,
)
from tests.odd_rows import CSV_HEADER

pytestmark = pytest.mark.usefixtures("spark")

TIMESTAMP_SUFFIX = "2024-01-01-00-00-00.json"


def test_delivers_files_unchanged_and_exactly_once_to_feed_and_partner_dirs(
    output, stopped_before_commit
):
    live_profiles = profiles(xx_a={"is_live": True})
    # The contents are dummy bytes that distinguish the files, not valid notices.
    files = [
        make_inbox_file(5, b"\xff5", f"xx_a_{TIMESTAMP_SUFFIX}"),
        make_inbox_file(6, b"", f"eu_marchés 100%_{'x' * 170}_{TIMESTAMP_SUFFIX}"),
        make_inbox_file(7, b"7", "x"),
        make_inbox_file(8, b"8", f"xx_.._{TIMESTAMP_SUFFIX}"),
        make_inbox_file(9, b"9", f"xx_a_{'x' * 250}_{TIMESTAMP_SUFFIX}"),
    ]
    with stopped_before_commit():
        deliver_files(table("inbox_files", *files), live_profiles, output)
    deliver_files(table("inbox_files", *files), live_profiles, output)
    deliveries_df = deliver_files(
        table(
            "inbox_files", *files, make_inbox_file(1, b"1", f"xx_a_{TIMESTAMP_SUFFIX}")
        ),
        live_profiles,
        output,
    )
    assert values(deliveries_df, "file_id", "tier", "is_delivered") == [
        (1, "live", True),
        (5, "live", True),
        (6, "skipped", True),
        (7, "rejected", False),
        (8, "staging", False),
        (9, "staging", False),
    ]
    delivered_paths = values(
        deliveries_df.filter("is_delivered"), "partner_folder", "file_name"
    )
    assert all(
        Path(output, "partner", *path_parts).is_file() for path_parts in delivered_paths
    )
    assert read_files(output) == {
        f"feed/live/xx/a/2024-05-20/xx_a_{TIMESTAMP_SUFFIX}": b"\xff5",
        f"feed/live/xx/a/2024-05-20/resent-1/xx_a_{TIMESTAMP_SUFFIX}": b"1",
        f"partner/xx/a/2024-05-20/xx_a_{TIMESTAMP_SUFFIX}": b"\xff5",
        f"partner/xx/a/2024-05-20/resent-1/xx_a_{TIMESTAMP_SUFFIX}": b"1",
        f"partner/eu/marchés 100%/2024-05-20/{files[1]['file_name']}": b"",
    }


def test_manifests_are_partitioned_by_run_date(output):
    next_day_file = make_inbox_file(2, b"", modified=NOW.replace(day=21))
    files_df = table(
        "inbox_files", make_inbox_file(1, [make_valid_notice(), 1]), next_day_file
    )
    totals_df = write_manifests(validate_landed_files(files_df), output)
    assert values(totals_df, "status", "files", "records") == [
        ("failed", 1, 0),
        ("invalid", 1, 1),
        ("valid", 1, 1),
    ]
    partitions = sorted(path.parent.name for path in Path(output).rglob("*.parquet"))
    assert partitions == ["run_date=2024-05-20", "run_date=2024-05-21"]


def test_pipeline_resumes_from_uncommitted_stage(output, stopped_before_commit):
    def make_notice(notice_no: str, **overrides) -> dict:
        return (
            make_valid_notice(
                notice_no=notice_no, notice_title=notice_no, notice_text="<p/>"
            )
            | overrides
        )

    live_profiles = profiles(xx_a={"is_live": True})
    lots = [{"lot_title": "b"}, {"lot_title": "a", "award_details": [{}]}]
    first_file = make_inbox_file(
        1,
        [
            make_notice("A"),
            make_notice("A", lot_details=lots),
            make_notice("B", notice_text=None),
            {},
        ],
    )
    with stopped_before_commit("export"):
        run_landing_to_delivery(table("inbox_files", first_file), live_profiles, output)
    newer_file = make_inbox_file(
        2, [make_notice("B"), make_notice("C")], modified=NOW.replace(hour=13)
    )
    late_file = make_inbox_file(
        3, [make_notice("A", notice_title="outdated")], modified=NOW.replace(day=1)
    )
    summary_df = run_landing_to_delivery(
        table("inbox_files", first_file, newer_file, late_file), live_profiles, output
    )
    assert values(summary_df, *summary_df.columns) == [
        ("xx_a", "live", 6, 3, 3, 2, 2, 1)
    ]
    delivered_files = read_json_files(f"{output}/feed/live/xx/a/2024-05-20")
    assert [
        {document["title"] for document in documents}
        for documents in delivered_files.values()
    ] == [{"A"}, {"B", "C"}]
    assert [
        lot["title"] for lot in next(iter(delivered_files.values()))[0]["lots"]
    ] == ["b", "a"]
    assert len(list(Path(output, "store", "tender").iterdir())) == 2


def test_updated_notice_is_delivered_with_same_identifier(output):
    files = []
    for hour, title in enumerate(["first", "second"]):
        notice = make_valid_notice(
            notice_title=title, notice_text="<p/>", lot_details=[{"lot_title": title}]
        )
        files.append(make_inbox_file(hour, [notice], modified=NOW.replace(hour=hour)))
        summary_df = run_landing_to_delivery(
            table("inbox_files", *files), profiles(), output
        )
    assert values(summary_df, "records", "notices", "documents", "lots") == [
        (2, 1, 2, 1)
    ]
    original, updated = read_json_documents(f"{output}/feed")
    assert (original["identifier"], [lot["title"] for lot in updated["lots"]]) == (
        updated["identifier"],
        ["second"],
    )


def test_rerun_from_raw_sources_delivers_no_duplicates(output):
    records = [
        "S1,Old,Solicitation",
        "S1,New,Solicitation",
        ",One,Solicitation",
        ",Two,Solicitation",
        "S2,Bad,Other",
    ]
    csv_text = CSV_HEADER + "".join(
        f"{record},2024-05-20,,,,,,,,,,\r\n" for record in records
    )
    tables = create_store(
        f"{output}/input",
        inbox_files=[make_inbox_file(1, csv_text.encode()) | {"folder": "csv"}],
    )
    for _ in range(2):
        report_df = run_sources_to_feed(tables, output, NOW, ["csv"])
    assert values(report_df, *report_df.columns) == [("csv", 5, 1, 1, 3)]
    assert sorted(
        document["title"] for document in read_json_documents(f"{output}/feed")
    ) == ["New", "One", "Two"]
