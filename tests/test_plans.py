"""Check each predefined query against an independent reference, using tables with edge-case rows."""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderspark.plans import (
    auditing,
    crawling,
    document_tables,
    exports,
    landing,
    monitoring,
    normalizing,
    store,
)
from tenderspark.plans.sql import build_statement
from tests.comparing import collect_as_dicts, assert_same_rows, run_sql
from tests.plain import REFERENCE_IMPLEMENTATIONS
from tests.plain.basics import read

PLANS_WITH_SQL_REFERENCE = [
    auditing.backfill_missing_notices,
    auditing.find_missing_notices,
    auditing.import_audit_files,
    auditing.portal_reconciliation,
    crawling.attach_detail_pages,
    crawling.cap_and_batch_runs,
    crawling.capture_audit_rows,
    crawling.capture_portal_notices,
    crawling.cut_run_after_duplicates,
    crawling.cut_run_at_stale,
    crawling.drop_seen_notices,
    crawling.extract_attachment_links,
    crawling.extract_labelled_fields,
    crawling.extract_listing_rows,
    crawling.filter_recent_rows,
    exports.export_json_feed,
    exports.export_xml_incremental,
    exports.feed_delivery_cycle,
    exports.feed_legacy_values,
    exports.validate_feed_and_unpublish,
    landing.deliver_files,
    landing.delivery_manifest,
    landing.import_landing_files,
    landing.landing_to_delivery,
    document_tables.fill_merged_cells,
    monitoring.country_report,
    monitoring.daily_source_health,
    monitoring.health_digest,
    monitoring.region_schedule,
    monitoring.run_status,
    monitoring.source_field_quality,
    monitoring.source_report,
    normalizing.apply_source_defaults,
    normalizing.assign_budgets,
    normalizing.assign_cpv_from_title,
    normalizing.classify_by_keywords,
    normalizing.convert_hijri_dates,
    normalizing.derive_deadlines,
    normalizing.derive_urls,
    normalizing.enrich_notice_cpvs,
    normalizing.explode_countries,
    normalizing.extract_contacts,
    normalizing.extract_cpv_codes,
    normalizing.extract_criteria,
    normalizing.extract_marked_fields,
    normalizing.map_category_cpvs,
    normalizing.map_lookup_values,
    normalizing.match_blocks_to_lots,
    normalizing.normalize_amounts,
    normalizing.normalize_attachments,
    normalizing.normalize_dates,
    normalizing.normalize_quantities,
    normalizing.normalize_source_rows,
    normalizing.split_lots,
    normalizing.translate_fields,
    normalizing.translation_backlog,
    store.add_default_lots,
    store.completeness_gates,
    store.duplicate_notice_groups,
    store.extract_publishable_tables,
    store.link_awards_to_tenders,
    store.notice_chains,
    store.notice_code_lists,
    store.translate_stored_notices,
]

PLANS_WITH_PYTHON_REFERENCE = [
    document_tables.document_lots,
    document_tables.document_tables_to_csv,
    document_tables.stitch_page_cells,
    exports.notice_summary_text,
]


@pytest.fixture(scope="module")
def started(request, tables):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(4) as pool:
        queries = (item.callspec.params["query"] for item in selected_tests)
        yield {
            query: pool.submit(
                lambda query_fn=query: collect_as_dicts(
                    query_fn(tables.spark, tables.folder)
                )
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(query, started) -> list[dict]:
    result = started[query].result()
    assert result
    return result


def run_reference(query_name: str, tables) -> list[dict]:
    return run_sql(build_statement(query_name), tables.folder)


@pytest.mark.parametrize("query", PLANS_WITH_SQL_REFERENCE)
def test_query_matches_sql_reference(query, rows, tables):
    assert_same_rows(rows, run_reference(query.__name__, tables))


@pytest.mark.parametrize("query", PLANS_WITH_PYTHON_REFERENCE)
def test_query_matches_python_reference(query, rows, tables):
    assert_same_rows(rows, REFERENCE_IMPLEMENTATIONS[query.__name__](tables.folder))


@pytest.mark.parametrize(
    "query",
    [
        landing.shred_landed_notices,
        landing.merge_landed_notices,
        landing.maintain_notice_store,
    ],
)
def test_stored_notices_match_sql_reference_and_have_unique_ids(query, rows, tables):
    assert_same_rows(
        rows, run_reference(query.__name__, tables), open_columns=["posting_id"]
    )
    assert len({row["posting_id"] for row in rows} - {None}) == len(rows)


@pytest.mark.parametrize("query", [exports.export_feed_files, exports.export_full_json])
def test_exported_files_match_sql_reference(query, rows, tables):
    assert_same_rows(
        rows, run_reference(query.__name__, tables), open_columns=["document"]
    )


@pytest.mark.parametrize("query", [store.approx_source_coverage])
def test_approx_coverage_is_within_tolerance_of_exact_counts(rows, tables):
    def index_by_source(rows: list[dict]) -> dict:
        return {(row["scope"], row["script_name"]): row for row in rows}

    estimated = index_by_source(rows)
    exact = index_by_source(run_reference("exact_source_coverage", tables))
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["stored"] == row["stored"]
        for column in ("distinct_notices", "distinct_buyers", "distinct_winners"):
            assert estimated[key][column] == pytest.approx(row[column], rel=0.05, abs=2)


@pytest.mark.parametrize("query", [store.approx_capture_delay])
def test_approx_delay_quantiles_are_within_rank_tolerance(rows, tables):
    delays_by_source = defaultdict(list)
    for notice in read(tables.folder, "tender"):
        if None not in (
            notice["script_name"],
            notice["crawled_at"],
            notice["publish_date"],
        ):
            delays_by_source[notice["script_name"]].append(
                (notice["crawled_at"] - notice["publish_date"]).total_seconds()
            )
    assert {row["script_name"]: row["notices"] for row in rows} == {
        source: len(delays) for source, delays in delays_by_source.items()
    }
    for row in rows:
        sorted_delays = sorted(delays_by_source[row["script_name"]])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.01) * len(sorted_delays))
            max_rank = math.ceil((quantile + 0.01) * len(sorted_delays))
            assert row[column] in sorted_delays[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("query", [store.learn_cpv_division])
def test_division_model_beats_majority_class_baseline_on_test_set(rows, tables):
    train_label_counts = Counter(
        row["label"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    baseline_correct = sum(
        row["label"] == train_label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert len(rows) == len(read(tables.folder, "tender"))
    assert {row["predicted"] for row in rows} <= train_label_counts.keys()
    assert all(row["posting_id"] % 5 == 0 for row in test_rows)
    assert (
        sum(row["predicted"] == row["label"] for row in test_rows) - baseline_correct
    ) / len(test_rows) > 0.4
