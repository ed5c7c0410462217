"""Brute-force Python reference implementations of the queries that cannot be expressed in SQL."""

from tests.plain import cells, feeds, summary

REFERENCE_IMPLEMENTATIONS = {
    func.__name__: func
    for func in (
        cells.stitch_page_cells,
        cells.document_tables_to_csv,
        cells.document_lots,
        feeds.eforms_notices,
        feeds.eforms_lots,
        feeds.resolve_winners,
        feeds.legacy_xml_notices,
        feeds.legacy_xml_lots,
        feeds.load_bulk_xml,
        feeds.load_bulk_csv,
        feeds.load_bulletins,
        feeds.bulletin_lots,
        feeds.load_lookup_files,
        feeds.union_feeds,
        summary.notice_summary_text,
    )
}
