"""Parse saved listing and detail pages from portals with flat layouts: tables, cards and label-value cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions import html
from tenderspark.functions.arrays import ColumnOrName, let, coalesce_to_empty, struct_of
from tenderspark.functions.text import null_if_empty
from tenderspark.functions.urls import resolve_link
from tenderspark.operators.joins import skew_safe_join, last_per_key
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.projection import explode_numbered

# Matches the tag name of an <li> element that has the class "card".
CARD_PATTERN = r"""li(?=[^>]*\sclass\s*=\s*(?:["'](?:[^"'>]*\s)?)?(?-i:card)["'\s>])"""


def extract_listing_rows(pages: DataFrame) -> DataFrame:
    """Extract each table row or card from the listing pages, with its ``cells``, ``link`` and ``row_html``.

    Header rows, menus and a truncated final row are skipped.
    """

    def parse_row(row: Column) -> Column:
        table_cells = let(
            html.extract_element_texts(row, "td"),
            lambda cells: F.when(F.array_size(cells) > 0, cells),
        )
        cells = F.when(
            row.rlike(r"(?i)\A<li"), html.extract_element_texts(row, "span")
        ).otherwise(table_cells)
        return struct_of(cells=cells, link=html.extract_first_href(row), row_html=row)

    candidates = F.transform(
        html.extract_elements("html", "tr", CARD_PATTERN), parse_row
    )
    rows = F.filter(candidates, lambda row: F.isnotnull(row.cells))
    keys = ["page_id", "script_name", "fetched_at"]
    return explode_numbered(pages.filter("kind = 'listing'"), keys, rows, "row").select(
        *keys, "position", "row.*"
    )


def filter_detail_pages(pages: DataFrame) -> DataFrame:
    return pages.filter("kind = 'detail' AND html IS NOT NULL")


def attach_details(listing_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the latest detail page on ``notice_url``, adding ``detail_page_id``, ``detail_source`` and ``detail_html``.

    ``notice_text`` is the detail page's HTML, falling back to the listing row's HTML.
    """
    details = filter_detail_pages(pages).withColumnsRenamed(
        {
            "url": "notice_url",
            "page_id": "detail_page_id",
            "script_name": "detail_source",
            "html": "detail_html",
        }
    )
    # Select the latest page without the HTML column, so that the HTML is shuffled only once.
    versions = details.select("notice_url", "fetched_at", "detail_page_id")
    latest_pages = last_per_key(
        versions, ["notice_url"], ["fetched_at", "detail_page_id"]
    ).drop("fetched_at")
    # Salt null join keys to avoid skew from rows without a page. The null check stops salted keys from matching.
    join_condition = "coalesce(detail_page_id, xxhash64(page_id, position)) = _id AND detail_page_id IS NOT NULL"
    page_bodies = details.selectExpr(
        "detail_page_id AS _id", "detail_source", "detail_html"
    )
    return (
        skew_safe_join(listing_rows, latest_pages, ["notice_url"])
        .join(page_bodies, F.expr(join_condition), "left")
        .drop("_id")
        .withColumn("notice_text", F.coalesce("detail_html", "row_html"))
    )


def labelled_fields(page: ColumnOrName, lookups: Lookups, offset: int = 1) -> Column:
    """Map each labelled field on the page to the text ``offset`` cells after its first matching label."""
    labels = lookups.inline_map("page_label")

    def extract_entries(cells: Column) -> Column:
        def match_labels(cell: Column, index: Column) -> Column:
            matched_labels = F.filter(
                F.map_entries(labels), lambda label: F.contains(cell, label["key"])
            )
            value = null_if_empty(F.get(cells, index + offset))
            return F.transform(
                matched_labels,
                lambda label: struct_of(field=label["value"], value=value),
            )

        return F.flatten(F.transform(F.transform(cells, F.lower), match_labels))

    def build_first_match_map(entries: Column) -> Column:
        fields = F.array_distinct(entries["field"])
        positions = F.transform(
            fields, lambda field: F.array_position(entries["field"], field).cast("int")
        )
        return F.map_from_entries(
            F.transform(positions, lambda position: F.element_at(entries, position))
        )

    return let(
        let(html.extract_element_texts(page, "th", "td", "dt", "dd"), extract_entries),
        build_first_match_map,
    )


def extract_document_links(
    page: ColumnOrName, profile: Column, lookups: Lookups
) -> Column:
    """Extract ``(file_name, external_url)`` from each anchor with a resolvable URL, excluding navigation links."""
    nav_captions = F.map_keys(lookups.inline_map("skip_caption"))

    def parse_anchor(anchor: Column) -> Column:
        return struct_of(
            file_name=let(html.html_text(anchor), null_if_empty),
            external_url=let(
                html.extract_first_href(anchor),
                lambda link: resolve_link(link, profile),
            ),
        )

    def is_document(link: Column) -> Column:
        is_navigation = F.coalesce(
            F.array_contains(nav_captions, F.lower(link.file_name)), F.lit(False)
        )
        return F.isnotnull(link.external_url) & ~is_navigation

    return coalesce_to_empty(
        F.filter(
            F.transform(html.extract_elements(page, "a"), parse_anchor), is_document
        )
    )
