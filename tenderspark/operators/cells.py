"""Reconstruct tables from the cells of paginated documents and extract lots from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.functions.arrays import struct_of
from tenderspark.functions.numbers import parse_unsigned_number
from tenderspark.functions.text import caseless, cleaned
from tenderspark.operators.joins import skew_safe_join
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.projection import with_computed
from tenderspark.operators.sequence import with_row_numbers, with_running_totals
from tenderspark.storage import materialize

Headers = Mapping[str, Sequence[str]]

PAGE_KEY = ["doc_id", "page_no"]
CELL_KEY = [*PAGE_KEY, "row_no", "col_no"]
PROBE_BYTES = 8

# Maps each lot field to the lookup of its header synonyms, which are ordered from lowest to highest priority.
HEADER_LOOKUPS = {
    "lot_actual_number": "header_number",
    "lot_title": "header_title",
    "lot_quantity": "header_quantity",
    "lot_quantity_uom": "header_unit",
}


def stitch_page_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate cells and merge text that was split across page breaks.

    An open-bottomed cell at the end of a page continues in the first data row of the next. A chain can
    span any number of pages, and all ``chain_length`` cells get the full text. ``is_header`` flags the
    first row of page 1 and its repeats on later pages.
    """
    is_last = F.col("row_no") == F.max("row_no").over(
        Window.partitionBy(*PAGE_KEY, "col_no")
    )
    flagged = materialize(
        cells.repartition(*PAGE_KEY)
        .dropDuplicates(CELL_KEY)
        .withColumn("is_last", is_last)
        .join(_pages_with_header(cells), PAGE_KEY, "left")
        .selectExpr(
            *CELL_KEY,
            "cell_text",
            "row_span",
            "col_span",
            "has_header IS TRUE AND row_no = 1 AS is_header",
            "row_no = IF(has_header, 2, 1) AS is_first",
            "is_last AND open_bottom IS TRUE AND NOT is_header AS is_open_end",
        )
    )
    at_page_break = F.expr("is_first OR is_open_end")
    columns = [
        *CELL_KEY,
        "cell_text",
        "is_header",
        "chain_length",
        "row_span",
        "col_span",
    ]
    inner_cells = flagged.filter(~at_page_break).withColumn("chain_length", F.lit(1))
    return inner_cells.select(*columns).union(
        _concat_cell_chains(flagged.filter(at_page_break)).select(*columns)
    )


def _pages_with_header(cells: DataFrame) -> DataFrame:
    first_rows = (
        cells.filter("row_no = 1")
        .groupBy(*PAGE_KEY)
        .agg(F.expr("sort_array(collect_set(struct(col_no, cell_text))) AS texts"))
    )
    headers = first_rows.filter("page_no = 1").select("doc_id", "texts")
    return skew_safe_join(
        first_rows, headers, ["doc_id", "texts"], "left_semi"
    ).selectExpr(*PAGE_KEY, "true AS has_header")


def _concat_cell_chains(cells: DataFrame) -> DataFrame:
    """Group cells at page breaks into chains and give each cell its chain's ``cell_text`` and ``chain_length``."""
    continuations = cells.filter("is_open_end").selectExpr(
        "doc_id", "page_no + 1L AS page_no", "col_no", "true AS is_awaited"
    )
    starts_chain = F.expr("IF(is_first AND is_awaited, 0, 1)")
    linked = cells.join(continuations, [*PAGE_KEY, "col_no"], "left")
    member_struct = "struct(page_no, row_no, cell_text, is_header, row_span, col_span)"
    chain_text = F.when(
        F.size("members") > 1,
        _concat_without_overlap(F.array_compact("members.cell_text")),
    )
    return (
        with_running_totals(
            linked, ["doc_id", "col_no"], ["page_no", "row_no"], {"chain": starts_chain}
        )
        .groupBy("doc_id", "col_no", "chain")
        .agg(F.expr(f"sort_array(collect_list({member_struct})) AS members"))
        .transform(with_computed, chain_text=chain_text, chain_length=F.size("members"))
        .selectExpr("doc_id", "col_no", "chain_text", "chain_length", "inline(members)")
        .withColumn("cell_text", F.coalesce("chain_text", "cell_text"))
    )


def _concat_without_overlap(texts: Column) -> Column:
    """Concatenate texts, dropping the longest prefix of each that is a suffix of the accumulated result."""

    def append(acc: Column, text: Column) -> Column:
        def match_overlap(length: Column) -> Column:
            probe_matches = F.startswith(
                text, F.substr(acc, -length, F.lit(PROBE_BYTES))
            )
            return F.when(
                probe_matches & F.startswith(text, F.substr(acc, -length)), length
            )

        lengths = F.sequence(F.least(F.length(acc), F.length(text)), F.lit(0))
        overlap = F.aggregate(
            lengths,
            F.lit(None).cast("int"),
            lambda longest, length: F.coalesce(longest, match_overlap(length)),
        )
        return F.concat(acc, F.substr(text, F.zeroifnull(overlap) + 1))

    # Binary allows constant-time indexing, and a short probe rules out most overlap lengths, so long texts stay cheap.
    return F.aggregate(texts.cast("array<binary>"), F.lit(b""), append).cast("string")


def fill_merged_cells(cells: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per grid position, with the ``cell_text`` and ``extra_columns`` of the cell that covers it.

    A cell that starts at the position takes precedence, then the topmost, leftmost merged cell spanning it.
    """
    exploded = (
        cells.selectExpr("*", "row_no AS top", "col_no AS leftmost")
        .withColumn(
            "row_no", F.expr("explode(sequence(top, top + greatest(row_span, 1) - 1))")
        )
        .withColumn(
            "col_no",
            F.expr("explode(sequence(leftmost, leftmost + greatest(col_span, 1) - 1))"),
        )
        .withColumn("is_filled", F.expr("row_no <> top OR col_no <> leftmost"))
    )
    return (
        exploded.groupBy(*CELL_KEY)
        .agg(
            F.min(
                F.struct("is_filled", "top", "leftmost", "cell_text", *extra_columns)
            ).alias("cell")
        )
        .select(
            *CELL_KEY,
            *(f"cell.{name}" for name in ("cell_text", "is_filled", *extra_columns)),
        )
    )


def concat_table_pages(cells: DataFrame) -> DataFrame:
    """Combine each document's pages into one table of equal-width ``(doc_id, row_index, cells)`` rows.

    The header has index 0. Repeated headers on later pages and empty rows are dropped.
    """
    rows = materialize(
        fill_merged_cells(stitch_page_cells(cells), "is_header")
        .groupBy(*PAGE_KEY, "row_no")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(col_no, cell_text))) AS texts"
            ),
            F.expr("max(col_no) AS last_col"),
            F.expr("bool_or(is_header AND NOT is_filled) AS is_header"),
            F.expr("bool_or(cell_text <> '') AS has_text"),
        )
    )
    widths = rows.groupBy("doc_id").agg(F.max("last_col").alias("width"))
    filtered = rows.filter("IF(is_header, page_no = 1, has_text)")
    indexed = with_running_totals(
        filtered,
        ["doc_id"],
        ["page_no", "row_no"],
        {"row_index": F.expr("IF(is_header, 0, 1)")},
    )
    return skew_safe_join(indexed, widths, ["doc_id"]).selectExpr(
        "doc_id",
        "CAST(IF(is_header, 0, row_index) AS INT) AS row_index",
        "transform(sequence(1, width), col_no -> coalesce(try_element_at(texts, col_no), '')) AS cells",
    )


def harmonize_headers(
    table_rows: DataFrame, lookups: Lookups, extra_headers: Headers | None = None
) -> DataFrame:
    """Map table data rows to the standard lot fields using header synonyms.

    Each field takes the valid value under its highest-priority header, with ties going to the rightmost column.
    ``extra_headers`` maps additional text fields to their headers, ordered from lowest to highest priority.
    """
    synonyms = {
        field: F.map_keys(lookups.inline_map(lookup))
        for field, lookup in HEADER_LOOKUPS.items()
    }
    synonyms |= {
        field: F.transform(F.lit(list(headers)), caseless)
        for field, headers in (extra_headers or {}).items()
    }

    def get_header_priorities(field: str) -> Column:
        return F.transform(
            "cells", lambda header: F.array_position(synonyms[field], caseless(header))
        )

    def select_best_value(field: str) -> Column:
        def build_candidate(priority: Column, index: Column) -> Column:
            text = cleaned(F.translate(F.get("cells", index), "\n", " "))
            value = parse_unsigned_number(text) if field == "lot_quantity" else text
            return F.when(
                priority > 0, struct_of(strength=priority, place=index, value=value)
            )

        return F.array_max(
            F.filter(
                F.transform(f"_{field}", build_candidate),
                lambda candidate: F.isnotnull(candidate["value"]),
            )
        )["value"]

    header_rows = lookups.with_lists(
        table_rows.filter("row_index = 0"), *HEADER_LOOKUPS.values()
    )
    header_priorities = header_rows.select(
        "doc_id",
        *(get_header_priorities(field).alias(f"_{field}") for field in synonyms),
    )
    data_rows = skew_safe_join(
        table_rows.filter("row_index > 0"), header_priorities, ["doc_id"], "inner"
    )
    values = {field: select_best_value(field) for field in synonyms}
    return with_computed(data_rows, **values).select("doc_id", "row_index", *synonyms)


def extract_table_lots(
    table_rows: DataFrame, lookups: Lookups, extra_headers: Headers | None = None
) -> DataFrame:
    """Extract a lot from each table row that has a title, numbered from 1 within each document."""
    lots = harmonize_headers(table_rows, lookups, extra_headers).filter(
        "lot_title IS NOT NULL"
    )
    numbered = with_row_numbers(lots, ["doc_id"], ["row_index"], "lot_number")
    return numbered.selectExpr("doc_id", "CAST(lot_number AS INT)", *lots.columns[1:])
