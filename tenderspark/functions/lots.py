"""Parse lots and their winners from the free text of a notice."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import (
    ColumnOrName,
    let,
    with_positions,
    coalesce_to_empty,
    struct_of,
)
from tenderspark.functions.dates import parse_day_month_year
from tenderspark.functions.numbers import (
    extract_max_amount,
    parse_leading_number,
    parse_unsigned_number,
)
from tenderspark.functions.text import (
    after,
    escape_regex,
    before,
    map_by_keyword,
    cleaned,
    extract_after_label,
    trimmed,
)

# Markers that start a lot section, in priority order.
LOT_MARKERS = ("Lot no", "Lot n°", "Item #")


def parse_lots_by_marker(
    text: ColumnOrName, notice_title: ColumnOrName, decimal_mark: Column
) -> Column:
    """Split the text on its lot marker and parse the sections into an array of numbered lots.

    An untitled section is kept only if it names a winner, in which case it falls back to the notice title.
    """

    def parse_section(section: Column) -> Column:
        heading = before(section, "\n")
        return struct_of(
            lot_actual_number=cleaned(before(heading, ":")),
            lot_title=cleaned(after(heading, ":")),
            lot_quantity=parse_leading_number(
                extract_after_label(section, "Quantity:")
            ),
            bidder_name=extract_after_label(section, "Winner:"),
            award_date=parse_day_month_year(extract_after_label(section, "Awarded:")),
            award_value=extract_max_amount(
                extract_after_label(section, "Value:"), decimal_mark
            ),
        )

    marker_pattern = map_by_keyword(
        text, {marker: re.escape(marker) for marker in LOT_MARKERS}
    )
    sections = F.filter(F.split(text, marker_pattern), lambda _, index: index > 0)
    valid_lots = F.filter(
        F.transform(sections, parse_section),
        lambda lot: F.isnotnull(F.coalesce(lot.lot_title, lot.bidder_name)),
    )
    titled_lots = F.transform(
        valid_lots,
        lambda lot: lot.withField(
            "lot_title", F.coalesce(lot.lot_title, cleaned(notice_title))
        ),
    )
    return coalesce_to_empty(with_positions(titled_lots, "lot_number"))


def parse_bulletin_lots(text: ColumnOrName) -> Column:
    """Parse a bulletin's materials list into numbered lots. Items are delimited by ten or more hyphens."""

    def parse_section(section: Column) -> Column:
        heading = before(section, "\n")
        return struct_of(
            lot_actual_number=cleaned(before(heading, "-")),
            lot_title=cleaned(after(heading, "-")),
            lot_quantity=parse_unsigned_number(
                extract_after_label(section, "Quantidade:")
            ),
            lot_quantity_uom=extract_after_label(section, "fornecimento:"),
        )

    def is_lot(lot: Column) -> Column:
        is_group_heading = F.coalesce(
            lot.lot_actual_number.contains("Grupos"), F.lit(False)
        )
        return F.isnotnull(lot.lot_title) & ~is_group_heading

    sections = F.transform(F.split(after(text, "Itens de Material"), "-{10,}"), trimmed)
    return coalesce_to_empty(
        with_positions(
            F.filter(F.transform(sections, parse_section), is_lot), "lot_number"
        )
    )


def find_award_blocks_for_lot(lot_ref: Column, blocks: ColumnOrName) -> Column:
    """Return the ``block_position`` and ``bidder_name`` of each award block that references the lot.

    The reference is matched on word boundaries, so ``Lot 1`` does not match ``Lot 10``.
    """

    def extract_matching_awards(pattern: Column) -> Column:
        def parse_block(block: Column, index: Column) -> Column:
            award = struct_of(
                block_position=index + 1,
                bidder_name=extract_after_label(block, "Winner:"),
            )
            return F.when(
                F.contains(block, lot_ref) & F.regexp_like(block, pattern), award
            )

        return F.array_compact(F.transform(blocks, parse_block))

    return let(
        F.concat(
            F.lit(r"(?:\A|[^\p{L}0-9])"),
            escape_regex(lot_ref),
            F.lit(r"(?![\p{L}0-9])"),
        ),
        extract_matching_awards,
    )
