"""Reference implementations that reconstruct multi-page tables, one document at a time."""

from collections import defaultdict
from itertools import groupby, product

from tests.plain.basics import clean_text, read_lookup_entries, parse_number, read


def _read_documents(folder: str) -> dict[int, dict]:
    documents = defaultdict(dict)
    for cell in read(folder, "table_cells"):
        documents[cell["doc_id"]][
            cell["page_no"], cell["row_no"], cell["col_no"]
        ] = cell
    for cells in documents.values():
        _merge_split_cells(cells)
    return documents


def _merge_split_cells(cells: dict) -> None:
    def get_first_row(page: int) -> dict:
        return {
            col: cell["cell_text"]
            for (p, row, col), cell in cells.items()
            if (p, row) == (page, 1)
        }

    header_pages = {
        page
        for page, _, _ in cells
        if get_first_row(page) and get_first_row(page) == get_first_row(1)
    }
    continuations = {}
    for (page, row, col), cell in cells.items():
        cell.update(is_header=row == 1 and page in header_pages, chain_length=1)
        next_position = (page + 1, 2 if page + 1 in header_pages else 1, col)
        is_last_in_column = not any(
            (p, c) == (page, col) and r > row for p, r, c in cells
        )
        if (
            cell["open_bottom"]
            and not cell["is_header"]
            and is_last_in_column
            and next_position in cells
        ):
            continuations[page, row, col] = next_position
    for start in set(continuations) - set(continuations.values()):
        chain, merged_text = [start], ""
        while chain[-1] in continuations:
            chain.append(continuations[chain[-1]])
        for text in (cells[position]["cell_text"] or "" for position in chain):
            merged_text += text[
                max(n for n in range(len(text) + 1) if merged_text.endswith(text[:n])) :
            ]
        for position in chain:
            cells[position].update(cell_text=merged_text, chain_length=len(chain))


def stitch_page_cells(folder: str):
    columns = "doc_id page_no row_no col_no cell_text is_header chain_length".split()
    return [
        {name: cell[name] for name in columns}
        for cells in _read_documents(folder).values()
        for cell in cells.values()
    ]


def document_tables_to_csv(folder: str):
    for doc_id, cells in _read_documents(folder).items():
        grid = {position: cell["cell_text"] for position, cell in cells.items()}
        for (page, row, col), cell in sorted(cells.items()):
            for row_offset, col_offset in product(
                range(max(cell["row_span"] or 1, 1)),
                range(max(cell["col_span"] or 1, 1)),
            ):
                grid.setdefault(
                    (page, row + row_offset, col + col_offset), cell["cell_text"]
                )
        width = max(col for _, _, col in grid)
        header_rows = {
            position[:2] for position, cell in cells.items() if cell["is_header"]
        }
        row_index = 0
        for page, row in sorted({position[:2] for position in grid}):
            texts = [grid.get((page, row, col)) or "" for col in range(1, width + 1)]
            if (page, row) == (1, 1):
                yield {"doc_id": doc_id, "row_index": 0, "cells": texts}
            elif (page, row) not in header_rows and any(texts):
                row_index += 1
                yield {"doc_id": doc_id, "row_index": row_index, "cells": texts}


def document_lots(folder: str):
    field_kinds = dict(
        lot_actual_number="number",
        lot_title="title",
        lot_quantity="quantity",
        lot_quantity_uom="unit",
    )
    synonyms = {
        field: read_lookup_entries(folder, f"header_{kind}")
        for field, kind in field_kinds.items()
    }

    def extract_field(field: str, headers: list[str], texts: list[str]):
        candidates = []
        for col_index, (header, text) in enumerate(zip(headers, texts)):
            entry = synonyms[field].get((clean_text(header) or "").lower())
            text = clean_text(text.replace("\n", " "))
            value = parse_number(text) if field == "lot_quantity" else text
            if entry and value is not None:
                candidates.append((entry["entry_id"], col_index, value))
        return max(candidates)[2] if candidates else None

    for doc_id, table in groupby(
        document_tables_to_csv(folder), key=lambda row: row["doc_id"]
    ):
        rows = {row["row_index"]: row["cells"] for row in table}
        headers = rows.pop(0, [])
        lots = [
            {"row_index": i}
            | {field: extract_field(field, headers, rows[i]) for field in field_kinds}
            for i in rows
        ]
        for lot_number, lot in enumerate((lot for lot in lots if lot["lot_title"]), 1):
            yield {"doc_id": doc_id, "lot_number": lot_number, **lot}
