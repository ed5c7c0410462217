"""Pure-Python reference implementation of the notice summary text."""

from datetime import datetime

from tenderspark.documents.summary import SUMMARY_COLUMNS
from tests.plain.basics import read


def _format_value(value) -> str:
    if isinstance(value, bool):
        return "t" if value else "f"
    if isinstance(value, float):
        return f"{value:z.6f}".rstrip("0").rstrip(".")
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return "" if value is None else str(value)


def notice_summary_text(folder: str):
    for notice in read(folder, "tender"):
        pairs = (
            f"{name}{' ' * (name == 'crawled_at')}: {_format_value(notice[name])}"
            for name in SUMMARY_COLUMNS
        )
        yield {"posting_id": notice["posting_id"], "notice_summary": " ".join(pairs)}
