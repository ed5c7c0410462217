"""Shared helpers for the reference implementations."""

import re
from collections.abc import Callable
from datetime import datetime

import pyarrow.parquet as pq


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def inbox(folder: str, inbox_name: str) -> list[dict]:
    return [
        file for file in read(folder, "inbox_files") if file["folder"] == inbox_name
    ]


def clean_text(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n\u00a0") or None


def read_lookup_entries(folder: str, lookup_name: str) -> dict[str, dict]:
    """Return the non-blank entry with the lowest entry_id for each trimmed, lowercased lookup key."""
    entries = {}
    for entry in sorted(read(folder, "lookups"), key=lambda row: row["entry_id"]):
        if (
            entry["lookup_name"] == lookup_name
            and clean_text(entry["lookup_key"])
            and clean_text(entry["lookup_value"])
        ):
            entries.setdefault(clean_text(entry["lookup_key"]).lower(), entry)
    return entries


def load_lookup(folder: str, lookup_name: str) -> Callable[[str | None], str | None]:
    values = {
        key: clean_text(entry["lookup_value"])
        for key, entry in read_lookup_entries(folder, lookup_name).items()
    }
    return lambda text: values.get((clean_text(text) or "").lower())


def extract_after_label(text: str | None, label: str) -> str | None:
    return clean_text((text or "").partition(label)[2].split("\n")[0])


def number(text) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def parse_number(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "") else None


def parse_leading_datetime(
    text: str | None, with_clock: bool = True
) -> datetime | None:
    match = re.match(
        r"(\d{4})-?(\d\d)-?(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?", text or ""
    )
    try:
        return match and datetime(
            *(int(part or 0) for part in match.groups()[: 6 if with_clock else 3])
        )
    except ValueError:
        return None
