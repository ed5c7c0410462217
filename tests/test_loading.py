"""Tests for parsing and validating input files. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from tenderspark.operators.validation import Rule
from tenderspark.sources.bulletins import flatten_bulletins, parse_bulletins
from tenderspark.sources.landing import validate_landed_files
from tests import odd_rows
from tests.building import make_inbox_file, lookups, table, values
from tests.comparing import collect_as_dicts

pytestmark = pytest.mark.usefixtures("spark")


def inbox(*contents):
    return table(
        "inbox_files",
        *(
            make_inbox_file(file_id, content)
            for file_id, content in enumerate(contents, 1)
        ),
    )


def test_bulletin_yields_same_notices_regardless_of_text_length():
    short_json, long_json = (
        json.dumps(
            odd_rows.BULLETIN
            | {"acompanhamentos": [{"id": 5, "observacao": "x" * size}]}
        ).encode()
        for size in (1, 21_000_000)
    )
    parsed_df = parse_bulletins(
        inbox(
            short_json,
            long_json,
            b"{}} x",
            b'{},"a":1',
            b"{}]}",
            b"{},{}",
            b"{'a':1}",
            b"[{}]",
            b"",
        )
    )
    assert values(parsed_df.filter("bulletin IS NOT NULL"), "file_id") == [1, 2]
    notices = collect_as_dicts(
        flatten_bulletins(parsed_df).drop("observacao", "notice_text")
    )
    short_notices, long_notices = (
        [row | {"file_id": None} for row in notices if row["file_id"] == n]
        for n in (1, 2)
    )
    assert short_notices == long_notices and len(long_notices) == 3


def test_validation_accepts_custom_rules():
    rules = [
        Rule("kind", "string", allowed=("a", "b")),
        Rule("is open", "boolean", required=False),
    ]
    validated_df = validate_landed_files(
        inbox([{"kind": "a"}, {"kind": "c", "is open": 1}], b'[{"kind":1,"kind":"b"}]'),
        rules,
    )
    assert values(validated_df, "file_id", "position", "errors") == [
        (1, 1, ""),
        (1, 2, "kind,is open"),
        (2, 1, ""),
    ]
