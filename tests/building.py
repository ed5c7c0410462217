"""Helpers for building small test inputs and reading job output."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderspark import schemas
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.profiles import build_source_profiles
from tenderspark.sources.tables import NoticeTables, Tables

NOW = datetime(2024, 5, 20, 12, 30)


def make_df(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(name: str, *rows: dict | tuple) -> DataFrame:
    return make_df(schemas.TABLES[name], rows)


def make_notice_tables(**rows_by_table: list[dict]) -> NoticeTables:
    return NoticeTables(
        *(table(name, *rows_by_table.get(name, ())) for name in NoticeTables.names())
    )


def create_store(folder: str, **rows_by_table: list) -> Tables:
    """Create a store in a new folder with the given tables populated and all others empty."""
    store = Tables(SparkSession.active(), None, f"{folder}/store")
    with store.change() as batch:
        batch.write_all(
            {name: table(name, *rows_by_table[name]) for name in rows_by_table}
        )
    return store.refreshed()


def profiles(**settings: dict) -> DataFrame:
    rows = (
        {"appsource_dataid": i, "internal_code": code, **settings[code]}
        for i, code in enumerate(settings)
    )
    return build_source_profiles(table("app_sources", *rows))


def lookups(**mappings: dict[str, str]) -> Lookups:
    entries = [
        (name, key, value)
        for name, mapping in mappings.items()
        for key, value in mapping.items()
    ]
    return Lookups(
        table(
            "lookups", *((entry_id, *entry) for entry_id, entry in enumerate(entries))
        )
    )


def make_inbox_file(
    file_id: int,
    content,
    name: str = "xx_a_2024-05-20-12-00-00.json",
    modified: datetime = NOW,
) -> dict:
    """Build an inbox row, serializing ``content`` as JSON unless it is already bytes."""
    data = content if isinstance(content, bytes) else json.dumps(content).encode()
    return {
        "file_id": file_id,
        "folder": "notices",
        "file_name": name,
        "modified": modified,
        "content": data,
    }


def make_valid_notice(**changes) -> dict:
    """Build a record that passes import validation."""
    record = {
        "script_name": "xx_a",
        "local_title": "Salt",
        "notice_type": 4,
        "publish_date": "2024/05/20 08:00:00",
    }
    return record | changes


def stored_notice(posting_id: int, **changes) -> dict:
    """Build a notice table row that is eligible for every export."""
    text_fields = {
        "script_name": "xx_a",
        "notice_title": "Salt",
        "local_title": "Sel",
        "notice_text": "<p>Sel</p>",
    }
    return (
        {
            "posting_id": posting_id,
            "is_published": True,
            "update_date": NOW,
            "publish_date": NOW,
        }
        | text_fields
        | changes
    )


def evaluate_expression(expression: Column, texts: Iterable[str | None]) -> dict:
    """Evaluate an expression over the ``text`` column and map each input text to its result."""
    result_df = make_df("text string", ((text,) for text in texts)).select(
        "text", expression.alias("value")
    )
    return {row["text"]: row["value"] for row in result_df.toArrow().to_pylist()}


def read_files(folder: str, pattern: str = "*.json") -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in sorted(Path(folder).rglob(pattern))
    }


def read_json_files(folder: str) -> dict[str, list]:
    return {name: json.loads(content) for name, content in read_files(folder).items()}


def read_json_documents(folder: str) -> list[dict]:
    return [
        document
        for documents in read_json_files(folder).values()
        for document in documents
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the values of one column, or tuples of several columns."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.selectExpr(*columns).collect()
    ]
    return sorted(
        collected,
        key=lambda value: [(field is not None, field) for field in _as_tuple(value)],
    )


def _as_tuple(value) -> tuple:
    return value if isinstance(value, tuple) else (value,)
