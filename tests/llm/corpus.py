"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or ul".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "spans",
    "score",
    "kept",
    "fingerprint",
    "count",
    "a.b c",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and ids, unusual characters and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "Word"),
        (5, "wORD"),
        (6, generate_text(1, 120)),
        (6, generate_text(1, 120)),
        (7, generate_text(2, 120)),
        (7, generate_text(3, 120)),
        (None, generate_text(4, 120)),
        (None, None),
        (
            -8,
            "É é İ\x1cß\x85x \x00 😀😀 汉字，かな。 it's we'll '' <|endoftext|> \U000323b0a!\n\n  \n",
        ),
        (9, "a b c\na b c\n\n\n \n \na b c\r\n#*$ %&| <> a b"),
        (10, generate_text(5, 70_000)),
        (11, "o" * 70_000),
        (12, "tick tock " * 3000),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``, adding extra columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([(*row, None)[2] for row in rows], pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def read_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def read_labels(folder: str, column: str) -> dict[int, int]:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


def run_sql(statement: str, folder: str, table: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return connection.sql(statement).to_arrow_table().to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
