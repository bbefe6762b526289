"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ed", "ou", "ly", "ea", "st"],
    "de": ["sch", "ung", "keit", "pf", "ü", "ver", "ach", "tz", "ei"],
    "es": ["ción", "ñ", "ll", "ado", "que", "os", "rr", "í", "ja"],
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "identity",
    "key",
    "size",
    "score",
    "kept",
    "count",
    "repeat",
    "shard",
    "group",
    "column_1",
    "a.b",
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: object, words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or inserted."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\v\f\r ", "en", "a"),
    (4, "123 456 !", None, "b"),
    (5, generate_text(5, 30_000), "en", "b"),
    (6, "x" * 100_000, "en", None),
    (7, generate_text(7, 40), "en", "a"),
    (7, generate_text(7, 40), "en", "a"),
    (8, generate_text(8, 40, "de"), "de", "a"),
    (8, generate_text(9, 40, "de"), "de", "a"),
    (None, generate_text(10, 40), "en", "b"),
    (-(2**63), "Émile ÉMILE 𝔘 漢字 \x00", "de", "é"),
    (2**63 - 1, generate_text(7, 40).upper(), "en", "b"),
]


def _build_documents_table(rows: Iterable[Sequence[object]]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` rows."""
    filled_rows = [
        (*row, *("en", "a")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in filled_rows], _SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(_build_documents_table(rows)).repartition(
        num_partitions
    )


def write_documents(folder: Path, rows: Iterable[Sequence[object]]) -> str:
    pq.write_table(_build_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def read_stored_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
