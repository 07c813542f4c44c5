"""Synthetic text generators and shared assertions for the corpus tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "salt",
    "n_salts",
    "document",
    "found",
    "count",
    "kept",
    "label",
    "range",
    "a.b",
)


def words(n: int, seed: object = 0, alphabet: str = "aeinorstl") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n)]


def prose(n: int, seed: object = 0, alphabet: str = "aeinorstl") -> str:
    return " ".join(words(n, seed, alphabet))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
