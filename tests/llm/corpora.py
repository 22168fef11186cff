"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "label",
    "data",
    "spans",
    "size",
    "cell",
    "block",
    "words",
    "count",
    "row_hash",
    "a.b",
)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and long texts, unusual whitespace and Unicode, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 120)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "One"),
        (-5, " oNE\n"),
        (-6, "Été chaud \x00 \x1c 😀 中文 fin"),
        (-7, "été chaud \x00 \x1c 😀 中文 fin"),
        (-8, duplicate_text),
        (-8, duplicate_text),
        (-9, random_text(rng, 30)),
        (-9, random_text(rng, 31)),
        (None, random_text(rng, 32)),
        (None, None),
        (2**62, random_text(rng, 20_000)),
    ]


def table(spark, rows, add_conflicting_columns: bool = True):
    """Build a documents DataFrame from (doc_id, text) rows, adding columns with conflicting names by default."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return docs.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if add_conflicting_columns
        ),
    )


def read_sample_rows(
    tables_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def write_tables(output_dir, **tables) -> str:
    """Write each DataFrame to ``NAME.parquet`` in ``output_dir`` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{output_dir}/{name}.parquet")
    return str(output_dir)
