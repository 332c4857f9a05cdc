"""Synthetic test documents and reference implementations for validating the operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. In practice, texts from different seeds share no word bigrams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = make_random_text(-1, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "123 ...",
    "ÄÖ İ K \U0001f6b2\x00a b",
    "<|endoftext|>",
    LONG_TEXT,
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str, key: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame with an id column, a text column and optional extra string columns."""
    schema = pa.schema(
        [(key, pa.int64()), *((name, pa.string()) for name in ("text", *extra_columns))]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows covering each edge-case text, a duplicate row, an id with two texts and a null id."""
    duplicate_rows = [(first_id - 1, make_random_text(-2, 30))] * 2
    shared_id_rows = [
        (first_id - 2, make_random_text(-3, 30)),
        (first_id - 2, make_random_text(-4, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicate_rows,
        *shared_id_rows,
        (None, make_random_text(-5, 30)),
    ]


EXTRA_COLUMN_NAMES = [
    "_fields",
    "_key",
    "_KEY_",
    "_salt",
    "_cell",
    "_before",
    "key",
    "count",
    "row",
    "dotted.name",
]


def with_extra_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add map columns, which can't be hashed or compared, whose names collide with internal and output columns."""
    return docs.withColumns(
        dict.fromkeys(
            [*EXTRA_COLUMN_NAMES, *output_columns],
            F.create_map(F.lit("extra"), F.lit(1)),
        )
    )


def extra_columns_preserved(rows: list) -> bool:
    return all(row[name] == {"extra": 1} for row in rows for name in EXTRA_COLUMN_NAMES)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = words_of(text)
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_duplicate_groups(
    rows: Iterable[tuple], shingle_size: int
) -> dict[int, int]:
    shingles = {doc_id: build_shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and groups[a] != groups[b]
        ):
            min_id, max_id = sorted((groups[a], groups[b]))
            groups = {
                doc_id: min_id if group == max_id else group
                for doc_id, group in groups.items()
            }
    return groups
