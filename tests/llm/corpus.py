"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.sources.tables import create_local_df
from tests.support import get_data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's  two   spaces,\ttabs\n\n\nand we'll end in space.  ",
    "naïve Ünïcödé ß İ ΣΊΣΥΦΟΣ 漢字かな 🙂🙂 e\u0301 a\u00a0  b\u2003 \n c\u0085 d\x1c e\x00f",
    "a.,b ...and,, x.y.z 3.14, 'tis o'clock. <|endoftext|> !!! \"Quoted.\" (Closed.) Next",
    "x" * 5_000,
    "ab " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc key digest block order lines line number ids start length offset words others blob findings kept "
    "n_words n_lines count size score labels spans host wrapper vector rank a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a reused ID with new text, and two null-ID rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[5],
        (first_id + 4, "another text under a taken id"),
        (None, "no id here"),
        (None, None),
    ]


def prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_text(
    rng: random.Random, lang: str, num_words: int, common_share: float = 0.35
) -> str:
    """Generate text that mixes random-letter words with the stop words of ``lang``."""
    stop_words = {"en": "the of and to in", "de": "der die und zu den"}[lang].split()

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < common_share
            else "".join(rng.choices("aeistnrl", k=6))
        )

    return " ".join(generate_word() for _ in range(num_words))


@cache
def library(path: Path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenises a full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def load_sample_rows(scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(f"{get_data_folder(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_by_id_and_hash(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ID with nulls last, breaking ties by Spark's ``xxhash64`` of the text."""

    def hash_text(text: str | None) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), 42), signed=True
        )

    return sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_text(row[1]))
    )
