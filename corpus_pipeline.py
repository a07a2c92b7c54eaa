"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is written to Parquet before the next one starts. All stages but the
last return the ``documents`` schema and drop any extra columns. Nulls are allowed in any column, long texts are
processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.frames import WORD, evaluate_once, shuffle_cleanup
from cabstand.llm.jaccard import JaccardJoin
from cabstand.llm.line_dedup import remove_duplicate_lines
from cabstand.llm.quality import filter_by_quality
from cabstand.llm.queries import (
    DOCUMENTS,
    pack_documents,
    read_documents,
    with_checksums,
)
from cabstand.llm.secrets import SecretLedger
from cabstand.session import build_session
from cabstand.sources.files import Folder, freeing_scratch, new_scratch_folder
from cabstand.sources.tables import replace_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or statistical outliers for their language.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs.select(*DOCUMENTS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents left with no words.

    Texts that had no words to begin with are unchanged. Duplicate rows are treated as one document.
    """
    deduplicated = remove_duplicate_lines(docs.select(*DOCUMENTS))
    deduplicated = evaluate_once(
        deduplicated, stays=(F.col("n_removed") == 0) | F.col("text").rlike(WORD)
    )
    return _recompute_char_counts(deduplicated.where("stays"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts with no words never match and are always kept.
    """
    return JaccardJoin(
        docs.select(*DOCUMENTS), width=5, threshold=0.8
    ).first_of_each_group()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords. All rows are kept, including duplicates, and null texts remain null."""
    return _recompute_char_counts(
        SecretLedger(spark, new_scratch_folder(spark, "secret-ledger")).redact(
            docs.select(*DOCUMENTS)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 2,048-token sequences, returning one row per chunk with its token IDs.

    A null or empty text yields only the end-of-text token. Duplicate rows are all packed.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to a subfolder of ``output`` named after it; ``output`` defaults to a new scratch folder.
    Completed stages are skipped, so repeating the call resumes an interrupted run. Use a new folder for new input.
    """
    docs = read_documents(spark, sf_dir)
    output = output or new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        if not Folder(spark, f"{output}/{name}").exists("_SUCCESS"):
            with freeing_scratch(spark), shuffle_cleanup(spark):
                replace_table(stage(spark, docs, sf_dir), f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count():,} rows")


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENTS
    )


if __name__ == "__main__":
    main()
