"""Queries that apply the corpus operators to the ``documents``, ``pages`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import bpe
from cabstand.llm.html_extraction import extract_main_text
from cabstand.llm.jaccard import JaccardJoin
from cabstand.llm.license_rules import PHRASE
from cabstand.llm.licenses import scan_licenses
from cabstand.llm.line_dedup import remove_duplicate_lines
from cabstand.llm.neighbours import nearest_neighbours
from cabstand.llm.packing import pack
from cabstand.llm.quality import score_documents
from cabstand.llm.secret_rules import BASE_RULES
from cabstand.llm.secrets import SecretLedger
from cabstand.llm.token_files import read_token_files, write_token_files
from cabstand.llm.tokens import count_ids, get_tokenizer_path
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.tables import read_table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, f"{sf_dir}/documents.parquet", DOCUMENTS)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    return bpe.round_trip(read_documents(spark, sf_dir), ranks_path).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_documents(spark, sf_dir), width=4, threshold=0.85
    ).components()


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line exactly or differ from it by one word."""
    return remove_duplicate_lines(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return with_checksums(pack_documents(read_documents(spark, sf_dir))).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack(docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1)


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_file_index(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning each document's stream offset, token count and checksum."""
    output_dir = output_dir or new_scratch_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate such as menus, notices and ads."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, search all other embeddings for its ten nearest neighbours."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, with the confidence of its best detection as ``score``.

    The base columns describe plain phrase matches for the three most common licenses. Their labels are always
    included, even when a more specific rule has suppressed the detection.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == PHRASE
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], unsuppressed["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)).alias("score"),
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the three base kinds.

    If ``ledger_path`` points to the ledger of an earlier run, only new texts are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanner = SecretLedger(
        spark, ledger_path or new_scratch_folder(spark, "secret-ledger")
    )
    return scanner.scan(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and quality filter result."""
    return score_documents(read_documents(spark, sf_dir))
