import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.quality import (
    QualityThresholds,
    filter_by_quality,
    language_references,
    score_documents,
)
from cabstand.sources.tables import create_local_df
from tests.llm.corpus import (
    generate_text,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, written_plans

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def distance(left, right):
    kl_terms = (
        prob * math.log2(2 * prob / (p + q))
        for p, q in zip(left, right)
        for prob in (p, q)
        if prob
    )
    return math.sqrt(sum(kl_terms) / 2)


def corpus(spark, rows):
    return create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "lang": "string"}
    ).repartition(3)


@pytest.fixture(scope="module")
def clean_rows():
    rng = random.Random(0)
    return [
        (n, generate_text(rng, lang, rng.randint(60, 700)), lang)
        for n, lang in enumerate(["en", "de"] * 30)
    ]


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a", "b ", " ", "\n", "\r\n", "#<", "é\u00a0", "🙂"]
    rows = [(n, "".join(rng.choices(fragments, k=n * 4))) for n in range(120)]
    rows += [
        *make_edge_case_rows(),
        (200, "a b c a b c"),
        (201, "a a a a"),
        (202, " ".join(map(str, range(150_000))) + " 7 8 9"),
    ]
    docs = corpus(spark, [(*row, rng.choice(["en", None])) for row in rows])
    scored = score_documents(with_conflicting_columns(docs))
    assert Counter(collect_sorted_rows(scored, "doc_id", *COUNT_COLUMNS)) == Counter(
        (n, *reference_quality_counts(text)) for n, text in rows
    )
    assert scored.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_filter_drops_low_quality_text_and_keeps_prose(spark, clean_rows):
    rng = random.Random(2)
    # Synthetic texts, deliberately corrupted for this test.
    low_quality_rows = [
        (100, generate_text(rng, "en", 200).upper(), "en"),
        (101, generate_text(rng, "en", 200, common_share=0).replace(" ", " | "), "en"),
        (102, generate_text(rng, "en", 200).replace(" ", "$$$ "), None),
        (103, generate_text(rng, "de", 500), "en"),
        (104, generate_text(rng, "en", 49), "en"),
    ]
    rows_without_reference = [
        (110, generate_text(rng, "de", 200), None),
        (111, generate_text(rng, "en", 200), "rare"),
    ]
    docs = with_conflicting_columns(
        corpus(
            spark,
            [*clean_rows, clean_rows[0], *low_quality_rows, *rows_without_reference],
        )
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "text", "lang") == sorted(
        [*clean_rows, clean_rows[0], *rows_without_reference]
    )


def test_references_and_distances_match_hand_computed_values(spark):
    docs = corpus(
        spark,
        [(1, "aa aa bb 12 12 12 12", "x"), (2, "aa Bb, c$", "x"), (3, "aa bb", "x")],
    )
    thresholds = QualityThresholds(common_words=2, reference_words=1, detailed_words=4)
    references = language_references(docs, thresholds)
    (reference,) = references.collect()
    assert (reference.common_words, reference.word_shares) == (
        ["aa", "bb"],
        [4 / 12, 2 / 12],
    )
    assert reference.class_shares == pytest.approx([2 / 3, 1 / 3, 0, 0, 0, 0])

    first, second, _ = (
        score_documents(docs, thresholds, references).sort("doc_id").collect()
    )
    assert first.word_distance == pytest.approx(
        distance([2 / 7, 1 / 7, 4 / 7], [1 / 3, 1 / 6, 1 / 2])
    )
    assert second.word_distance == pytest.approx(
        distance([1 / 3, 2 / 3], [1 / 2, 1 / 2])
    )
    assert second.class_distance == pytest.approx(
        distance([n / 9 for n in (4, 2, 1, 0, 1, 1)], reference.class_shares)
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(corpus(spark, []).drop("lang")).collect() == []


def test_query_plans_contain_no_python_udfs(spark, clean_rows):
    with written_plans() as plans:
        filter_by_quality(corpus(spark, clean_rows)).write.mode("overwrite").format(
            "noop"
        ).save()
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_query_agrees_with_held_out_labels(spark):
    folder = get_data_folder("sf0.01")
    scored = queries.quality_scores(spark, folder)
    assert collect_sorted_rows(scored, "doc_id", *COUNT_COLUMNS) == sorted(
        (n, *reference_quality_counts(text)) for n, text in load_sample_rows("sf0.01")
    )
    labelled = scored.where("NOT base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
