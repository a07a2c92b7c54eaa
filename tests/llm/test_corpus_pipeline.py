import random

import numpy as np
import pytest

import corpus_pipeline
from cabstand.llm.frames import store
from cabstand.llm.queries import DOCUMENTS
from cabstand.llm.tokens import get_tokenizer_path
from cabstand.sources.tables import create_local_df
from tests.llm.corpus import library, generate_text, with_conflicting_columns
from tests.support import SimulatedCrash, get_data_folder, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, "en", 150) for doc_id in range(20)}
    texts[19] = generate_text(rng, "en", 30_000)
    footer = generate_text(rng, "en", 12)
    # The dirty texts and the password are synthetic test data.
    dirty_texts = {
        1: f"{texts[1]}\n{footer}",
        2: f"{texts[2]}\n{footer} again",
        3: f"{texts[3]} password=madeup",
        30: texts[4].upper(),
        31: None,
        32: "",
        33: texts[5],
        34: texts[6].replace(" the ", "\nthe ") + " more",
    }
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in (texts | dirty_texts).items()
    ]
    docs, ids_by_stage = (
        with_conflicting_columns(create_local_df(spark, [*rows, rows[7]], DOCUMENTS)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""), name)
        assert dict(docs.dtypes) == DOCUMENTS
        assert docs.where("n_chars != length(text)").isEmpty()
        ids_by_stage[name] = [doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")]

    assert ids_by_stage == {
        "quality_rules": sorted([*texts, 7, 33, 34]),
        "line_dedup": sorted([*texts, 7, 34]),
        "near_duplicates": list(texts),
        "secret_scan": list(texts),
    }
    expected_texts = texts | {1: dirty_texts[1], 3: f"{texts[3]} password=[REDACTED]"}
    assert dict(collect_sorted_rows(docs, "doc_id", "text")) == expected_texts
    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "")
        .sort("sequence_id", "offset")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    encode = library(get_tokenizer_path("word_bpe_49k.json"))
    assert token_ids == [
        token for text in expected_texts.values() for token in [*encode(text), 1]
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2, 6]),
        ("line_dedup", [None, None, 1, 1, 3, 4, 5, 6]),
        ("near_duplicates", [None, None, 1, 3, 4, 5, 6]),
        ("secret_scan", [None, None, 1, 1, 2, 3, 4, 5, 6]),
        ("packing", [None, None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept):
    rng = random.Random(0)
    duplicate_text, unique_text, long_text = (
        generate_text(rng, "en", num_words) for num_words in (100, 100, 40_000)
    )
    rows = [
        (1, duplicate_text, "en", "a", None),
        (1, duplicate_text, "en", "a", None),
        (2, duplicate_text, None, None, 7),
        (None,) * 5,
    ]
    rows += [
        (doc_id, text, "en", None, None)
        for doc_id, text in {
            None: unique_text,
            3: None,
            4: "",
            5: "",
            6: long_text,
        }.items()
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS)), ""
    )
    assert name == "packing" or dict(result.dtypes) == DOCUMENTS
    assert [
        doc_id
        for doc_id, in collect_sorted_rows(
            result.where("start = 0") if name == "packing" else result, "doc_id"
        )
    ] == kept


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def simulate_crash(*_):
        raise SimulatedCrash

    argv = [get_data_folder("sf0.001"), str(tmp_path)]
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[-1][0], simulate_crash)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], simulate_crash), stages[-1]]
    )
    corpus_pipeline.main(argv)
    doc_count = spark.read.parquet(f"{tmp_path}/packing").where("start = 0").count()
    assert (
        150 < doc_count < 200
        and f"quality_rules: {doc_count} rows" in capsys.readouterr().out
    )
