import json
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.arrays import RaggedArray
from cabstand.llm.token_files import ShardReader, read_token_files, write_token_files
from cabstand.llm.tokens import library_encoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    sort_by_id_and_hash,
    library,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t.,'sdlaZ09éΣİ\u0301\u00a0\u2028\u0085\x1c!漢", max_size=30)
        | st.text(),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    path = get_tokenizer_path(name)
    ids = library_encoder(path.read_text()).encode(
        RaggedArray.of_bytes(pa.array(texts, pa.string()))
    )
    assert [ids[row].tolist() for row in range(len(ids))] == list(
        map(library(path), texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_for_latin_characters(name):
    path = get_tokenizer_path(name)
    texts = [f"{chr(code)}b a{chr(code)} A{chr(code)}z" for code in range(0x250)]
    ids = library_encoder(path.read_text()).encode(
        RaggedArray.of_bytes(pa.array(texts))
    )
    assert [ids[row].tolist() for row in range(len(ids))] == list(
        map(library(path), texts)
    )


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(TOKENIZER.read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    text = "one, two.\nthree"
    ids = library_encoder(path.read_text()).encode(
        RaggedArray.of_bytes(pa.array([text]))
    )
    assert ids[0].tolist() == library(path)(text)


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_form_contiguous_token_stream_in_doc_id_order(
    spark, tmp_path, end_id, id_type
):
    rows = [
        *make_edge_case_rows(),
        (-5, "negative"),
        (2**63 - 1, "last"),
        *load_sample_rows()[:30],
    ]
    folder = tmp_path / "a b%20c"
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = (
        write_token_files(docs, str(folder), TOKENIZER, end_id, shard_bytes=6_000)
        .sort("shard")
        .collect()
    )
    expected = [
        library(TOKENIZER)(text) + [end_id] for _, text in sort_by_id_and_hash(rows)
    ]
    starts = [0, *accumulate(map(len, expected))]

    assert len(manifest) > 5
    stream = np.concatenate(
        [np.memmap(folder / f"{shard.name}.tokens", id_type, "r") for shard in manifest]
    )
    assert stream.tolist() == list(chain.from_iterable(expected))
    for shard in manifest:
        offsets = (
            np.memmap(folder / f"{shard.name}.offsets", "<u8", "r") + shard.token_base
        )
        assert (
            offsets.tolist()
            == starts[shard.doc_base : shard.doc_base + shard.n_docs + 1]
        )
        assert (
            ShardReader(str(folder), shard.name, shard.id_bytes)[0].tolist()
            == expected[shard.doc_base]
        )

    (folder / "shard-000000-lostattempt.tokens").write_bytes(
        b"left by a task that failed"
    )
    stored = read_token_files(spark, str(folder)).sort("start").collect()
    assert [(row.doc_id, row.start) for row in stored] == [
        (row[0], start) for row, start in zip(sort_by_id_and_hash(rows), starts)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), TOKENIZER, 0).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), str(tmp_path), TOKENIZER, 0)


def test_query_matches_reference_on_sample(spark):
    expected, start = [], 0
    for doc_id, text in sort_by_id_and_hash(load_sample_rows()):
        ids = np.array([*library(TOKENIZER)(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_index(spark, get_data_folder("sf0.001")))
        == expected
    )
