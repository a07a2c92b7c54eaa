import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import bpe, queries, tokens
from cabstand.llm.arrays import RaggedArray
from cabstand.llm.perfect_hash import PerfectHash
from cabstand.llm.tokens import CachedEncoder, get_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

RANKS = get_tokenizer_path("byte_bpe_50k.tiktoken")


def make_tiktoken_encoder(ranks_path=RANKS, pattern=bpe.SPLIT_PATTERN):
    mergeable_ranks = bpe.parse_ranks(ranks_path.read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoder()


def encode_locally(texts, ranks_path=RANKS, pattern=bpe.SPLIT_PATTERN):
    ids = bpe._get_encoder(ranks_path.read_bytes(), pattern).encode(
        RaggedArray.of_bytes(pa.array(texts, pa.string()))
    )
    return [ids[i].tolist() for i in range(len(ids))]


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal_and_finds_only_known_keys(size):
    keys = pa.array(
        [b"%d" % n * (n % 5 + 1) + b"-" * (n % 13) + b"/%d" % n for n in range(size)]
    )
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.find(keys).tolist() == list(range(size))
    assert table.find(pa.array([b"", b"0/0\x00", b"absent"])).tolist() == [-1, -1, -1]


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash(pa.array([b"a", b"a"]))


def test_encode_prefers_exact_token_match_and_merges_leftmost_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert list(bpe.Vocabulary(ranks).encode([b"aaa", b"xyz", b"xyzz"])) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t\r.,'stdlaZ09é\u00a0\u2028\u3000\u0085\x1c!漢🙂", max_size=30)
        | st.text(),
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(expected, texts):
    assert encode_locally(texts) == [expected(text) for text in texts]


def test_splitting_matches_tiktoken_across_code_points(expected):
    code_points = [
        code
        for code in (*range(0x3400), *range(0xA000, 0x1FC00, 3))
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{chr(code)}'s 1{chr(code)}!  {chr(code)}" for code in code_points]
    assert [
        code
        for code, text, ids in zip(code_points, texts, encode_locally(texts))
        if ids != expected(text)
    ] == []


def test_encodes_very_long_pre_token(expected):
    text = "".join(random.Random(1).choices("abcdeth", k=60_000))
    assert encode_locally([text]) == [expected(text)]


def test_supports_custom_ranks_and_split_pattern():
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    pattern = r"(\S+) ?|\s"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_locally(texts, ranks_path, pattern) == list(
        map(make_tiktoken_encoder(ranks_path, pattern), texts)
    )


def test_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 40)
    cache_misses = []
    encoder = CachedEncoder(
        lambda fragments: [
            cache_misses.append(fragment) or [len(fragment)] for fragment in fragments
        ]
    )
    for text in ["a bb bb", "a bb", "ccc dddd eeeee", "a bb"]:
        assert encoder.encode(
            RaggedArray.of_bytes(pa.array([text]))
        ).values.sum() == len(text)
    assert cache_misses == ["a", " bb", "ccc", " dddd", " eeeee", "a", " bb"]


def test_edge_case_rows_round_trip(spark, expected):
    rows = [*make_edge_case_rows(), (1, "long text, " * 500_000)]
    decoded = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows)), RANKS), RANKS
    )
    actual = (
        decoded.select("doc_id", unpack_ids("ids").alias("ids"), "decoded")
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, tuple(expected(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []), RANKS), RANKS).collect() == []


def test_decode_rejects_unknown_token_id():
    with pytest.raises(ValueError, match="70000"):
        bpe._get_vocabulary(RANKS.read_bytes()).decode(
            RaggedArray(np.array([5, 70_000], np.uint32), np.array([0, 2]))
        )


def test_query_matches_tiktoken_on_sample_data(spark, expected):
    def build_expected_row(doc_id, text):
        ids = np.array(expected(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, get_data_folder("sf0.001"))
    assert collect_sorted_rows(result) == sorted(
        build_expected_row(*row) for row in load_sample_rows()
    )
