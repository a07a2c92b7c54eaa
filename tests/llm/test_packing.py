import random
import zlib
from itertools import accumulate, chain, combinations, groupby, pairwise

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.packing import (
    PackingCosts,
    find_optimal_cuts,
    pack,
    build_padded_sequences,
)
from cabstand.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    documents,
    sort_by_id_and_hash,
    library,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

TOKENIZER = get_tokenizer_path("word_bpe_49k.json")


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, sizes = zip(*((piece.offset, piece.length) for piece in sequence))
        assert [*offsets, sum(sizes)] == [0, *accumulate(sizes)]
        lengths.append(sum(sizes))
    return lengths


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_minimize_cost(seed):
    rng, window = random.Random(seed), 10
    positions = [0, *accumulate(rng.randint(1, 7) for _ in range(11))]
    penalties = {pos: rng.choice([0, 2, 9, 30]) for pos in positions}

    def compute_cost(cuts):
        return sum(
            window - (b - a) + penalties[b] if b - a <= window else 10**6
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner, positions[-1]]
        for count in range(11)
        for inner in combinations(positions[1:-1], count)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), window)
    ) == min(map(compute_cost, candidates))


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b c. d e"), (2, "a. b c d e f. g h i j k. l m"), (3, "a " * 20)]
    pieces = pack(
        documents(spark, rows),
        TOKENIZER,
        1,
        PackingCosts(window=10, between_sentences=1, inside_sentence=5),
    )
    assert collect_sorted_rows(pieces, "doc_id", "start", "length", "sequence_id")[
        :3
    ] == [(1, 0, 7, 0), (2, 0, 8, 1), (2, 8, 9, 2)]


@pytest.mark.parametrize("window", [1, 100])
def test_preserves_all_tokens_in_order_on_edge_cases(spark, window):
    rows = [*make_edge_case_rows(), *load_sample_rows()[:8]]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = (
        pack(docs, TOKENIZER, 1, PackingCosts(window), block_bytes=8_000)
        .sort("sequence_id", "offset")
        .collect()
    )
    expected = [
        (doc_id, token)
        for doc_id, text in sort_by_id_and_hash(rows)
        for token in [*library(TOKENIZER)(text), 1]
    ]
    assert [
        (piece.doc_id, token)
        for piece in pieces
        for token in unpack_token_ids(piece.ids)
    ] == expected
    assert max(get_sequence_lengths(pieces)) <= window


def test_packing_is_independent_of_input_partitioning(spark):
    rows = load_sample_rows()[:60]
    single_partition, multi_partition = (
        pack(
            documents(spark, rows[::step], num_partitions),
            TOKENIZER,
            1,
            block_bytes=30_000,
        )
        for step, num_partitions in ((1, 1), (-1, 7))
    )
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = pack(
        documents(spark, [(1, "a b"), (2, "c"), (3, "d e f")]),
        TOKENIZER,
        1,
        PackingCosts(window=6),
    )
    sequences = (
        build_padded_sequences(pieces, 6, pad_id=9).sort("sequence_id").collect()
    )
    a, b, c, d, e, f = library(TOKENIZER)("a b c d e f")
    assert [unpack_token_ids(sequence.ids) for sequence in sequences] == [
        [a, b, 1, c, 1, 9],
        [d, e, f, 1],
    ]
    assert [(sequence.n_tokens, sequence.piece_offsets) for sequence in sequences] == [
        (5, [0, 3]),
        (4, [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, []), TOKENIZER, 1).collect() == []


def test_query_packs_all_sample_tokens_efficiently(spark):
    pieces = (
        queries.packed_pieces(spark, get_data_folder("sf0.001"))
        .sort("sequence_id", "offset")
        .collect()
    )
    ids = {
        doc_id: np.array([*library(TOKENIZER)(text), 1], "<u4")
        for doc_id, text in sort_by_id_and_hash(load_sample_rows())
    }
    covered = (
        ((piece.doc_id, pos) for pos in range(piece.start, piece.start + piece.length))
        for piece in pieces
    )
    assert list(chain.from_iterable(covered)) == [
        (doc_id, pos) for doc_id in ids for pos in range(len(ids[doc_id]))
    ]
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
