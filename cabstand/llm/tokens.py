"""Fast corpus tokenisation. Most words repeat, so token ids are cached and only cache misses are tokenised."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.llm.arrays import RaggedArray

ID_TYPE = "<u4"

_CACHE_BYTES = 40 << 20
_FRAGMENTS_AT_ONCE = 8192

# Normalisers and pre-tokenisers known to give the same result on fragments as on the whole text.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_ONE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWER_CASE = [{"type": "NFC"}, _ONE_SPACE, {"type": "Lowercase"}]
_WORDS = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_KEEP_WORDS = {
    "type": "Split",
    "pattern": _WORDS,
    "behavior": "Removed",
    "invert": True,
}
_SPACE_BEFORE_WORD = (None, {**_BYTE_LEVEL, "use_regex": True})
_LOWER_CASE_WORDS = (
    {"type": "Sequence", "normalizers": _LOWER_CASE},
    {
        "type": "Sequence",
        "pretokenizers": [_KEEP_WORDS, {**_BYTE_LEVEL, "use_regex": False}],
    },
)

# Both configurations above treat a fragment matching this pattern as a single pre-token.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], count(256)))


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name


def count_ids(ids: Column | str) -> Column:
    return (F.octet_length(ids) / 4).cast("bigint")


def unpack_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into ``array<int>`` for use in SQL. Null becomes an empty array."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        return RaggedArray.of_bytes(packed, "<i4").to_lists()

    return unpack(ids)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the possible last two bytes of a text that ends in Unicode whitespace."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_ENDS_WHITE_SPACE = _build_whitespace_suffix_table()
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def find_fragment_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets where the texts can be split without breaking a pre-token.

    Splits occur at the start of whitespace, between an ASCII letter and punctuation, and between a lone line feed and
    an ASCII letter.
    """
    data = texts.values
    is_letter = np.append((data | 32) - np.uint8(ord("a")) < 26, False)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-2] & _IS_PUNCTUATION[data[1:]]
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    spaces = spaces[
        ~_ENDS_WHITE_SPACE[
            data.take(spaces - 2, mode="clip"), data.take(spaces - 1, mode="clip")
        ]
    ]
    line_starts = spaces[data[spaces] == ord("\n")] + 1
    is_boundary[spaces] = is_boundary[line_starts[is_letter[line_starts]]] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class CachedEncoder:
    """Encodes texts by fragment, keeping the token ids of recent fragments in a size-limited cache."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], may_cut: bool = True
    ):
        self._encode = encode
        self._may_cut = may_cut
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        offsets, ids = self.encode_fragments(texts)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(offsets, texts.offsets)]
        )

    def encode_fragments(self, texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return the byte offsets of the fragments in ``texts`` and the token ids of each fragment."""
        offsets = (
            find_fragment_offsets(texts) if self._may_cut else np.unique(texts.offsets)
        )
        fragments = RaggedArray(texts.values, offsets).to_bytes().dictionary_encode()
        return offsets, RaggedArray.of_lists(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._fragments, value_set=fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        uncached = fragments.take(misses)
        chunks = (
            uncached[start : start + _FRAGMENTS_AT_ONCE]
            for start in range(0, len(uncached), _FRAGMENTS_AT_ONCE)
        )
        ids = [
            pa.array(self._encode(chunk.cast(pa.string()).to_pylist()), self._ids.type)
            for chunk in chunks
        ]
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, uncached]
        ), pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> CachedEncoder:
    """Build an encoder from a ``tokenizers`` JSON definition, cached across tasks on the same worker.

    The encoder adds no special tokens, treats their names as ordinary text, and does not pad or truncate. Texts are
    encoded whole if the tokenizer's splitting rules are not recognised.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    config = json.loads(definition)
    model = tokenizer.model
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    is_uncased = pipeline == _LOWER_CASE_WORDS

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_fragment(fragment: str) -> list[int]:
        """Encode a fragment. Plain words go directly to the model, which is four times as fast as preprocessing."""
        if not _LATIN_WORD.fullmatch(fragment):
            return encode(fragment)
        word = fragment.lstrip().lower() if is_uncased else fragment
        return [
            token.id
            for token in model.tokenize(
                word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            )
        ]

    if (is_uncased or pipeline == _SPACE_BEFORE_WORD) and all(
        token["special"] for token in config["added_tokens"]
    ):
        return CachedEncoder(lambda fragments: list(map(encode_fragment, fragments)))
    return CachedEncoder(lambda texts: list(map(encode, texts)), may_cut=False)
