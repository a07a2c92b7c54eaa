"""Document quality scoring against per-language reference distributions, using only Spark SQL expressions.

Two histograms are computed per document: character classes, and the language's most common words. Prose stays close to
the language's reference in both; keyword lists, all-caps text, markup and symbol noise do not. The metric is the base-2
Jensen-Shannon distance, from 0 to 1. References are aggregated over the whole corpus, and scoring is map-only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.frames import (
    WORD,
    evaluate_once,
    hidden,
    restore_columns,
    store,
    text_or_empty,
)
from cabstand.operators.ranking import top_n_per_group

CHAR_CLASSES = ("lower", "space", "upper", "digit", "punctuation", "symbol")
"""The bins of the character histogram. Caseless letters and combining marks count as lowercase."""

# Unicode classes are slow to match, so strip the bulk of the text with an ASCII class first.
_LOWERCASE_PATTERNS = ("[a-z]++", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]++")
_RARE_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"[\p{P}&&[^#%&*@/\\_]]+")
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter settings: reject a document if either distance exceeds ``distance`` or both exceed ``joint_distance``.

    Small samples are noisy, so base checks also apply. A document under ``min_words`` fails outright, as does one with
    more than ``max_repeat_percent`` of its words in repeated trigrams. Under ``detailed_words``, the ``common_words``
    share one bin. These are the most frequent words of up to ``common_letters`` letters; the length cap keeps out
    topic-specific words. A language with fewer than ``reference_words`` words in the corpus gets no reference.
    """

    distance: float = 0.28
    joint_distance: float = 0.15
    min_words: int = 50
    max_repeat_percent: int = 50
    detailed_words: int = 400
    common_words: int = 20
    common_letters: int = 5
    reference_words: int = 2000


def score_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and both distances for each document.

    The input has ``doc_id``, ``text`` and ``lang``. Words are split on ASCII whitespace. ``word_chars`` counts their
    code points and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` is true if the
    length or repetition check failed.

    Null or empty text has no words and fails. If ``lang`` is null or has no reference, the word distance is null and
    characters are compared with the mean of all references; if the column is missing, all documents are treated as one
    language. Duplicate rows and null ids are preserved, other columns are dropped, and empty input gives empty output.
    ``references`` may come from a trusted corpus; by default they are computed from ``docs``.
    """
    scored = _with_quality_scores(docs, [F.col("doc_id")], thresholds, references)
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, with all their original columns."""
    return (
        _with_quality_scores(docs, hidden(docs), thresholds, references)
        .where("kept")
        .select(restore_columns(docs))
    )


def language_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Materialize a reference table with ``common_words``, ``word_shares`` and ``class_shares`` for each ``lang``.

    Each class share is the median across documents, which is robust to junk as long as junk is in the minority.
    """
    texts = _select_text_and_lang(docs).where(
        F.isnotnull("lang") & (F.col("text") != "")
    )
    short_word = (
        F.when(F.length("word") <= thresholds.common_letters, F.col("word"))
        .otherwise("")
        .alias("word")
    )
    counts = (
        texts.select(
            "lang", F.explode(_split_words(_normalize_whitespace())).alias("word")
        )
        .groupBy("lang", short_word)
        .count()
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .where(F.col("total") >= thresholds.reference_words)
    )
    flagged_counts = counts.withColumn(
        "is_word", F.col("word").rlike(r"^[\p{L}\p{M}]+\z")
    )
    top_words = top_n_per_group(
        flagged_counts,
        ["lang"],
        ["is_word DESC", "count DESC", "word"],
        thresholds.common_words,
        "rank",
    )
    sorted_words = F.sort_array(
        F.collect_list(F.when(F.col("is_word"), F.struct("rank", "word", "count")))
    )
    top_words = top_words.groupBy("lang").agg(sorted_words.alias("common"))

    # Quantize the ratios so that an exact median needs one counter per bucket rather than one value per document.
    quantized_ratios = (
        F.round(F.col("classes")[i] * 10_000).cast("int")
        for i in range(len(CHAR_CLASSES))
    )
    medians = (
        _with_char_class_ratios(texts)
        .groupBy("lang")
        .agg(F.array(*map(F.median, quantized_ratios)).alias("medians"))
    )
    references = (
        totals.join(top_words, "lang")
        .join(medians, "lang")
        .select(
            "lang",
            F.col("common.word").alias("common_words"),
            F.transform("common.count", lambda count: count / F.col("total")).alias(
                "word_shares"
            ),
            F.transform(
                "medians", lambda median: F.try_divide(median, _sum(F.col("medians")))
            ).alias("class_shares"),
        )
    )
    return store(references, "language-references")


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1; null if either is null."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0 * (p + q))
            for prob in (p, q)
        )

    return F.sqrt(F.abs(_sum(F.zip_with(left, right, divergence_term))) / 2)


def _with_quality_scores(
    docs: DataFrame,
    passthrough_cols: list[Column],
    thresholds: QualityThresholds,
    references: DataFrame | None,
) -> DataFrame:
    references = (
        language_references(docs, thresholds) if references is None else references
    )
    mean_shares = references.agg(
        *(F.avg(F.col("class_shares")[i]) for i in range(len(CHAR_CLASSES)))
    ).first()
    class_shares = F.coalesce(
        "class_shares", F.lit(list(mean_shares)).cast("array<double>")
    )

    df = _with_char_class_ratios(
        _select_text_and_lang(docs, *passthrough_cols).join(references, "lang", "left")
    )
    df = evaluate_once(
        df,
        words=_split_words(F.col("spaced")),
        listed=F.array_join("common_words", ","),
    )
    ranks = F.transform("words", lambda word: F.find_in_set(word, F.col("listed")))
    df = evaluate_once(
        df, n_words=F.size("words"), ranks=ranks, runs=_encode_trigrams()
    )
    # Evaluated outside any lambda, these two expressions use codegen and operate on unboxed primitives.
    df = evaluate_once(
        df, hits=F.array_remove("ranks", 0), sorted_runs=F.sort_array("runs")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    df = evaluate_once(
        df,
        word_chars=F.col("chars") - F.col("spaces"),
        n_symbols=_count(F.col("rest"), _SYMBOL_PATTERN),
        n_dup_lines=_let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        n_repeat_words=_count_repeated_words(F.col("sorted_runs")),
        class_distance=jensen_shannon(F.col("classes"), class_shares),
        word_distance=_word_distance(F.col("hits"), thresholds),
    )
    df = df.withColumns({name: F.col(name).cast("bigint") for name in _COUNT_COLUMNS})

    n_words = F.col("n_words")
    class_distance = F.col("class_distance")
    word_distance = F.col("word_distance")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    exceeds_joint = (class_distance > thresholds.joint_distance) & (
        word_distance > thresholds.joint_distance
    )
    diverges = F.coalesce(
        (F.greatest(class_distance, word_distance) > thresholds.distance)
        | exceeds_joint,
        F.lit(False),
    )
    return df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    )


def _select_text_and_lang(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    lang = (
        F.col("lang").cast("string")
        if "lang" in map(str.lower, docs.columns)
        else F.lit("")
    )
    return docs.select(
        *passthrough_cols, text_or_empty().alias("text"), lang.alias("lang")
    )


def _normalize_whitespace() -> Column:
    """Replace ASCII whitespace with spaces, since splitting on a space is several times faster than on a regex."""
    return reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        F.col("text"),
    )


def _split_words(normalized_text: Column) -> Column:
    return F.array_remove(F.split(normalized_text, " "), "")


def _with_char_class_ratios(texts: DataFrame) -> DataFrame:
    """Add character class ratios as ``classes``. Common classes are stripped, and rare ones are counted in ``rest``."""
    df = evaluate_once(texts, spaced=_normalize_whitespace())
    df = evaluate_once(df, squeezed=F.replace("spaced", F.lit(" "), F.lit("")))
    df = evaluate_once(
        df,
        chars=F.length("text"),
        spaces=F.octet_length("text") - F.octet_length("squeezed"),
        rest=reduce(
            lambda text, pattern: F.regexp_replace(text, pattern, ""),
            _LOWERCASE_PATTERNS,
            F.col("squeezed"),
        ),
    )
    n_chars = F.col("chars")
    n_spaces = F.col("spaces")
    remainder = F.col("rest")

    def compute_ratios(rare_counts: Column) -> Column:
        n_lower = n_chars - n_spaces - F.length(remainder)
        n_symbols = F.length(remainder) - _sum(rare_counts)
        counts = F.concat(F.array(n_lower, n_spaces), rare_counts, F.array(n_symbols))
        return F.transform(counts, lambda count: F.try_divide(count, n_chars))

    return evaluate_once(
        df,
        classes=_let(
            F.array(*(_count(remainder, pattern) for pattern in _RARE_CLASS_PATTERNS)),
            compute_ratios,
        ),
    )


def _word_distance(word_ranks: Column, thresholds: QualityThresholds) -> Column:
    """Return the distance from the reference word distribution, given the rank of each common-word occurrence."""
    is_short = F.col("n_words") < thresholds.detailed_words

    def append_other_bin(shares: Column) -> Column:
        return F.array_append(shares, F.greatest(1 - _sum(shares), F.lit(0.0)))

    per_word_counts = F.transform(
        "common_words",
        lambda _, i: F.size(word_ranks) - F.size(F.array_remove(word_ranks, i + 1)),
    )
    counts = F.when(is_short, F.array(F.size(word_ranks))).otherwise(per_word_counts)
    observed = F.transform(counts, lambda count: F.try_divide(count, F.col("n_words")))
    expected = F.when(is_short, F.array(_sum(F.col("word_shares")))).otherwise(
        F.col("word_shares")
    )
    return jensen_shannon(
        _let(observed, append_other_bin), _let(expected, append_other_bin)
    )


def _trigram_at(pos: Column) -> list[Column]:
    return [F.col("words")[i] for i in (pos, pos + 1, pos + 2)]


def _encode_trigrams() -> Column:
    """Pack each word trigram into a bigint: its hash in the high 32 bits and its position in the low 32 bits."""
    positions = F.when(
        F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)
    ).otherwise(F.array())
    return F.transform(
        positions,
        lambda pos: F.shiftleft(F.hash(*_trigram_at(pos)).cast("bigint"), 32).bitwiseOR(
            pos
        ),
    )


def _count_repeated_words(sorted_trigrams: Column) -> Column:
    """Count words in repeated trigrams. Equal hashes are adjacent; only those few candidates are re-sorted by text."""

    def find_adjacent_duplicates(
        items: Column, key: Callable[[Column], Column]
    ) -> Column:
        match_indices = F.transform(
            items, lambda item, i: F.when(key(item) == key(F.get(items, i + 1)), i)
        )
        return F.flatten(
            F.transform(
                F.array_compact(match_indices),
                lambda i: F.array(items[i], items[i + 1]),
            )
        )

    def build_trigram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_trigram_at(pos)).alias("text"), pos.alias("place")
        )

    candidates = find_adjacent_duplicates(
        sorted_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    positions = F.array_distinct(
        F.transform(
            candidates, lambda packed: packed.bitwiseAND(0x7FFFFFFF).cast("int")
        )
    )
    sorted_candidates = F.sort_array(F.transform(positions, build_trigram_struct))
    duplicates = _let(
        sorted_candidates,
        lambda trigrams: find_adjacent_duplicates(
            trigrams, lambda trigram: trigram["text"]
        ),
    )
    word_positions = F.flatten(
        F.transform(duplicates["place"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(word_positions))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it many times, without adding a column."""
    return F.transform(F.array(value), func)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
