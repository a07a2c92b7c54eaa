import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.line_dedup import (
    NearDuplicateConfig,
    remove_duplicate_lines,
    within_edit_distance,
)
from tests.llm.corpus import (
    documents,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    previous_costs[column] + (a != b),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_deduplicate(rows, config):
    """Deduplicate lines by comparing each line with every earlier one."""
    seen, result = {}, []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            units = line.split() if config.unit == "word" else line
            is_near_duplicate = len(units) >= config.min_length and any(
                len(earlier) >= config.min_length
                and within_edit_distance(units, earlier, config.max_edits)
                for earlier in seen.values()
            )
            if not line.strip() or not (is_near_duplicate or units in seen.values()):
                retained_lines.append(line)
            if line.strip():
                seen[line] = units
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_near_duplicate_lines(seed, separator):
    """Generate mostly near-duplicate lines. A small alphabet makes repeated symbols and accidental matches common."""
    rng, lines = random.Random(seed), []
    while len(lines) < 400:
        line = (
            list(rng.choice(lines))
            if lines and rng.random() < 0.8
            else rng.choices("abcé", k=12)
        )
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abcé", k=rng.randint(0, 1)
            )
        lines.append(line)
    texts = [
        "\n".join(map(separator.join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@settings(database=None, deadline=None)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_within_edit_distance_matches_levenshtein(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "closeness",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(0),
        NearDuplicateConfig(2, "character", 5),
        NearDuplicateConfig(3, "word", 8),
    ],
)
def test_deduplication_matches_brute_force(spark, closeness):
    rows = generate_near_duplicate_lines(
        closeness.max_edits, " " if closeness.unit == "word" else ""
    )
    assert collect_sorted_rows(
        remove_duplicate_lines(documents(spark, rows), closeness)
    ) == brute_force_deduplicate(rows, closeness)


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(0), 60_000)
    rows = [
        (None, "shared line\nonly without an id"),
        (1, "shared line\n\n  \nown line\nown line\n"),
        (1, "shared line\n\n  \nown line\nown line\n"),
        (2, None),
        (3, ""),
        (4, "shared line"),
        (5, f"shared lines\n{long_text} {'again ' * 20_000}"),
        (6, f"{long_text} {'again ' * 19_999}\nend"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_removed"]
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed", "row"
    ) == [
        (None, "only without an id", 2, 1, "row"),
        (1, "shared line\n\n  \nown line\n", 6, 1, "row"),
        (1, "shared line\n\n  \nown line\n", 6, 1, "row"),
        (2, None, 0, 0, "row"),
        (3, "", 1, 0, "row"),
        (4, "", 1, 1, "row"),
        (5, rows[6][1], 2, 0, "row"),
        (6, "end", 2, 1, "row"),
    ]


@pytest.mark.parametrize(
    "closeness", [NearDuplicateConfig(), NearDuplicateConfig(0), NearDuplicateConfig(2)]
)
def test_whitespace_variants_are_duplicates_at_any_length(spark, closeness):
    lines = [prose(random.Random(word_count), word_count) for word_count in range(1, 9)]
    variants = [
        lines,
        [f"{line}\r" for line in lines],
        ["  " + line.replace(" ", " \t") for line in lines],
    ]
    rows = list(enumerate(map("\n".join, variants)))
    assert collect_sorted_rows(
        remove_duplicate_lines(documents(spark, rows), closeness)
    ) == [
        (0, rows[0][1], 8, 0),
        (1, "", 8, 8),
        (2, "", 8, 8),
    ]


def test_short_lines_require_exact_word_match(spark):
    retained_lines = [
        "a b c d e f",
        "a b c d e",
        "a b c d x",
        "a b c d",
        "b a c d",
        "ab c d",
        "g h i j k",
        "g h i j k l",
    ]
    rows = [(1, "\n".join([*retained_lines, " a b c d e", "g h i j k m"]))]
    assert collect_sorted_rows(remove_duplicate_lines(documents(spark, rows))) == [
        (1, "\n".join(retained_lines), 10, 2)
    ]


def test_large_near_duplicate_group_keeps_earliest_line(spark):
    rows = [
        (doc_id, f"this page was served to visitor {doc_id} of our site")
        for doc_id in range(5000, 0, -1)
    ]
    assert collect_sorted_rows(
        remove_duplicate_lines(documents(spark, rows)).where("n_removed = 0"), "doc_id"
    ) == [(1,)]


def test_heavily_duplicated_row_does_not_cause_join_explosion(spark):
    line = prose(random.Random(1), 12)
    rows = [(1, f"{line} more"), *[(None, f"{line}\nown line")] * 50_000]
    results = (
        remove_duplicate_lines(documents(spark, rows)).groupBy("doc_id", "text").count()
    )
    assert collect_sorted_rows(results) == [
        (None, "own line", 50_000),
        (1, rows[0][1], 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark):
    assert collect_sorted_rows(
        queries.deduplicate_lines(spark, get_data_folder("sf0.001"))
    ) == brute_force_deduplicate(load_sample_rows(), NearDuplicateConfig())
