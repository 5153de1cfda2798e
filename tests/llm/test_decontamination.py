"""Test benchmark decontamination against a brute-force n-gram search."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm.decontamination import MatchThresholds, decontaminate
from hearthwatt.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows
from tests.llm.texts import ODD_TEXTS, create_documents_df, with_clashing_columns
from tests.small_tables import create_df

WORDS = st.lists(st.integers(0, 2), min_size=1, max_size=12)
# Synthetic items, not taken from any real benchmark.
ITEMS = [
    (2, "Which river flows past the old mill?"),
    (10, "the old mill"),
    (10, "the old mill"),
    (None, "Nameless question"),
    (3, None),
    (4, "?!"),
]


def make_benchmark_df(spark, items=ITEMS):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORDS, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 6),
)
def test_automaton_finds_all_matching_ngrams(items, text, max_ngram_size):
    ngram_sizes = [min(max_ngram_size, len(item)) for item in items]
    expected = {
        (start, start + size, item_index)
        for item_index, (item, size) in enumerate(zip(items, ngram_sizes, strict=True))
        for start in range(len(text) - size + 1)
        for offset in range(len(item) - size + 1)
        if text[start : start + size] == item[offset : offset + size]
    }
    matches = SuffixAutomaton(items, ngram_sizes).quotations(text)
    assert {
        (start, end, item)
        for start, end, matched_items in matches
        for item in matched_items
    } == expected


def test_automaton_peak_memory_per_word_is_bounded():
    items = (np.random.default_rng(0).zipf(1.2, (1000, 30)) % 20_000).tolist()
    tracemalloc.start()
    try:
        SuffixAutomaton(items, [10] * len(items))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 30_000 < 200


@pytest.mark.parametrize("shard_bytes", [1 << 20, 30])
def test_removes_only_contaminated_spans(spark, shard_bytes):
    cases = [
        (
            1,
            "So: WHICH river, flows\npast the old mill? Ask.",
            "So: Ask.",
            7,
            ["10", "2"],
        ),
        (2, "which river flows", "which river flows", 0, []),
        (3, "past it", "past it", 0, []),
        *[(None, "The old-mill", "", 3, ["10"])] * 2,
        (4, "a nameless question", "a ", 2, []),
        *((9, text, text, 0, []) for text in ODD_TEXTS),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in cases]).coalesce(1)
    )
    clean_df = decontaminate(
        docs_df, make_benchmark_df(spark), MatchThresholds(words=4), shard_bytes
    )
    assert_rows(
        clean_df.select("doc_id", "text", "n_removed", "item_ids", "digest"),
        [(doc_id, *expected, "my digest") for doc_id, _, *expected in cases],
    )


def test_removes_partial_match_meeting_coverage_threshold(spark):
    docs_df = create_documents_df(
        spark, [(1, "river flows past the sea"), (2, "river flows past a sea")]
    )
    clean_df = decontaminate(
        docs_df,
        make_benchmark_df(spark, ITEMS[:1]),
        MatchThresholds(words=10, coverage=0.5),
    )
    assert_rows(
        clean_df.select("doc_id", "removed"), [(1, [{"start": 0, "end": 4}]), (2, [])]
    )


def test_empty_benchmark_removes_nothing_and_plan_has_no_shuffle(spark):
    clean_df = decontaminate(
        create_documents_df(spark, [(1, "the old mill")]), make_benchmark_df(spark, [])
    )
    assert_rows(clean_df.select("text", "n_removed"), [("the old mill", 0)])
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
