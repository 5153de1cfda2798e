"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm import near_duplicates
from hearthwatt.llm.minhash import (
    MinHashConfig,
    PostingLists,
    ShingleOverlapIndex,
    merge_clusters,
)
from hearthwatt.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    ODD_TEXTS,
    cluster_by_brute_force,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def test_clusters_match_brute_force_with_small_cells(spark):
    variants = [
        apply_random_edits(generate_words(n % 3, 100), n, 1 + n % 5) for n in range(240)
    ]
    chain = [
        " ".join(generate_words(7, 600)[start : start + 100])
        for start in range(0, 500, 12)
    ]
    # Sets of 12, 16 and 23 shingles: only the first two meet the similarity threshold, and barely.
    borderline = [" ".join(generate_words(8, length)) for length in (16, 20, 27)]
    short_texts = ["a b", "A  B", "a b c", "É", "é"]
    texts = [*variants, *chain, *borderline, *short_texts, *ODD_TEXTS, *ODD_TEXTS]
    texts = {(n * 7919) % 1009 - 500: text for n, text in enumerate(texts)}
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts.items()), cell_bytes=10_000
    )
    assert_rows(clusters_df, cluster_by_brute_force(texts))


def test_large_dense_cluster_needs_no_cross_cell_comparisons(spark, monkeypatch):
    original_visits = near_duplicates._visits
    counts = []

    def spy_visits(candidates_df, labels_df):
        visits_df = original_visits(candidates_df, labels_df)
        counts.extend([labels_df.select("cell").distinct().count(), visits_df.count()])
        return visits_df

    monkeypatch.setattr(near_duplicates, "_visits", spy_visits)
    docs_df = create_documents_df(
        spark,
        [(n, apply_random_edits(generate_words(0, 200), n, 1)) for n in range(1500)],
    )
    clusters_df = cluster_near_duplicates(docs_df, cell_bytes=100_000)
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 1500)])
    assert counts[0] >= 10 and counts[1] == 0


def test_merge_clusters_uses_one_comparison_per_member(monkeypatch):
    original_common = ShingleOverlapIndex.common
    comparisons = []

    def spy_common(self, document, candidates):
        comparisons.extend(candidates)
        return original_common(self, document, candidates)

    monkeypatch.setattr(ShingleOverlapIndex, "common", spy_common)
    texts = pa.array(
        [apply_random_edits(generate_words(0, 200), n, 1) for n in range(300)]
    )
    assert set(merge_clusters(MinHashConfig(), texts, np.arange(300))) == {0}
    assert len(comparisons) == 299


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_rows(
        deduped_df.select("doc_id", "copy"),
        [(n, "my copy") for n in (1, None, None, 3, 4)],
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 8))
def test_posting_lists_match_exactly_the_documents_meeting_min_collisions(
    seed, min_collisions
):
    rng = np.random.default_rng(seed)
    signatures = rng.integers(3, size=(30, 8)) + 10 * np.arange(8)
    eligible = rng.random(30) < 0.8
    expected = eligible & ((signatures == signatures[0]).sum(axis=1) >= min_collisions)
    matches = PostingLists(signatures).matches(0, eligible, min_collisions)
    assert sorted(matches) == np.flatnonzero(expected).tolist()


def test_signature_collisions_have_binomial_mean_and_variance():
    config = MinHashConfig()
    texts = [
        " ".join(generate_words(n, length)) for n in range(1000) for length in (79, 104)
    ]
    signatures = np.stack(
        [config.signature(s) for s in config.shingle_sets(pa.array(texts))]
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.75, abs=0.4)
    assert collisions.var() == pytest.approx(64 * 0.75 * 0.25, rel=0.2)
    assert collisions.min() >= config.least_collisions
