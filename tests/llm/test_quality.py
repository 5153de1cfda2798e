"""Tests for the quality ranker, including evaluation on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthwatt.llm import quality
from hearthwatt.llm.corpus import is_held_out, train_quality_ranker, read_table
from hearthwatt.llm.queries import quality_scores
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    ODD_TEXTS,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.small_tables import create_df


def make_noisy_text(seed: int, n_corrupted: int) -> str:
    """Return a 40-word text with the first ``n_corrupted`` words corrupted."""
    return " ".join(
        word + "###" * (i < n_corrupted)
        for i, word in enumerate(generate_words(seed, 40))
    )


@pytest.fixture(scope="module")
def ranker(spark):
    train_df = create_documents_df(
        spark, [(n, make_noisy_text(n, n)) for n in range(40)]
    )
    pairs = [*((n, n + 5) for n in range(35)), (0, 5), (None, 3), (3, 999)]
    return quality.fit_ranker(
        train_df, create_df(spark, "better long, worse long", pairs)
    )


def test_predicts_held_out_labels(spark, large_sample):
    scores_df = quality_scores(spark, large_sample)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_sample, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = collect_rows(held_out_df.groupBy("quality").agg(F.avg(is_correct)))
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.98
    assert scores_df.filter(
        "(score >= 0.7) != (predicted = 1) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, sample, "labels").withColumn("quality", flipped_label)
    labels_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, sample, "documents")
    baseline, retrained = (
        train_quality_ranker(docs_df, str(data_dir)) for data_dir in (sample, tmp_path)
    )
    assert np.array_equal(baseline.weights, retrained.weights)


def test_learns_ranking_from_pairwise_preferences(ranker):
    unseen_texts = pa.array(
        [
            make_noisy_text(100 + n_corrupted, n_corrupted)
            for n_corrupted in (0, 10, 20, 30, 40)
        ]
    )
    assert (np.diff(ranker.strengths(unseen_texts)) < 0).all()


def test_threshold_is_global_quantile_and_keeps_ties(spark, ranker):
    noise_levels = [40, 30, 20, 20, 20, 10, 10, 0, 0, 0, 0]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(n or None, make_noisy_text(1, n)) for n in noise_levels]
        )
    )
    expected = [(n or None,) for n in noise_levels if n <= 20]
    assert_rows(
        quality.rank_documents(docs_df, ranker, 0.3).filter("kept").select("doc_id"),
        expected,
    )
    filtered_df = quality.drop_low_quality_documents(docs_df, ranker, 0.3)
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_rows(filtered_df.select("doc_id"), expected)


def test_strengths_are_independent_of_batching(ranker):
    batched = ranker.strengths(pa.array(ODD_TEXTS))
    assert batched.tolist() == [
        ranker.strengths(pa.array([t], pa.string()))[0] for t in ODD_TEXTS
    ]
    assert np.isfinite(batched).all() and batched[0] == batched[1]


def test_single_class_labels_keep_all_documents(spark):
    labels_df = create_df(
        spark, "doc_id long, quality int", [(1, 1), (1, 1), (2, None), (None, 0)]
    )
    docs_df = create_documents_df(spark, [(1, "fine"), (2, "###")])
    ranker = quality.fit_ranker(docs_df, quality.pairs_from_labels(labels_df))
    assert_rows(
        quality.rank_documents(docs_df, ranker),
        [(1, 0.0, 0.7, True), (2, 0.0, 0.7, True)],
    )
