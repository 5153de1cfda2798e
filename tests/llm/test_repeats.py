"""Test substring deduplication against a brute-force reference implementation."""

import pytest
from pyspark.sql import functions as F

from hearthwatt.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    ODD_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    split,
    with_clashing_columns,
    remove_repeated_spans,
)


def assert_repeats_removed(spark, texts, window, **options):
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, texts.items()).repartition(3), window, **options
    )
    expected = remove_repeated_spans(texts, window)
    rows = collect_rows(deduped_df.select("doc_id", "text", "n_words", "n_removed"))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, text, n_words, n_removed in rows:
        assert split(text) == expected[doc_id]
        assert n_words == len(split(texts[doc_id])) == len(expected[doc_id]) + n_removed
        assert n_removed or text == texts[doc_id]


@pytest.mark.parametrize("window", [1, 7])
def test_finds_all_duplicate_windows_with_small_vocabulary(spark, window):
    texts = {
        n - 20: " ".join(generate_words(n, 3 * n, vocabulary=3)) for n in range(60)
    }
    assert_repeats_removed(spark, texts, window, shard_bytes=2000)


def test_handles_near_duplicates_repetitive_text_and_boilerplate(spark):
    original = generate_words(0, 300)
    boilerplate = " ".join(generate_words(1, 20))
    texts = {
        n: f"{apply_random_edits(original, n, n % 7)}\n{boilerplate}" for n in range(80)
    }
    texts |= {
        100: "la " * 21,
        101: "la di " * 200,
        102: " ".join(generate_words(1, 19)),
    }
    assert_repeats_removed(spark, texts, 20, shard_bytes=10_000)


def test_handles_edge_cases_and_duplicate_too_long_for_one_automaton(spark):
    assert_repeats_removed(
        spark, dict(enumerate([*ODD_TEXTS, f"new {LONG_TEXT} words"])), 20
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert_repeats_removed(spark, {1: "a b c d", 2: "a b", 3: "c d", 4: "a b c d"}, 4)


def test_preserves_whitespace_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        *[(2, "x\n\na  b\tc\ny z")] * 2,
    ]
    deduped_df = remove_duplicate_substrings(
        with_clashing_columns(create_documents_df(spark, rows)), window=3
    )
    passthrough_cols = [
        name for name in CLASHING_COLUMNS if name not in ("n_words", "removed")
    ]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *passthrough_cols,
        "n_words",
        "n_removed",
        "removed",
    ]
    expected = [(1, "a b c", 0), (2, "x\n\ny z", 3)] * 2 + [(None, "a b c", 0)]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed", "shard"),
        [(*row, "my shard") for row in expected],
    )


def test_duplicate_rows_with_null_ids_do_not_skew_partitions(spark):
    docs_df = spark.range(400, numPartitions=4).select(
        F.when(F.col("id") == 0, 1).alias("doc_id"), F.lit("a b c").alias("text")
    )
    deduped_df = remove_duplicate_substrings(docs_df, window=3).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = (
        deduped_df.filter("doc_id IS NULL").groupBy("task", "text", "n_removed").count()
    )
    assert_rows(
        partition_counts_df.drop("task"), [("a b c", 0, 99), *[("a b c", 0, 100)] * 3]
    )
