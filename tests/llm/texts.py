"""Small synthetic corpora and pure Python reference implementations of the text operators."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.small_tables import create_df

LONG_TEXT = " ".join(f"w{n}" for n in range(400_000))
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "x" * 100_000,
    "nul\0byte a b",
    "Ünï 東京 🙂",
    LONG_TEXT,
]
# Names that collide with the operators' internal columns, plus some that are hard to quote.
CLASHING_COLUMNS = [
    *(
        "others",
        "shard",
        "digest",
        "label",
        "weight",
        "copy",
        "partition",
        "score",
        "kept",
        "c0",
    ),
    *("part", "start", "size", "n_words", "removed", "a.b", "tick`s", "twice", "twice"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def generate_words(seed: int, length: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word replacements or deletions and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"e{seed}x{i}"])
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def remove_repeated_spans(
    texts: Mapping[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_indices = split(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return deduped


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split(lowercase_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def cluster_by_brute_force(
    texts: Mapping[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if cluster_ids[a] != cluster_ids[b] and 0 < 3 * len(
            shingles[a] | shingles[b]
        ) <= 4 * len(shingles[a] & shingles[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]
