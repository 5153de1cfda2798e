"""Document quality filtering with a Bradley-Terry model trained on preference pairs.

A document's *strength* is a linear function of its text features. The probability that one document
is preferred to another is the logistic function of their difference in strength. The weights
minimise the logistic loss over a bounded sample of pairs. The whole corpus is then scored and
filtered at a quantile threshold.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.tasks import (
    Columns,
    PassthroughColumns,
    select_id_and_text,
    map_chunks,
    checkpoint_to_scratch,
)
from hearthwatt.llm.words import TokenizedTexts, flag_changes
from hearthwatt.operators.quantiles import describe
from hearthwatt.operators.relations import all_not_null
from hearthwatt.sources.scratch import Scratch

PASS_SCORE = 0.7
MAX_PAIRS = 40_000
L2_PENALTY = 1e-4
# Byte classes whose relative frequencies are used as features. All other bytes form an extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"|<>[]{}=_/\\",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_FEATURES = len(BYTE_CLASSES) + 8
# Smooth ratios with pseudocounts of plain prose, so very short texts don't get extreme values.
_PRIOR_BYTES, _PRIOR_WORDS = 20, 4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of byte-class, word-shape and repetition features for each full text."""
    words = TokenizedTexts(texts)
    num_texts = len(texts)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    ranges = zip(
        words.text_starts[:-1].tolist(), words.text_starts[1:].tolist(), strict=True
    )
    class_counts = np.array(
        [
            np.bincount(byte_classes[low : high - 1], minlength=len(BYTE_CLASSES) + 1)
            for low, high in ranges
        ]
    )

    def word_ratio(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=num_texts) / (
            words.counts + _PRIOR_WORDS
        )

    def duplicate_ngram_ratio(size: int) -> np.ndarray:
        starts = words.window_starts(size)
        truncated_hashes = (words.window_hashes(size)[starts] >> 24).view(np.int64)
        sorted_keys = np.sort(
            words.owners[starts].astype(np.int64) << 40 | truncated_hashes
        )
        return word_ratio(sorted_keys[~flag_changes(sorted_keys)] >> 40)

    word_lengths = words.ends - words.starts
    return np.column_stack(
        [
            class_counts[:, 1:]
            / (class_counts.sum(axis=1, keepdims=True) + _PRIOR_BYTES),
            np.log1p(words.counts),
            word_ratio(words.owners[word_lengths == 1]),
            word_ratio(words.owners[word_lengths <= 3]),
            word_ratio(words.owners[word_lengths > 20]),
            word_ratio(words.owners[byte_classes[words.starts] > 1]),
            word_ratio(words.owners[~flag_changes(words.hashes, words.owners)]),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
        ]
    )


@dataclass(frozen=True)
class Ranker:
    """A fitted linear ranker. A text with strength 0 is equally likely to win or lose a pair."""

    weights: np.ndarray
    offset: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's strength, independently of the other texts in the batch."""
        return (extract_text_features(texts) * self.weights).sum(axis=1) + self.offset


def pairs_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    max_per_label: int = 10_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Build (``better``, ``worse``) preference pairs from documents labelled 1 and 0.

    Up to ``max_per_label`` documents per label are sampled by id hash, and each appears in at least
    ``pairs_per_doc`` pairs. Null ids, other labels and duplicate rows are ignored.
    """

    def sample_ids(label: int) -> np.ndarray:
        rows = labels.filter(all_not_null("doc_id") & (F.col(label_col) == label))
        ids = rows.select(F.col("doc_id").cast("long")).distinct()
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    pairs_per_shift = (
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    shift, idx = np.divmod(
        np.arange(pairs_per_shift * pairs_per_doc), max(pairs_per_shift, 1)
    )
    pairs = {
        "better": positives.take(idx, mode="wrap"),
        "worse": negatives.take(idx + shift, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on ``pairs`` of document ids (``better``, ``worse``).

    Pairs with a null or unknown id are ignored, and duplicate pairs count once. If no valid pairs
    remain, the ranker gives every text the same strength.

    Args:
        max_pairs: maximum number of pairs, sampled by hash, whose features are collected to the
            driver for fitting.
    """
    pairs = pairs.select(*(F.col(name).cast("long") for name in ("better", "worse")))
    sort_keys = F.xxhash64("better", "worse"), "better", "worse"
    sample = (
        pairs.filter(all_not_null("better", "worse"))
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_pairs)
    )
    pair_ids = np.stack([column.to_numpy() for column in sample.toArrow().columns])
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )

    def extract_chunk_features(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "features": list(extract_text_features(chunk["text"])),
        }

    texts = select_id_and_text(documents).join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    features_df = map_chunks(
        texts, extract_chunk_features, "doc_id long, features array<double>"
    )
    feature_table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    features = (
        feature_table.column(1)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    better, worse = features[
        np.searchsorted(ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    ]
    if not len(better):
        return Ranker(np.zeros(_NUM_FEATURES), 0.0)

    scale = features.std(axis=0) + 0.01
    weights = _minimise_logistic_loss((better - worse) / scale) / scale
    # Pairs only determine differences, so fit a slope and intercept to separate winners and losers.
    winners, losers = (
        np.column_stack([x @ weights, np.ones(len(x))]) for x in (better, worse)
    )
    slope, intercept = _minimise_logistic_loss(
        np.vstack([winners, -losers]), L2_PENALTY / 100
    )
    return Ranker(weights * slope, float(intercept))


def _minimise_logistic_loss(
    features: np.ndarray, penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).mean()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        residuals = np.exp(-np.logaddexp(0, features @ weights))
        gradient = penalty * weights - residuals @ features / len(features)
        hessian = (features.T * (residuals * (1 - residuals))) @ features / len(
            features
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def rank_documents(
    documents: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Score each row, returning its ``doc_id``, ``strength``, ``score`` and ``kept`` flag.

    The threshold is the exact ``drop_fraction`` quantile of all strengths. Rows at the threshold
    are kept, so tied rows always get the same result. The score ranges from 0 to 1 and equals
    ``PASS_SCORE`` at the threshold. A null text is treated as empty. Rows with a null or duplicate
    id are processed normally. Only ``doc_id`` and ``text`` are read.

    Args:
        drop_fraction: defaults to the ranker's estimate of the low-quality fraction of this corpus.
    """
    strengths = _materialise_strengths(
        Scratch(documents.sparkSession, "strengths"), documents, ranker
    )
    margin = F.col("strength") - _compute_threshold(strengths, drop_fraction)
    score = _logistic(margin + math.log(PASS_SCORE / (1 - PASS_SCORE)))
    # Clamp the score so that rounding errors cannot push it across the threshold.
    score = F.when(margin >= 0, F.greatest(score, F.lit(PASS_SCORE))).otherwise(
        F.least(score, F.lit(math.nextafter(PASS_SCORE, 0)))
    )
    return strengths.withColumns({"score": score, "kept": margin >= 0})


def drop_low_quality_documents(
    documents: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows that :func:`rank_documents` flags as ``kept``, with all input columns.

    Texts are scored again during filtering to avoid shuffling them for a join.
    """
    passthrough = PassthroughColumns(documents)
    with Scratch(documents.sparkSession, "strengths") as scratch:
        threshold = _compute_threshold(
            _materialise_strengths(scratch, documents, ranker), drop_fraction
        )

    def filter_chunk(chunk: pa.RecordBatch) -> Columns:
        filtered = chunk.filter(ranker.strengths(chunk["text"]) >= threshold)
        return dict(zip(filtered.column_names, filtered.columns, strict=True))

    return passthrough.restore(
        map_chunks(passthrough.rows, filter_chunk, passthrough.schema)
    )


def _materialise_strengths(
    scratch: Scratch, documents: DataFrame, ranker: Ranker
) -> DataFrame:
    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], "strength": ranker.strengths(chunk["text"])}

    return checkpoint_to_scratch(
        scratch,
        map_chunks(
            select_id_and_text(documents), score_chunk, "doc_id long, strength double"
        ),
    )


def _compute_threshold(strengths: DataFrame, drop_fraction: float | None) -> float:
    if drop_fraction is None:
        drop_fraction = (
            strengths.agg(F.avg(_logistic(-F.col("strength")))).first()[0] or 0.0
        )
    corpus = strengths.withColumn("rated", all_not_null("strength"))
    stats = describe(
        corpus, ["rated"], "strength", {"threshold": drop_fraction}
    ).collect()
    return stats[0]["threshold"] if stats else 0.0


def _logistic(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
