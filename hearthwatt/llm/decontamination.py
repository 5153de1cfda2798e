"""Remove benchmark passages from training text using a suffix automaton of the test items.

The benchmark is broadcast to avoid shuffling the documents. A benchmark too large for one automaton
is split into shards: each additional shard requires another scan of the documents, and its matches
are joined back to them.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthwatt.llm.suffix_automaton import SuffixAutomaton
from hearthwatt.llm.tasks import (
    Columns,
    PassthroughColumns,
    iter_chunks,
    map_partitions,
    checkpoint_to_scratch,
    compute_shard_count,
)
from hearthwatt.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from hearthwatt.operators.relations import null_safe_join, union_all
from hearthwatt.sources.scratch import Scratch

SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed {SPANS_TYPE}, item_ids array<string>"
)
ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class MatchThresholds:
    """Consecutive words from a benchmark item count as a match once they reach either threshold.

    Attributes:
        words: the match length in words.
        coverage: the fraction of the item matched, so items shorter than ``words`` can be found.
    """

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "need a length of a word or more, and a coverage in (0, 1]"
            )

    def needed(self, item_length: int) -> int:
        """Return the minimum match length for an item of ``item_length`` words."""
        return max(1, min(self.words, math.ceil(round(self.coverage * item_length, 9))))


DEFAULT_THRESHOLDS = MatchThresholds()


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = DEFAULT_THRESHOLDS,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove all passages matching a ``benchmark`` item (``item_id``, ``text``) from the documents.

    Both inputs are normalised the same way: A-Z is lowercased, and non-alphanumeric ASCII
    characters are treated as word separators.

    Returns every input row and column, with matches removed from ``text``. Adds ``n_words``,
    ``n_removed``, the ``removed`` word spans and the sorted matching ``item_ids``, replacing any
    input columns with those names. Uncontaminated text, including null and empty text, is preserved
    byte for byte. Matching uses only the text, so null and duplicate ids have no effect. Items with
    no words never match; matches of items with a null id are removed but not listed.

    Args:
        shard_bytes: bytes of benchmark text per broadcast and automaton. The automaton uses about
            30 times this much memory in each worker.
    """
    passthrough = PassthroughColumns(documents, RESULT_SCHEMA)
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    num_shards = compute_shard_count(
        items, F.octet_length("text") + ROW_OVERHEAD_BYTES, shard_bytes
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    first_shard, *other_shards = (
        items.filter(shard_id == index) for index in range(num_shards)
    )
    df = _add_benchmark_matches(passthrough.rows, other_shards, limits)
    return passthrough.restore(
        _scan_shard(df, first_shard, limits, _Scanner.cut, passthrough.schema)
    )


def _scan_shard(
    df: DataFrame,
    items: DataFrame,
    limits: MatchThresholds,
    process_chunk: Callable[["_Scanner", pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Broadcast a scanner for one benchmark shard and apply ``process_chunk`` across ``df``."""
    scanner = df.sparkSession.sparkContext.broadcast(_Scanner(items.toArrow(), limits))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            process_chunk(scanner.value, chunk)
            for chunk in iter_chunks(batches, "text")
        )

    return map_partitions(df, scan_partition, schema)


def _add_benchmark_matches(
    df: DataFrame, shards: Sequence[DataFrame], limits: MatchThresholds
) -> DataFrame:
    """Add the matched spans (``removed``) and ``item_ids`` from ``shards`` to each row."""
    if not shards:
        null_lit = F.lit(None)
        return df.withColumns(
            {
                "removed": null_lit.cast(SPANS_TYPE),
                "item_ids": null_lit.cast("array<string>"),
            }
        )
    scratch = Scratch(df.sparkSession, "quotations")
    df = df.withColumn("digest", F.sha2("text", 256))
    schema = f"digest string, removed {SPANS_TYPE}, item_ids array<string>"
    matches = union_all(
        checkpoint_to_scratch(
            scratch,
            _scan_shard(
                df.select("digest", "text"), items, limits, _Scanner.find, schema
            ),
        )
        for items in shards
    )
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("removed", "item_ids")
    )
    return null_safe_join(
        df, matches.groupBy("digest").agg(*agg_exprs), ["digest"], "left"
    )


class _Scanner:
    """Scanner for one shard. Each worker builds the matcher lazily and reuses it across tasks."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        self._items, self._limits = items, limits

    @cached_property
    def _matcher(self) -> "_Matcher":
        return _Matcher(self._items, self._limits)

    def find(self, chunk: pa.RecordBatch) -> Columns:
        """Return the digest, matched spans and item ids of each text with at least one match."""
        words = _split_normalised_words(chunk["text"])
        match_mask, item_ids = self._matcher.quoted(words)
        matched_rows = np.flatnonzero(words.totals(match_mask))
        return {
            "digest": chunk["digest"].take(matched_rows),
            "removed": words.spans(match_mask).take(matched_rows),
            "item_ids": [sorted(item_ids[row]) for row in matched_rows.tolist()],
        }

    def cut(self, chunk: pa.RecordBatch) -> Columns:
        """Remove this shard's matches, and those already found by other shards, from each text."""
        words = _split_normalised_words(chunk["text"])
        match_mask, item_ids = self._matcher.quoted(words)
        for row in np.flatnonzero(chunk["removed"].is_valid()).tolist():
            item_ids[row].update(chunk["item_ids"][row].as_py())
            for span in chunk["removed"][row].as_py():
                match_mask[
                    words.firsts[row] + span["start"] : words.firsts[row] + span["end"]
                ] = True
        return {
            "doc_id": chunk["doc_id"],
            "text": words.without(match_mask),
            "others": chunk["others"],
            "n_words": words.counts,
            "n_removed": words.totals(match_mask),
            "removed": words.spans(match_mask),
            "item_ids": [
                sorted(item_ids.get(row, ())) for row in range(chunk.num_rows)
            ],
        }


class _Matcher:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to ids."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        self._vocabulary, encoded_items = _dictionary_encode(items["text"])
        non_empty_indices = [index for index, item in enumerate(encoded_items) if item]
        sequences = [encoded_items[index] for index in non_empty_indices]
        min_lengths = [limits.needed(len(sequence)) for sequence in sequences]
        self._ids = (
            items["item_id"].take(pa.array(non_empty_indices, pa.int64())).to_pylist()
        )
        self._automaton = SuffixAutomaton(sequences, min_lengths)
        # Minimum length of a match containing each word. The last entry is for unknown words.
        self._shortest = np.full(
            len(self._vocabulary) + 1, max(min_lengths, default=1), np.int32
        )
        for sequence, length in zip(sequences, min_lengths, strict=True):
            np.minimum.at(self._shortest, sequence, length)

    def quoted(self, words: TokenizedTexts) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a boolean mask of matched words and the matching item ids for each text.

        An out-of-vocabulary word resets the automaton, so the runs between such words are scanned
        independently. Runs too short to contain a match are skipped.
        """
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        run_starts, run_ends = words.runs(word_ids >= 0)
        is_candidate = run_ends - run_starts >= np.minimum.reduceat(
            self._shortest[word_ids], run_starts
        )
        match_mask = np.zeros(len(words), bool)
        item_ids = defaultdict(set)
        for run_start, run_end in zip(
            run_starts[is_candidate].tolist(),
            run_ends[is_candidate].tolist(),
            strict=True,
        ):
            for start, end, item_indices in self._automaton.quotations(
                word_ids[run_start:run_end].tolist()
            ):
                match_mask[run_start + start : run_start + end] = True
                item_ids[int(words.owners[run_start])] |= {
                    self._ids[index] for index in item_indices
                } - {None}
        return match_mask, item_ids


def _dictionary_encode(texts: pa.ChunkedArray) -> tuple[pa.Array, list[memoryview]]:
    """Return the vocabulary and each text encoded as a sequence of vocabulary indices."""
    words = _split_normalised_words(texts)
    encoded = words.to_arrow().dictionary_encode()
    word_ids = memoryview(encoded.indices.to_numpy())
    return encoded.dictionary, [
        word_ids[start:end] for start, end in pairwise(words.firsts.tolist())
    ]


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
