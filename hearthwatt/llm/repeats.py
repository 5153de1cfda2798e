"""Substring deduplication using sharded Aho-Corasick automata.

1. *Generate candidates.* A window's anchor is the minimum fingerprint of its half-length n-grams.
   Identical windows have the same anchor and adjacent windows usually share one, so one row every
   few words is enough to find every span that may be duplicated.
2. *Verify.* The windows in the candidate spans are compared by their full fingerprints. This yields
   the duplicate passages, their earlier occurrences, and the document shards that need them.
3. *Match.* Each shard compiles its passages into Aho-Corasick automata and streams all its
   documents through them. A word is removed only if it is part of an exact match with an earlier
   passage, so a fingerprint collision alone never removes anything.

A document is matched only against its own shard's automata, so the cost is linear in corpus size.
Before each shuffle by fingerprint, every few megabytes of text keep one row per key and salt the
rest, so even a passage that appears in every document causes no skew.
"""

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.llm.tasks import (
    Columns,
    PassthroughColumns,
    split_by_size,
    map_chunks,
    map_groups,
    checkpoint_to_scratch,
    compute_shard_count,
)
from hearthwatt.llm.words import TokenizedTexts, flag_changes, mix64, expand_ranges
from hearthwatt.operators.relations import null_safe_join, all_not_null
from hearthwatt.sources.scratch import Scratch

RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)
# A passage is identified by a block of this many source windows, and a bitmask of those windows.
BLOCK_SIZE = 64
SALT_GROUP_SIZE = 64
ROW_OVERHEAD_BYTES = 64
# An automaton encodes each word as three base-64 digits and uses about 200 bytes per word.
WORDS_PER_AUTOMATON = 200_000
MAX_WINDOW_WORDS = 10_000


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 20, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Remove from each text all words covered by a window that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it is in a
    document with a smaller ``doc_id``, or starts at a lower position in the same document. Windows
    are matched against the original input.

    Every row is returned with its input columns, the deduplicated ``text``, ``n_words``,
    ``n_removed`` and the ``removed`` word ranges; these replace input columns of the same names.
    Texts with nothing to remove, including null and empty ones, are preserved byte for byte. Rows
    with a null ``doc_id`` cannot be ordered, so they are neither modified nor matched against.
    Duplicate rows each get the same result.

    Args:
        window: minimum number of consecutive words that counts as a duplicate.
        shard_bytes: target bytes of text per shard. Affects performance only.
    """
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(
            f"window must be from 1 to {MAX_WINDOW_WORDS} words, not {window}"
        )
    spark = documents.sparkSession
    passthrough = PassthroughColumns(documents, RESULT_SCHEMA)
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES
    has_id = all_not_null("doc_id")
    num_shards = compute_shard_count(
        passthrough.rows.filter(has_id), row_bytes, shard_bytes
    )

    def assign_shard(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_shards)).alias("shard")

    rows = passthrough.rows.filter(has_id).select("*", assign_shard("doc_id"))
    texts = rows.drop("others")
    with Scratch(spark, "repeats") as scratch:
        candidates = checkpoint_to_scratch(
            scratch, _find_candidate_spans(texts, window)
        )
        passages = _find_duplicate_passages(
            texts, candidates.select("*", assign_shard("doc_id")), window
        )
        passage_refs = passages.select(
            assign_shard("doc_id"), "source", "block", "bits"
        ).distinct()
        passage_refs = checkpoint_to_scratch(Scratch(spark, "passages"), passage_refs)

    # Block extraction and deduplication reuse the same shuffle of the documents.
    blocks = map_groups(
        "shard",
        [
            rows,
            passage_refs.select(assign_shard("source"), "source", "block").distinct(),
        ],
        partial(_extract_block_texts, window=window),
        "source long, block long, words string",
    )
    phrases = null_safe_join(passage_refs, blocks, ["source", "block"])
    deduplicated = map_groups(
        "shard",
        [rows, phrases],
        partial(_deduplicate_shard, window),
        passthrough.schema,
    )
    # Rows with a null id bypass sharding, since they would all hash to one shard and cause skew.
    null_id_rows = map_chunks(
        passthrough.rows.filter(~has_id), _pass_through_texts, passthrough.schema
    )
    return passthrough.restore(deduplicated.unionByName(null_id_rows))


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find spans with a non-unique anchor. Each covers ``windows`` windows from ``start``."""
    spans = map_chunks(
        texts.select("doc_id", "text"),
        partial(_compute_anchored_spans, window=window),
        "key long, doc_id long, start long, windows long, recurs boolean",
    )
    has_duplicate_key = F.count("*").over(Window.partitionBy("key")) > 1
    return (
        spans.withColumn("recurs", F.col("recurs") | has_duplicate_key)
        .filter("recurs")
        .select("doc_id", "start", "windows")
    )


def _compute_anchored_spans(chunk: pa.RecordBatch, window: int) -> Columns:
    words = TokenizedTexts(chunk["text"])
    ngram_size = (window + 1) // 2
    hashes = words.window_hashes(ngram_size)
    num_windows = max(0, len(words) - window + 1)
    anchors = hashes[:num_windows].copy()
    anchor_offsets = np.zeros(num_windows, np.int16)
    for shift in range(1, window - ngram_size + 1):
        shifted = hashes[shift : shift + num_windows]
        np.maximum(
            anchor_offsets, (shifted < anchors) * np.int16(shift), out=anchor_offsets
        )
        np.minimum(anchors, shifted, out=anchors)

    # Identical windows have their anchor at the same offset, so they never share a span.
    window_starts = words.window_starts(window)
    span_offsets = np.flatnonzero(
        flag_changes(window_starts + anchor_offsets[window_starts])
    )
    order = np.argsort(anchors[window_starts[span_offsets]])
    starts = window_starts[span_offsets][order]
    doc_ids, positions = _locate_words(chunk, words, starts)
    is_first = flag_changes(anchors[starts])
    # An anchor's other rows in this chunk are known duplicates, so their keys can safely be salted.
    salt = _salt(doc_ids, positions)
    return {
        "key": np.where(is_first, anchors[starts], salt).view(np.int64),
        "doc_id": doc_ids,
        "start": positions,
        "windows": np.diff(span_offsets, append=len(window_starts))[order],
        "recurs": ~(is_first & np.roll(is_first, -1)),
    }


def _locate_words(
    rows: pa.Table, words: TokenizedTexts, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map word indices to their document ids and zero-based positions within those documents."""
    row_idx = words.owners[word_idx]
    return rows["doc_id"].to_numpy()[row_idx], word_idx - words.firsts[row_idx]


def _salt(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each document id and word position into a salted key."""
    return mix64(mix64(doc_ids) + positions.view(np.uint64))


def _find_duplicate_passages(
    texts: DataFrame, suspects: DataFrame, window: int
) -> DataFrame:
    """Find the windows each ``doc_id`` duplicates, as a ``bits`` mask over a source ``block``."""
    fingerprints = map_groups(
        "shard",
        [texts, suspects],
        partial(_fingerprint_windows, window=window),
        "key long, doc_id long, start long",
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("origin") % BLOCK_SIZE).cast("int")
    )
    return (
        fingerprints.withColumns(
            {
                "source": F.first("doc_id").over(window_spec),
                "origin": F.first("start").over(window_spec),
            }
        )
        .filter(
            (F.col("source") != F.col("doc_id")) | (F.col("origin") != F.col("start"))
        )
        # Each task has few windows per block, so partial aggregation would only add shuffle bytes.
        .repartition("doc_id")
        .groupBy(
            "doc_id",
            "source",
            (F.col("start") - F.col("origin")).alias("shift"),
            F.floor(F.col("origin") / BLOCK_SIZE).alias("block"),
        )
        .agg(F.bit_or(bit).alias("bits"))
    )


def _fingerprint_windows(texts: pa.Table, suspects: pa.Table, window: int) -> Columns:
    """Compute a shuffle ``key`` for each window in the candidate spans.

    Only a window's first occurrence in a shard is compared across shards. Later occurrences are
    split into small groups under salted keys, each with a copy of the first occurrence.
    """
    texts, row_idx = _lookup_texts(texts, suspects["doc_id"])
    words = TokenizedTexts(texts["text"])
    lows = words.firsts[row_idx] + suspects["start"].to_numpy()
    highs = np.minimum(
        lows + suspects["windows"].to_numpy(), words.firsts[row_idx + 1] - window + 1
    )
    starts = np.flatnonzero(words.covered(lows[lows < highs], highs[lows < highs]))

    keys = words.window_hashes(window)[starts]
    order = np.argsort(keys, kind="stable")
    doc_ids, positions = _locate_words(texts, words, starts[order])
    is_first = flag_changes(keys[order])
    first_idx = np.flatnonzero(is_first)
    dup_idx = np.flatnonzero(~is_first)
    source_idx = first_idx[np.cumsum(is_first)[dup_idx] - 1]
    group_offsets = (dup_idx - source_idx - 1) % SALT_GROUP_SIZE
    salt = _salt(doc_ids[dup_idx - group_offsets], positions[dup_idx - group_offsets])
    output_idx = np.concatenate([first_idx, dup_idx, source_idx[group_offsets == 0]])
    return {
        "key": np.concatenate(
            [keys[order][first_idx], salt, salt[group_offsets == 0]]
        ).view(np.int64),
        "doc_id": doc_ids[output_idx],
        "start": positions[output_idx],
    }


def _lookup_texts(
    texts: pa.Table, doc_ids: pa.ChunkedArray
) -> tuple[pa.Table, np.ndarray]:
    """Return the texts matching ``doc_ids``, sorted by id, and each id's row index among them."""
    texts = texts.filter(pc.is_in(texts["doc_id"], doc_ids))
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return texts, np.searchsorted(texts["doc_id"].to_numpy(), doc_ids.to_numpy())


def _extract_block_texts(texts: pa.Table, blocks: pa.Table, window: int) -> Columns:
    texts, row_idx = _lookup_texts(texts, blocks["source"])
    words = TokenizedTexts(texts["text"])
    first_idx = words.firsts[row_idx] + blocks["block"].to_numpy() * BLOCK_SIZE
    last_idx = (
        np.minimum(first_idx + BLOCK_SIZE + window - 1, words.firsts[row_idx + 1]) - 1
    )
    ranges = zip(
        words.starts[first_idx].tolist(), words.ends[last_idx].tolist(), strict=True
    )
    block_texts = pa.array([words.data[low:high] for low, high in ranges], pa.binary())
    return {
        "source": blocks["source"],
        "block": blocks["block"],
        "words": block_texts.view(pa.string()),
    }


def _deduplicate_shard(window: int, rows: pa.Table, phrases: pa.Table) -> Columns:
    words = TokenizedTexts(rows["text"])
    is_duplicate = np.zeros(len(words), bool)
    for starts, ends, source_ids, source_positions in _find_occurrences(
        words, phrases, window
    ):
        doc_ids, positions = _locate_words(rows, words, starts)
        should_remove = (doc_ids > source_ids) | (
            (doc_ids == source_ids) & (positions > source_positions)
        )
        should_remove &= words.owners[starts] == words.owners[ends - 1]
        is_duplicate |= words.covered(starts[should_remove], ends[should_remove])
    return _remove_repeated_words(rows, words, is_duplicate)


def _pass_through_texts(rows: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(rows["text"])
    return _remove_repeated_words(rows, words, np.zeros(len(words), bool))


def _remove_repeated_words(
    rows: pa.Table | pa.RecordBatch, words: TokenizedTexts, is_duplicate: np.ndarray
) -> Columns:
    return {
        "doc_id": rows["doc_id"],
        "text": words.without(is_duplicate),
        "others": rows["others"],
        "n_words": words.counts,
        "n_removed": words.totals(is_duplicate),
        "removed": words.spans(is_duplicate),
    }


def _find_occurrences(
    words: TokenizedTexts, phrases: pa.Table, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each automaton's matched word ranges, with their source document ids and positions."""
    if not phrases.num_rows:
        return
    runs = [
        (row, run.start(), len(run[0]) + window - 1)
        for row, bits in enumerate(phrases["bits"].to_numpy().view(np.uint64).tolist())
        for run in re.finditer("1+", f"{bits:b}"[::-1])
    ]
    row_idx, offsets, lengths = np.array(runs).T
    source_ids = phrases["source"].to_numpy()[row_idx]
    source_positions = phrases["block"].to_numpy()[row_idx] * BLOCK_SIZE + offsets
    tokenized_blocks = TokenizedTexts(phrases["words"])
    phrase_starts = tokenized_blocks.firsts[row_idx] + offsets
    block_words = tokenized_blocks.to_arrow()
    shard_words = words.to_arrow()

    # For duplicate phrases an automaton keeps the last one added, so add the earliest one last.
    latest_first = np.lexsort((source_positions, source_ids))[::-1]
    for low, high in split_by_size(lengths[latest_first], WORDS_PER_AUTOMATON):
        phrase_ids = latest_first[low:high]
        encoded = block_words.take(
            expand_ranges(phrase_starts[phrase_ids], lengths[phrase_ids])
        ).dictionary_encode()
        patterns = _encode_word_ids(encoded.indices)
        offset = 0
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, num_chars in zip(
            phrase_ids.tolist(), (3 * lengths[phrase_ids]).tolist(), strict=True
        ):
            automaton.add_word(patterns[offset : offset + num_chars], phrase_id)
            offset += num_chars
        automaton.make_automaton()

        stream = _encode_word_ids(pc.index_in(shard_words, encoded.dictionary))
        last_char_idx, matched_ids = np.fromiter(
            automaton.iter(stream), np.dtype((np.int64, 2))
        ).T
        ends = (last_char_idx + 1) // 3
        yield ends - lengths[matched_ids], ends, source_ids[
            matched_ids
        ], source_positions[matched_ids]


def _encode_word_ids(word_ids: pa.Array) -> str:
    """Encode each word id as three characters.

    Each of the three positions uses its own alphabet, so matches always align with word boundaries.
    """
    digits = (word_ids.fill_null(-1).to_numpy()[:, None] + 1) >> np.array(
        [0, 6, 12], np.int32
    )
    chars = (digits.astype(np.uint8) & 63) + np.array([1, 65, 129], np.uint8)
    return chars.tobytes().decode("latin-1")
