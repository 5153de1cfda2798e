"""Pack documents into training sequences with balanced compute cost.

With attention masked per document, a sequence holding one long document costs more than one holding
many short ones, and a training step waits for its slowest sequence. Documents are therefore
assigned longest first, each to the lowest-cost sequence with enough free capacity.

Each task packs its input as it streams in, in pools of bounded token count. No shuffle is needed.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.tasks import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_partitions,
)
from hearthwatt.llm.tokenizing import shared_encoder
from hearthwatt.llm.words import sizes_to_offsets

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: maximum number of tokens per sequence.
        end_id: end-of-document token id, appended to every document.
        model_width: hidden size of the model, which sets the relative cost of attention.
        pool: approximate number of sequences packed together. The total padding in a pool is less
            than one sequence.
    """

    capacity: int = 4096
    end_id: int = 2
    model_width: int = 1024
    pool: int = 1024

    def __post_init__(self) -> None:
        if min(self.capacity, self.model_width, self.pool) < 1:
            raise ValueError("capacity, model_width and pool must be at least 1")

    def cost(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        """Estimate a piece's compute cost in token equivalents.

        For width w and n tokens, a layer takes 24 w^2 n operations, plus 2 w n^2 for attention.
        """
        return num_tokens + num_tokens * num_tokens / (12 * self.model_width)


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian uint32 values.
    A document is split only if it does not fit in the free capacity of any sequence.

    A null or empty text yields only the end-of-document token. Rows with a null or duplicate
    ``doc_id`` are processed normally. Only ``doc_id`` and ``text`` are read. A retried task
    produces the same pieces regardless of input row order.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        num_sequences = 0
        for pool in _tokenize_into_pools(batches, tokenizer_file, config):
            ids = pool["ids"].combine_chunks()
            lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            doc_idx, starts, sizes, seq_idx, offsets = np.array(
                assign_to_sequences(lengths.tolist(), config)
            ).T
            byte_offsets = (sizes_to_offsets(sizes) * ID_TYPE.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(ids.flatten().to_numpy()),
            ]
            yield {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": starts,
                "length": sizes,
                "doc_tokens": lengths[doc_idx],
                "sequence_id": (pool["partition"][0].as_py() << 32)
                + num_sequences
                + seq_idx,
                "offset": offsets,
                "cost": config.cost(sizes),
                "ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
            }
            num_sequences += int(seq_idx.max()) + 1

    sorted_df = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    return map_partitions(
        sorted_df.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Return one row per sequence with its token ``ids``, piece ``lengths`` and total ``cost``.

    The ids are zero-padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.call_function(
        "rpad", concatenated, F.lit(capacity * ID_TYPE.itemsize), F.lit(b"\0")
    )
    num_tokens = F.aggregate(
        "pieces.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    ids = (
        F.when(F.bit_count(num_tokens) == 1, concatenated)
        .otherwise(padded)
        .alias("ids")
    )
    return sequences.select(
        "sequence_id", ids, F.col("pieces.length").alias("lengths"), "cost"
    )


def assign_to_sequences(
    lengths: Sequence[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the minimum number of sequences.

    The longest pending document goes to the lowest-cost sequence it fits in. If it fits in none, it
    fills the sequence with the most free capacity and the remainder is requeued. Lengths never
    increase, so a sequence moves from the capacity heap to the cost heap as soon as the next
    document fits.

    Returns:
        Sorted (document index, start, length, sequence index, offset) tuples, one per piece.
    """
    capacity, pieces = config.capacity, []
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    capacity_heap = [
        (0, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    cost_heap = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while capacity_heap and capacity_heap[0][0] + length <= capacity:
            used, cost, seq_idx = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (cost, used, seq_idx))
        if cost_heap:
            cost, used, seq_idx = heapq.heappop(cost_heap)
        else:
            used, cost, seq_idx = heapq.heappop(capacity_heap)
        piece_length = min(length, capacity - used)
        pieces.append((doc_idx, start, piece_length, seq_idx, used))
        heapq.heappush(
            capacity_heap,
            (used + piece_length, cost + config.cost(piece_length), seq_idx),
        )
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, doc_idx, start + piece_length)
            )
    return sorted(pieces)


def _tokenize_into_pools(
    batches: Iterable[pa.RecordBatch], tokenizer_file: str, config: PackingConfig
) -> Iterator[pa.Table]:
    """Yield tables of documents and their token ``ids``, each with about one pool of tokens."""
    buffered, num_tokens = [], 0
    for chunk in iter_chunks(batches, "text"):
        if num_tokens >= config.pool * config.capacity:
            yield pa.Table.from_batches(buffered)
            buffered, num_tokens = [], 0
        encoded = shared_encoder(tokenizer_file).encode(chunk["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], config.end_id
        )
        ids_per_doc = pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)
        # take() copies the rows, so the buffer they share with the texts can be freed.
        metadata = chunk.select(["doc_id", "partition"]).take(np.arange(chunk.num_rows))
        buffered.append(metadata.append_column("ids", ids_per_doc))
        num_tokens += len(ids)
    if buffered:
        yield pa.Table.from_batches(buffered)
