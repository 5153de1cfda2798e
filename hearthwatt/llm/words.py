"""Vectorized word tokenization and n-gram hashing, using numpy arrays over UTF-8 bytes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flag_changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    A word is a maximal run of bytes not in ``separators``. Null texts contain no words.

    Attributes:
        data: the concatenated texts, delimited and padded with spaces.
        starts, ends: the byte offsets of each word in ``data``.
        text_starts: the byte offset of each text in ``data``, followed by a final end offset.
        firsts: the index of each text's first word, followed by the total word count.
        counts: the word count of each text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        self._texts = texts.cast(pa.large_binary()).to_pylist()
        filled_texts = [text or b"" for text in self._texts]
        data = b" ".join([b"", *filled_texts, b" " * 8])
        self.data = data.lower() if lower else data
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = (
            sizes_to_offsets([len(text) + 1 for text in filled_texts]) + 1
        )
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_blocks + sizes.view(np.uint64) * _MIX_1)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` words; see :meth:`window_starts` for valid ones."""
        num_windows = max(0, len(self) - size + 1)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(size):
            hashes *= _GOLDEN
            hashes += self.hashes[offset : offset + num_windows]
        return mix64(hashes)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the windows of ``size`` words that fit within one text."""
        return expand_ranges(self.firsts[:-1], np.maximum(self.counts - size + 1, 0))

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        content = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(word_values)[self.firsts])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any [start, end) range of word indices."""
        opened, closed = (
            np.bincount(bounds, minlength=len(self) + 1) for bounds in (starts, ends)
        )
        return np.cumsum(opened - closed)[:-1] > 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, end) ranges of consecutive masked words, split at text boundaries."""
        indices = np.flatnonzero(mask)
        is_run_start = flag_changes(
            indices - np.arange(len(indices)), self.owners[indices]
        )
        return indices[is_run_start], indices[np.roll(is_run_start, -1)] + 1

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of masked words as (start, end) word indices within that text."""
        starts, ends = self.runs(mask)
        base = self.firsts[self.owners[starts]]
        ranges = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.firsts), ranges)

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with only the masked words and their trailing separators removed."""
        starts, ends = self.runs(mask)
        text_indices = self.owners[starts]
        base = self.text_starts[text_indices]
        limit = self.text_starts[text_indices + 1] - 1
        byte_starts = self.starts[starts] - base
        byte_ends = (
            np.minimum(np.append(self.starts, len(self.data))[ends], limit) - base
        )
        run_offsets = np.searchsorted(starts, self.firsts)
        texts = list(self._texts)
        for i in np.flatnonzero(np.diff(run_offsets)).tolist():
            runs, text = slice(run_offsets[i], run_offsets[i + 1]), texts[i]
            keep_ranges = zip(
                [0, *byte_ends[runs].tolist()],
                [*byte_starts[runs].tolist(), len(text)],
                strict=True,
            )
            texts[i] = b"".join(text[start:end] for start, end in keep_ranges)
        return pa.array(texts, pa.binary()).view(pa.string())
