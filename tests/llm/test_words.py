"""Test word tokenization, hashing and removal against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm.tasks import split_by_size
from hearthwatt.llm.words import TokenizedTexts
from tests.llm.texts import split

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\0", "é", "x" * 8, "y" * 31, " ", "\n", " "]
)
TEXT_LISTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split(text)]
    assert tokenized.to_arrow().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    pairs = set(zip(expected, tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokenized.hashes.tolist()))


@settings(deadline=None)
@given(TEXT_LISTS, st.randoms())
def test_removes_only_masked_words(texts, rng):
    masks = [[rng.random() < 0.4 for _ in split(text)] for text in texts]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    flat_mask = np.array([is_masked for mask in masks for is_masked in mask], bool)
    results = tokenized.without(flat_mask).to_pylist()
    spans_per_text = tokenized.spans(flat_mask).to_pylist()
    for text, mask, result, spans in zip(
        texts, masks, results, spans_per_text, strict=True
    ):
        assert split(result) == [
            w for w, is_masked in zip(split(text), mask, strict=True) if not is_masked
        ]
        assert any(mask) or result == text
        removed_indices = [
            i for span in spans for i in range(span["start"], span["end"])
        ]
        assert removed_indices == np.flatnonzero(mask).tolist()


@given(st.lists(st.integers(0, 30)))
def test_split_by_size_covers_input_and_exceeds_limit_by_at_most_one_entry(sizes):
    ranges = list(split_by_size(np.array(sizes, int), 20))
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : end - 1]) < 20 for start, end in ranges)
