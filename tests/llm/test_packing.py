"""Test that packing preserves all tokens, limits padding, and balances cost across sequences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthwatt.llm import tokenizing
from hearthwatt.llm.corpus import PACKING_TOKENIZER
from hearthwatt.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from hearthwatt.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import ODD_TEXTS, create_documents_df, with_clashing_columns

EDGE_CASE_TEXTS = [
    "It's  é ́x",
    "ΟΔΟΣ ΟΔΟΣ.",
    "a<|endoftext|>b",
    "a b\x1cc\x85d",
    "",
    None,
]


def test_chunks_reconstruct_documents_and_fill_sequences(spark, sample):
    texts = pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()[:200]
    texts += [*EDGE_CASE_TEXTS, *(text and text[:200_000] for text in ODD_TEXTS)]
    vocab_path = resolve_vocabulary_path(PACKING_TOKENIZER)
    docs_df = with_clashing_columns(
        create_documents_df(spark, enumerate(texts)).repartition(3)
    )
    chunks_df = pack_documents(docs_df, vocab_path, PackingConfig(capacity=512))
    sequence_rows = collect_rows(assemble_sequences(chunks_df, 512))
    sequences = {seq_id: np.frombuffer(ids, "<u4") for seq_id, ids, *_ in sequence_rows}

    doc_tokens = defaultdict(list)
    used_positions = defaultdict(list)
    for doc_id, start, length, total, seq_id, offset, _, ids in sorted(
        collect_rows(chunks_df)
    ):
        assert start == len(doc_tokens[doc_id, total])
        assert sequences[seq_id][offset : offset + length].tobytes() == ids
        doc_tokens[doc_id, total] += np.frombuffer(ids, "<u4").tolist()
        used_positions[seq_id] += range(offset, offset + length)
    encodings = Tokenizer.from_file(vocab_path).encode_batch(
        [text or "" for text in texts]
    )
    assert doc_tokens == {
        (n, len(enc.ids) + 1): [*enc.ids, 2] for n, enc in enumerate(encodings)
    }
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in used_positions.values()
    )
    assert {len(ids) for ids in sequences.values()} == {512}
    assert 512 * len(used_positions) - sum(map(len, used_positions.values())) < 3 * 512


def test_packing_is_order_independent_with_null_ids_and_duplicates(spark):
    rows = [(None, "a b c"), (1, "d e"), (1, "d e"), (2, None), (3, "f g")]
    forward_df, reversed_df = (
        pack_documents(
            create_documents_df(spark, input_rows).coalesce(1),
            resolve_vocabulary_path(PACKING_TOKENIZER),
            PackingConfig(5),
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, collect_rows(reversed_df))
    assert_rows(
        forward_df.groupBy("doc_id").sum("length"), [(None, 4), (1, 6), (2, 1), (3, 3)]
    )


def test_pads_sequence_unless_length_is_power_of_two(spark):
    docs_df = create_documents_df(spark, [(1, "a b c"), (2, "a b c d")]).coalesce(1)
    chunks_df = pack_documents(
        docs_df, resolve_vocabulary_path(PACKING_TOKENIZER), PackingConfig(8)
    )
    sizes_df = assemble_sequences(chunks_df, 8).selectExpr(
        "lengths", "length(ids) div 4"
    )
    assert_rows(sizes_df, [([4], 4), ([5], 8)])


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 4)
    encoder = Encoder(resolve_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], [None], EDGE_CASE_TEXTS):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_uses_fewest_sequences_with_at_most_one_split_per_sequence(lengths):
    chunks = assign_to_sequences(lengths, PackingConfig(capacity=16))
    token_counts = defaultdict(int)
    for *_, length, seq_id, offset in sorted(chunks, key=lambda chunk: chunk[4]):
        assert offset == token_counts[seq_id]
        token_counts[seq_id] += length
    assert (
        sum(token_counts.values()) == sum(lengths)
        and max(token_counts.values(), default=0) <= 16
    )
    assert len(token_counts) == -(-sum(lengths) // 16) >= len(chunks) - len(lengths)


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    # At this model width, a 60-token chunk costs 360; chunks of 35 and 30 cost about 242 in total.
    chunks = assign_to_sequences(
        [60, 35, 30, 10], PackingConfig(capacity=100, model_width=1)
    )
    assert [seq_id for *_, seq_id, _ in chunks] == [0, 1, 1, 1]
