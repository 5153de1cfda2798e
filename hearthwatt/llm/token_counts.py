"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in
which each node stores a failure link and the number of tokens emitted by following that link.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hearthwatt.llm.tasks import Columns, select_id_and_text, map_chunks
from hearthwatt.llm.words import TokenizedTexts

# Prefix added to each word and to each word-initial piece.
WORD_START = " "
MAX_VOCABULARY_BYTES = 8 << 20
REMEMBERED_WORDS = 1 << 18

_ROOT, _NOWHERE = 0, -1


def load_pieces(path: str) -> list[str]:
    """Load a vocabulary, prefixing word-initial pieces with a space.

    Supports a SentencePiece ``.model`` or a WordPiece tokenizer ``.json``. Any other file is read
    as text with one piece per line, where ``##`` marks continuation pieces.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [
            model.id_to_piece(i).replace("▁", WORD_START)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
    content = Path(path).read_text(encoding="utf-8")
    pieces, prefix = content.split("\n"), "##"
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        if model["type"] != "WordPiece":
            raise ValueError(
                f"{path} holds a {model['type']} model, not a WordPiece one"
            )
        pieces, prefix = model["vocab"], model["continuing_subword_prefix"]
    return [
        p.removeprefix(prefix) if p.startswith(prefix) else WORD_START + p
        for p in pieces
        if p
    ]


class LongestMatchCounter:
    """Counts the tokens in a word under greedy longest-match-first tokenization."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece.encode():
                node = self._edges[node].setdefault(byte, len(self._edges))
                if node == len(self._edges):
                    self._edges.append({})
            terminal_nodes.add(node)

        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return (next node, emitted token count)."""
        popped = 0
        while True:
            popped = popped + self._popped[node]
            node = self._failure[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if byte in self._edges[node]:
                return self._edges[node][byte], popped

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if it is out of vocabulary."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, count = _ROOT, 0
        for byte in WORD_START.encode() + word:
            while byte not in edges[node]:
                count, node = count + popped[node], failure[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][byte]
        while node > _ROOT:
            count, node = count + popped[node], failure[node]
        return count if node == _ROOT else 0


def count_tokens(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace, with no normalization or length limit. An out-of-vocabulary
    word counts as one unknown token and is included in ``n_tokens``. Null and empty texts have zero
    counts. Rows with null or duplicate ids are processed normally. Reads only ``doc_id`` and
    ``text``, and does not shuffle.

    Args:
        pieces: a vocabulary from :func:`load_pieces`, no larger than ``MAX_VOCABULARY_BYTES``.
    """
    vocab_text = "\n".join(piece for piece in pieces if piece and "\n" not in piece)
    if len(vocab_text.encode()) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary is larger than {MAX_VOCABULARY_BYTES} bytes")
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocab_text)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"])
        dict_encoded = words.to_arrow().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(_get_cached_counter(vocab_bc.value), distinct_words), np.int64
        )
        counts = counts[dict_encoded.indices.to_numpy()]
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_tokens": words.totals(np.maximum(counts, 1)),
            "n_unknown": words.totals(counts == 0),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_chunks(select_id_and_text(documents), count_chunk_tokens, schema)


@lru_cache(maxsize=1)
def _get_cached_counter(listing: str) -> Callable[[bytes], int]:
    """Return this worker process's token counter, wrapped in a per-word LRU cache."""
    return lru_cache(REMEMBERED_WORDS)(
        LongestMatchCounter(filter(None, listing.split("\n"))).count
    )
