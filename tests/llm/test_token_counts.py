"""Test token counts against reference tokenizers that materialize the tokens."""

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from hearthwatt.llm.token_counts import LongestMatchCounter, count_tokens, load_pieces
from hearthwatt.llm.tokenizing import resolve_vocabulary_path
from tests.compare import assert_rows
from tests.llm.texts import ODD_TEXTS, create_documents_df, split, with_clashing_columns


def count_greedy_tokens(word: str, pieces: set[str]) -> int:
    word, pos, count = f" {word}", 0, 0
    while pos < len(word):
        ends = range(min(len(word), pos + 16), pos, -1)
        pos, count = (
            next((end for end in ends if word[pos:end] in pieces), None),
            count + 1,
        )
        if pos is None:
            return 0
    return count


@settings(deadline=None, max_examples=500)
@given(
    st.sets(st.from_regex(r" ?[abé]{1,4}| ", fullmatch=True)),
    st.text("abéè", min_size=1),
)
def test_counter_matches_greedy_tokenization(pieces, word):
    assert LongestMatchCounter(pieces).count(word.encode()) == count_greedy_tokens(
        word, pieces
    )


def test_counter_matches_wordpiece_tokenizer(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(pieces) + "\n")
    for name in ("pieces.json", "pieces.txt"):
        counter = LongestMatchCounter(load_pieces(str(tmp_path / name)))
        for word in ("abcdz", "abcz", "abcd", "abcdy", "abcdx", "b"):
            known_tokens = [
                token for token in tokenizer.encode(word).tokens if token != "[UNK]"
            ]
            assert counter.count(word.encode()) == len(known_tokens)


def test_counts_all_tokens_in_every_row(spark, sample):
    texts = pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()[:100]
    texts += [text and text[:200_000] for text in ODD_TEXTS]
    rows = [*enumerate(texts), (None, "a \U000f0000 b"), (None, "a \U000f0000 b")]
    pieces = set(load_pieces(resolve_vocabulary_path("piece_bpe_32k.model")))
    expected = []
    for doc_id, text in rows:
        counts = [count_greedy_tokens(word, pieces) for word in split(text)]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    assert expected[-1] == (None, 3, 3, 1)
    assert_rows(
        count_tokens(with_clashing_columns(create_documents_df(spark, rows)), pieces),
        expected,
    )
