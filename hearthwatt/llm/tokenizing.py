"""Batch-encode texts to token ids using a ``tokenizers`` file accessible to every executor."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthwatt.llm.tasks import split_by_size
from hearthwatt.llm.words import TokenizedTexts, sizes_to_offsets
from hearthwatt.sources.config import ConfigError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each cached word uses about 40 bytes.
REMEMBERED_WORDS = 1_000_000
_BATCH_BYTES = 1 << 17
_PROBE_TEXT = "  It's 12.5%\tof\n\nthe  Café ́ (“ΟΔΟΣ”)\r\n\v\f東京 's ! \n"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(folder, name)


class Encoder:
    """A tokenizer that adds no special tokens and never truncates or pads.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached, which is several times faster than encoding the
    full text.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._encode(pa.array(texts))
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = text_ids.flatten().equals(word_ids.flatten())
        self._words = pa.array([], pa.large_binary())
        self._ids = self._encode(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self._by_word:
            return self._encode(texts.fill_null(""))
        words = TokenizedTexts(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.firsts), ids.values)

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = REMEMBERED_WORDS * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(cache_misses.cast(pa.string()))]
        )
        return self._ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        lengths, values = [], [np.empty(0, np.int32)]
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy() + 8, _BATCH_BYTES
        ):
            batch = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            lengths += map(len, ids)
            values.append(np.fromiter(chain.from_iterable(ids), np.int32))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), np.concatenate(values)
        )


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return Encoder(path)
