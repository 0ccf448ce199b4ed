"""Cached word-level encoding for tokenizers whose tokens never span whitespace.

Most words in a corpus occur many times, so each task caches the words it has encoded and calls
the tokenizer only on cache misses.
"""

from __future__ import annotations

import functools
import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from countywatch.llm.batches import lengths_to_offsets, split_words

WORD_CACHE_SIZE = 1_500_000
WORDS_PER_CALL = 256
PROBE_TEXT = "Two  words,\n\tit's 42 . "


class WordEncoder:
    """Encodes texts word by word, producing the same token ids as encoding each full text."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        words, word_offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self.words) > WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = WORD_CACHE_SIZE // 2
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        batches = (
            new_words[i : i + WORDS_PER_CALL]
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, *map(self._encode_words, batches)])
        return self.ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoded.ids, pa.uint32())
        )


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition, raising ``ValueError`` if it is whitespace-sensitive."""
    definition = Path(path).read_text(encoding="utf-8")
    encode = functools.partial(
        Tokenizer.from_str(definition).encode, add_special_tokens=False
    )
    per_word_ids = itertools.chain.from_iterable(
        encode(word).ids for word in PROBE_TEXT.split()
    )
    if list(per_word_ids) != encode(PROBE_TEXT).ids:
        raise ValueError(
            f"{path} does not encode words independently of the space around them"
        )
    return definition


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return WordEncoder(definition)
