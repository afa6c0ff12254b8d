"""Encode batches of texts as token ids."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.texts import TextColumn, text_slices

_WHITESPACE_PROBE = " It's  two\twords,\n\nor 3 .\r\n"
_SLICE_BYTES = 4 << 20
_ENCODING_BATCH_BYTES = 128 << 10
_MAX_CACHE_BYTES = 48 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A wrapper for a ``tokenizers`` tokenizer that is serialized to executors with its vocabulary.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids.
    Each distinct word is then encoded once and cached, up to a fixed memory limit.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = pa.array([_WHITESPACE_PROBE])
        probe_words = pa.array(_WHITESPACE_PROBE.split())
        self._is_wordwise = (
            self._encode(probe_text)
            .flatten()
            .equals(self._encode(probe_words).flatten())
        )
        self._forget()

    def encode(self, texts: TextColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts and the token count of each.

        Null text is treated as empty.
        """
        encode = self._encode_by_word if self._is_wordwise else self._encode
        filled = pa.chunked_array(pc.fill_null(texts, "")).combine_chunks()
        token_ids = pa.concat_arrays(
            [encode(batch) for batch in text_slices(filled, _SLICE_BYTES)]
        )
        return token_ids.flatten().to_numpy(), token_ids.value_lengths().to_numpy()

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch in text_slices(texts, _ENCODING_BATCH_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encoded], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._recall(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        words = words.take(misses)
        token_ids = self._encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)
