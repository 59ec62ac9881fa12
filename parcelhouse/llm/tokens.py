"""Encode batches of text as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from parcelhouse.llm.arrays import TextBuffer, pack_binary

_CACHE_BYTES = 8 << 20

# Byte-level BPE always starts a new token at whitespace after visible ASCII, and at a symbol or digit after a letter.
_SAFE_BOUNDARY = re.compile(r"[!-~][ \n]|[A-Za-z][!-@]")

# The byte-level pre-tokenizer never splits a run of Latin letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")

# Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_REMAPPED_BYTES = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_SYMBOLS = [_REMAPPED_BYTES.get(byte, byte) for byte in range(256)]


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` marking the bytes that end a ``_SAFE_BOUNDARY`` match."""
    before, after = data[:-1], data[1:]
    is_visible = before - ord("!") <= ord("~") - ord("!")
    is_letter = (before | 0x20) - ord("a") < 26
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_symbol_or_digit = after - ord("!") <= ord("@") - ord("!")
    return is_visible & is_space | is_letter & is_symbol_or_digit


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer, including its added tokens, satisfies the byte-level assumptions above."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or token.single_word for token in added)
        and not any(
            _SAFE_BOUNDARY.search(token.content) or _PLAIN_WORD.fullmatch(token.content)
            for token in added
        )
    )


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    When the tokenizer allows it, texts are split into words and only words missing from the cache are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level, self._model = (
            _is_plain_byte_level(self._tokenizer),
            self._tokenizer.model,
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._is_byte_level:
            is_boundary[1:-1] = _find_safe_boundaries(texts.data)
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(texts.data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            word_offsets.searchsorted(texts.bounds)
        ].astype(np.int64)

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._is_byte_level and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = list(map(self._encode_word, new_words.to_numpy(zero_copy_only=False)))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this process's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
