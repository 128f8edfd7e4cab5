"""Encode text with the `tokenizers` library, caching the token ids of repeated words."""

from __future__ import annotations

import json
import string
from array import array
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartledger.llm.texts import sizes_to_offsets, pieces

_MAX_CACHED_WORDS = 1_350_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 2000

_OTHER, _LETTER, _SIGN, _WIDE, _SPACE, _LINE_BREAK = range(6)
# Lead bytes of multi-byte UTF-8 characters, excluding those that can start whitespace.
_MULTIBYTE_LEAD_BYTES = [
    chr(byte) for byte in range(0xC3, 0xF5) if byte not in (0xE1, 0xE2, 0xE3)
]


class Encoder:
    """A caching tokenizer that matches the library's ids for full texts, adding no special tokens.

    A plain byte-level tokenizer never merges across certain boundaries, such as the end of an ASCII
    word. Texts are split at those boundaries and each piece's ids are stored in a bounded cache.
    Texts are encoded without splitting for other tokenizers, or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_split_point[2:-1] = _find_safe_split_points(data)
            for i, text in enumerate(texts):
                if any(token in text for token in self._added):
                    is_split_point[offsets[i] : offsets[i + 1]] = False
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = pieces(data, split_points).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_pylist())
        ids_by_word = pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, encoded), int) // 4),
            np.frombuffer(b"".join(encoded), np.uint32),
        )
        ids = ids_by_word.take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newer half of the cache, since the earliest words tend to be the most common.
            while len(self._known) > _MAX_CACHED_WORDS // 2:
                self._known.popitem()
        encoded = list(map(self._known.get, words))
        for misses in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
        ):
            uncached_words = [words[index].decode(errors="replace") for index in misses]
            encodings = self._tokenizer.encode_batch_fast(
                uncached_words, add_special_tokens=False
            )
            for index, encoding in zip(misses, encodings):
                encoded[index] = array("I", encoding.ids).tobytes()
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[words[index]] = encoded[index]
        return encoded


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask over `data[2:]` marking where the byte-level regex always starts a new match."""
    table = bytearray(256)
    for byte_class, chars in (
        (_LETTER, string.ascii_letters),
        (_SIGN, string.digits + string.punctuation),
        (_WIDE, _MULTIBYTE_LEAD_BYTES),
        (_SPACE, " "),
        (_LINE_BREAK, "\n"),
    ):
        for char in chars:
            table[ord(char)] = byte_class
    byte_classes = np.frombuffer(data.translate(table), np.uint8)
    is_visible = (byte_classes == _LETTER) | (byte_classes == _SIGN)
    previous = byte_classes[1:-1]
    current = byte_classes[2:]
    word_follows = np.append(is_visible | (byte_classes == _WIDE), False)[3:]
    return (
        is_visible[1:-1] & (current >= _SPACE)
        | (current == _SPACE) & word_follows
        | (previous == _LETTER) & (current == _SIGN)
        | is_visible[:-2] & (previous == _LINE_BREAK) & (current == _LETTER)
    )
