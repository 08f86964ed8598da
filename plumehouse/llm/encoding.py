"""Task-local text encoding with a tokenizer from the `tokenizers` library.

The library takes about a microsecond per byte. When a tokenizer's config splits texts into independently encoded
words, each distinct word is therefore encoded once and cached. The token ids are the same either way.
"""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumehouse.llm.batches import split_words, to_utf8

REMEMBERED_WORDS = 2**20

_WORDS_PER_CALL = 256
_MAX_CACHED_WORD_LENGTH = 64
_CLOSING_PUNCTUATION = b".,;:!?*%$#&)"

# Tokenizer settings that make it safe to split text at ASCII whitespace, and between a letter and closing punctuation.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_CLASSES = bytes(
    1 if bytes([byte]).isalpha() else 3 if byte in _CLOSING_PUNCTUATION else 0
    for byte in range(256)
)


class TextEncoder:
    """Encodes texts as packed token ids of type `dtype`, appending `end_id` to each text."""

    def __init__(self, definition: str, end_id: int) -> None:
        # A task has one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(definition)
        self.dtype = np.min_scalar_type(max(end_id, *vocabulary.values()))
        self.goes_by_word = _supports_per_word_encoding(config)
        self._end = self._pack([end_id])
        self._known: dict[bytes, bytes] = {}
        if self.goes_by_word:
            suffix = config["model"]["end_of_word_suffix"]
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        encoded = (
            self._encode_by_word(texts)
            if self.goes_by_word
            else self._encode_each(to_utf8(texts))
        )
        return [ids + self._end for ids in encoded]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words, lengths = _pre_tokenize(texts)
        words = words.dictionary_encode()
        distinct = to_utf8(words.dictionary)
        cached = list(map(self._known.get, distinct))
        encoded = self._encode_words(
            [word for word, ids in zip(distinct, cached) if ids is None]
        )
        if len(self._known) + len(encoded) > REMEMBERED_WORDS:
            self._known = {
                word: ids for word, ids in zip(distinct, cached) if ids is not None
            }
        self._known.update(
            entry
            for entry in encoded.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        table = pa.array(
            [
                encoded[word] if ids is None else ids
                for word, ids in zip(distinct, cached)
            ],
            pa.binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            [0, *np.cumsum(lengths)], table.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed ids. Alphabetic words are encoded in batches and split at end-of-word tokens."""
        alphabetic = [word for word in words if word.decode(errors="replace").isalpha()]
        encoded = {}
        for offset in range(0, len(alphabetic), _WORDS_PER_CALL):
            batch = alphabetic[offset : offset + _WORDS_PER_CALL]
            (ids,) = self._encode_each([b" ".join(batch)])
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, self.dtype)]) + 1
            ) * self.dtype.itemsize
            if len(ends) == len(batch):
                encoded.update(
                    zip(
                        batch,
                        [
                            ids[start:end]
                            for start, end in pairwise([0, *ends.tolist()])
                        ],
                    )
                )
        remaining = [word for word in words if word not in encoded]
        encoded.update(zip(remaining, self._encode_each(remaining)))
        return encoded

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            self._pack(
                encode([text.decode(errors="replace")], add_special_tokens=False)[0].ids
            )
            for text in texts
        ]

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts like `split_words`, and also between a letter and any closing punctuation that follows it."""
    joined = b"".join(to_utf8(texts))
    offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    split_points = np.flatnonzero(byte_classes[1:] - byte_classes[:-1] == 2) + 1
    spaced = np.insert(np.frombuffer(joined, np.uint8), split_points, ord(" "))
    offsets += np.searchsorted(split_points, offsets)
    return split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
        )
    )


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(_is_atomic_token(token["content"]) for token in config["added_tokens"])
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
    )


def _is_atomic_token(added_token: str) -> bool:
    return (
        _pre_tokenize(pa.array([added_token]))[0].to_pylist() == [added_token]
        and not added_token.isalpha()
    )
