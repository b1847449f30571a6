"""Cached batch tokenization that returns the same ids as the ``tokenizers`` library, but faster.

A byte-level BPE tokenizer never merges across certain boundaries, such as the space before a word.
Texts are split at those boundaries, and only chunks missing from the task's cache are tokenized.
"""

from __future__ import annotations

import codecs
import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starforge.llm.arrays import sizes_to_offsets
from starforge.llm.batches import byte_lengths, iter_text_slices

MAX_CACHE_BYTES = 32 * 2**20

# Matches a chunk that the pre-tokenizer regex would not split any further.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Byte-level BPE maps unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(code) if code in _UNPRINTABLE_BYTES else code)
    for code in range(256)
)


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _build_byte_mask(b" \t\n\r")
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(string.punctuation.encode())
# UTF-8 lead bytes that cannot start whitespace. Non-ASCII whitespace starts with C2 or E1-E3.
_IS_VISIBLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class CachingTokenizer:
    """A tokenizer with a chunk cache, built from a JSON definition. Use one instance per task."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))

        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        texts = texts.fill_null("")
        if not self._can_cut:
            return self._encode_whole(texts)
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()

        chunks, chunk_offsets = self._cut(texts)
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        new_ids = map(self._encode_chunks, iter_text_slices(self._chunks[n_cached:]))
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        # Arrow's pool would retain the memory used by the lookup and copies, which exceeds the cache.
        pa.default_memory_pool().release_unused()
        token_ids = self._ids.take(dict_encoded.indices[n_cached:])
        return (
            token_ids.flatten().to_numpy(),
            sizes_to_offsets(token_ids.value_lengths().to_numpy())[chunk_offsets],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before the last whitespace preceding a word, and between letters and punctuation."""
        joined = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(joined, np.uint8)
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_SPACE[data[:-1]] & _IS_VISIBLE[data[1:]]
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        for text_index in np.flatnonzero(self._has_added_token(texts)):
            is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = False
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return chunks, np.searchsorted(boundaries, text_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks. Single words go directly to the BPE model, which is twice as fast."""
        is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & ~self._has_added_token(chunks)
        chunk_bytes = chunks.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        token_ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(chunk, None, _BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_single_word
                else self._ids_of(chunk.decode())
            )
            for chunk, is_single_word in zip(chunk_bytes, is_word.tolist())
        ]
        return pa.array(token_ids, self._ids.type)

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        has_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_token |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return has_token

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.uint32), *token_ids]), sizes_to_offsets(
            list(map(len, token_ids))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the default split regex and tokens that match the raw bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ["dropout", "unk_token"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *[
            token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        ],
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and model.get("type") == "BPE" and not any(unsupported_options)
