"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    chunk_ranges,
)
from tallyhouse.llm.sharing import broadcast_with_code

TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text that a task encodes at a time.
CHUNK_BYTES = 4 << 20

_REMEMBERED_WORDS = 500_000
_BYTES_PER_CALL = 8 << 10
_WHITESPACE_BYTES = b" \n"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Non-ASCII whitespace begins with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast[Encoder]:
    """Broadcast a tokenizer to the executors, where each Python worker reuses one encoder across tasks."""
    return broadcast_with_code(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across the whitespace before a word, and never merges a letter with a period
    or comma. For these tokenizers, texts are split at those points, each distinct word is encoded once, and the
    results are stored in a bounded cache. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into concatenated ids and offsets, appending ``end_id`` to each text if given."""
        if self._tokenizer is None:
            self._load()
        if self._cuts_at_blanks:
            data, offsets = self._encode_by_words(texts)
        else:
            data, offsets = flatten_bytes(
                pa.array(
                    [self._ids(text).tobytes() for text in texts.to_pylist()],
                    pa.binary(),
                )
            )
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(added_tokens.get(token_id, token))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False
        self._cuts_at_blanks = _cuts_at_blanks(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}
        self._tokenizer = tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking whitespace directly followed by a word in the same text."""
        split_mask = np.zeros(len(data) + 1, bool)
        for whitespace_byte in _WHITESPACE_BYTES:
            split_mask[:-1] |= data == whitespace_byte
        split_mask[offsets[1:] - 1] = False
        whitespace_positions = np.flatnonzero(split_mask)
        split_mask[whitespace_positions] = self._opens_word[
            data[whitespace_positions + 1]
        ]
        return split_mask

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_mask = self._cuts(data, text_offsets)
        punctuation_positions = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_mask[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, encoding only cache misses."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, word_bytes)), pa.binary())
        missing = np.flatnonzero(cached_ids.is_null().to_numpy(zero_copy_only=False))
        if not len(missing):
            return cached_ids
        data, offsets = flatten_bytes(words.take(missing))
        is_batchable = self._cuts(data, offsets)[offsets[:-1]]
        batched = missing[is_batchable]
        unbatched = missing[~is_batchable]
        unbatched_ids = pa.array(
            [self._ids(word.decode()).tobytes() for word in word_bytes[unbatched]],
            pa.binary(),
        )
        new_ids = pa.concat_arrays([self._chain(words.take(batched)), unbatched_ids])
        missing = np.append(batched, unbatched)
        if free_slots := _REMEMBERED_WORDS - len(self._known):
            self._known.update(
                islice(
                    zip(word_bytes[missing], new_ids.to_numpy(zero_copy_only=False)),
                    free_slots,
                )
            )
        take_indices = np.arange(len(words))
        take_indices[missing] = len(words) + np.arange(len(missing))
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _chain(self, words: pa.Array) -> pa.Array:
        """Batch-encode words that start at a split point, then use token byte lengths to recover each word's ids."""
        data, offsets = flatten_bytes(words)
        chunks = chunk_ranges(np.diff(offsets), _BYTES_PER_CALL)
        encoded_chunks = [
            self._ids(data[offsets[start] : offsets[end]].tobytes().decode())
            for start, end in chunks
        ]
        ids = np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *encoded_chunks])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids.view(np.uint8), id_offsets * TOKEN_ID_DTYPE.itemsize)


def _cuts_at_blanks(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token.get("lstrip")
            or token.get("rstrip")
            or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
