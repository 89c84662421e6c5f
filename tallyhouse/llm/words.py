"""Vectorized word splitting and hashing for batches of texts, using NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, sliding_uint64, ranges

# Odd 64-bit constants from the SplitMix generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. Text ``i`` has the words in slice ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = values * _STEP
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def find_words(word_mask: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Find runs of bytes where ``word_mask`` is true. Runs never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    chunks = sliding_uint64(data)
    lengths = words.ends - words.starts
    hashes = mix64(chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, counts)
        offsets = 8 * ranges(1, counts)
        tails = (
            chunks[words.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tails) + offsets.astype(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive words, indexed by the position of its first word."""
    ngrams = hashes
    for shift in range(1, n):
        ngrams = ngrams[:-1] * _STEP + hashes[shift:]
    return ngrams
