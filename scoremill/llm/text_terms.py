"""Fixed-width term frequency features for words, character shapes and repetition."""

import string

import numpy as np
import pyarrow as pa

from scoremill.llm.texts import (
    WHITE_SPACE,
    build_byte_mask,
    translate_bytes,
    runs,
    utf8_bytes,
)

# Byte classes for shape trigrams. Class 0 covers all remaining bytes, such as lowercase letters.
_SHAPE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_SHAPE = sum(
    n * build_byte_mask(s.encode()) for n, s in enumerate(_SHAPE_CLASSES, 1)
).astype(np.uint8)
_IS_WORD = ~build_byte_mask(WHITE_SPACE)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BITS = 9
_SHAPES = 8**3
_LENGTHS = 24
_DISTANCES = 8

NUM_TERMS = (1 << _WORD_BITS) + _SHAPES + _LENGTHS + _DISTANCES


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its relative term frequencies.

    Frequencies are normalized within four feature groups: hashed words, byte class trigrams, word
    lengths, and the distance to each word bigram's previous occurrence. An empty text is all zeros.
    """
    data, offsets = utf8_bytes(texts)
    starts, ends = runs(translate_bytes(_IS_WORD, data), offsets)
    byte_counts = np.diff(offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    hashes = _hash_words(data, starts, ends)
    return np.hstack(
        [
            _sqrt_frequencies(
                (hashes >> 64 - _WORD_BITS).astype(np.uint16),
                word_counts,
                1 << _WORD_BITS,
            ),
            _sqrt_frequencies(_shape_trigrams(data, offsets), byte_counts, _SHAPES),
            _sqrt_frequencies(
                np.minimum(ends - starts, _LENGTHS) - 1, word_counts, _LENGTHS
            ),
            _sqrt_frequencies(
                _repeat_distances(hashes, word_counts), word_counts, _DISTANCES
            ),
        ]
    )


def _sqrt_frequencies(
    terms: np.ndarray, terms_per_text: np.ndarray, width: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(terms_per_text)) * width, terms_per_text)
    flat_indices += terms
    counts = np.bincount(flat_indices, minlength=len(terms_per_text) * width).reshape(
        -1, width
    )
    return np.sqrt(counts / np.maximum(terms_per_text, 1)[:, None], dtype=np.float32)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    shift = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    head, tail = (
        windows[pos] << shift >> shift for pos in (starts, np.maximum(ends - 8, starts))
    )
    mixed = (
        head * _HASH_MULTIPLIER + tail + (ends - starts).astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


def _shape_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shapes = translate_bytes(_BYTE_TO_SHAPE, data).astype(np.uint16)
    trigrams = shapes.copy()
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for shift in (3, 6):
        shapes = np.roll(shapes, 1)
        shapes[text_starts] = _BYTE_TO_SHAPE[ord("\n")]
        trigrams |= shapes << shift
    return trigrams


def _repeat_distances(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the log2-bucketed distance to each word bigram's previous occurrence, or 0 if none."""
    text_indices = np.repeat(np.arange(len(word_counts), dtype=np.uint64), word_counts)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[(np.cumsum(word_counts) - word_counts)[word_counts > 0]] = 0
    bigrams = prev_hashes * _HASH_MULTIPLIER + hashes + text_indices
    order = np.argsort(bigrams, kind="stable")
    repeats = np.flatnonzero(np.diff(bigrams[order]) == 0)
    distances = order[repeats + 1] - order[repeats]
    buckets = np.zeros(len(hashes), np.int64)
    buckets[order[repeats + 1]] = np.minimum(1 + np.log2(distances), _DISTANCES - 1)
    return buckets
