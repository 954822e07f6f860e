"""Vectorized counting of character unigrams, bigrams and trigrams in a batch of texts.

A word is a sequence of letters and combining marks, lowercased and padded with a space on each side. N-grams
never cross word boundaries. Each n-gram is packed into one integer as three 21-bit code points, zero-padded.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabrisk.llm.arrays import run_offsets

# A group id and three alphabet indices must fit in 64 bits, even if the alphabet has every Unicode letter.
MAX_GROUPS = 1_024
_CODE_POINT_BITS = 21
# Index of the space character in every alphabet. Index 0 is reserved for padding.
_SPACE = 1


class NgramCounts(NamedTuple):
    """Counts per (group, n-gram), with the group ids in ``owners``.

    Each group's entries are ordered by n-gram length, then lexicographically.
    """

    owners: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    alphabet: np.ndarray

    def grams(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the n-grams at ``indices`` as packed code points."""
        bits = _bits_per_symbol(self.alphabet)
        encoded = pa.array(
            self.keys[indices] & (2 ** (3 * bits) - 1)
        ).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        grams = sum(
            self.alphabet[keys >> bits * position & 2**bits - 1]
            << _CODE_POINT_BITS * position
            for position in range(3)
        )
        return grams.take(encoded.indices.to_numpy())


def _bits_per_symbol(alphabet: np.ndarray) -> int:
    return (len(alphabet) - 1).bit_length()


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts, starts)


def count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> NgramCounts:
    """Count n-grams per group. ``group_ids`` holds one id per text, each less than ``MAX_GROUPS``."""
    padded = "".join(f" {text} " for text in texts.to_pylist()) + "  "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet, symbol_ids = np.unique(
        [0, *map(_normalize_code_point, unique_code_points.tolist())],
        return_inverse=True,
    )
    bits = _bits_per_symbol(alphabet)
    key_type = np.uint32 if MAX_GROUPS << 3 * bits <= 2**32 else np.uint64
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, key_type)
    symbol_lookup[unique_code_points] = symbol_ids[1:]
    symbols = symbol_lookup.take(code_points)

    keys = np.repeat(group_ids.astype(key_type), pc.utf8_length(texts).to_numpy() + 2)
    for offset in range(3):
        keys <<= bits
        keys |= symbols[offset : offset + len(keys)]
    keys.sort()

    # Every position starts exactly one trigram, so summing by prefix gives the bigram and unigram counts.
    offsets = run_offsets(keys)
    symbol_mask = 2**bits - 1
    trigrams = keys[offsets[:-1]]
    trigram_counts = np.diff(offsets)
    bigrams, bigram_counts = _sum_by_key(trigrams >> bits, trigram_counts)
    unigrams, unigram_counts = _sum_by_key(bigrams >> bits, bigram_counts)
    keys = np.concatenate([unigrams << 2 * bits, bigrams << bits, trigrams])
    within_word = np.concatenate(
        [
            unigrams & symbol_mask != _SPACE,
            (bigrams & symbol_mask != _SPACE)
            | (bigrams >> bits & symbol_mask != _SPACE),
            trigrams >> bits & symbol_mask != _SPACE,
        ]
    )
    keys = keys[within_word]
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])[
        within_word
    ]
    return NgramCounts((keys >> 3 * bits).astype(np.int64), counts, keys, alphabet)
