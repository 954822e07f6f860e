"""Compute shingle sets, shingle document frequencies and the prefixes used for prefix filtering.

Texts are processed in bounded-size chunks. Each chunk pre-aggregates its shingle counts into one frequency
request per hash-range bucket; each bucket sums the counts and returns the totals. Even a very frequent
shingle therefore costs only one entry per chunk. Entries are shuffled as packed arrays rather than rows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabrisk.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    slice_texts,
)
from tabrisk.llm.words import WHITE_SPACE, split_words

FREQUENCY_REQUEST_SCHEMA = "bucket int, chunk int, fingerprints binary, counts binary"
FREQUENCY_RESPONSE_SCHEMA = "bucket int, chunk int, frequencies binary"
PROFILE_SCHEMA = "size long, shared array<long>, frequencies array<long>, matches int, parity array<long>"
PARITY_WORDS = 4
MAX_REQUIRED_MATCHES = 8
# Verifying a pair shuffles both sets. This many set members cost about as much as one row of an index join.
_MEMBERS_PER_JOINED_ROW = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 2**20


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.view(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(words.ids)

    # Zero-pad each text, so one shorter than ``width`` yields a single shingle distinct from full-width ones.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        rolling_hashes += padded[step : step + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = rolling_hashes.take(
        concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
    )

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes.take(unique_indices[:-1]), np.diff(
        np.searchsorted(unique_indices, offsets)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    hashes, sizes = zip(
        *(
            _shingle_slice(texts[rows], width)
            for rows in slice_texts(texts, _BATCH_BYTES)
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def aggregate_frequencies(questions: pa.Table) -> pa.Table:
    """Return the total count of each fingerprint in one bucket's frequency requests.

    Shingles with colliding fingerprints get their combined count. This can only overestimate a frequency,
    and does so consistently across texts, so no similar pair is missed.
    """
    fingerprints, offsets = get_bytes_and_offsets(
        questions["fingerprints"].combine_chunks()
    )
    counts = get_bytes_and_offsets(questions["counts"].combine_chunks())[0].view(
        np.uint32
    )
    sorted_fingerprints, sort_indices = sort_with_indices(fingerprints.view(np.uint32))
    runs = run_offsets(sorted_fingerprints)
    totals = np.diff(lengths_to_offsets(counts.take(sort_indices)).take(runs))
    frequencies = np.empty_like(counts)
    frequencies[sort_indices] = np.repeat(
        np.minimum(totals, np.iinfo(np.uint32).max), np.diff(runs)
    )
    responses = binary_array(frequencies.view(np.uint8), offsets)
    return questions.select(["bucket", "chunk"]).append_column("frequencies", responses)


def choose_required_matches(frequencies: np.ndarray, base_prefix_length: int) -> int:
    """Choose how many prefix matches to require for a text, given its sorted shingle frequencies.

    Each extra match extends the prefix by one shingle, adding its posting list to the join, but limits the
    number of candidates to ``rows / matches``. Returns the match count with the lowest estimated cost.
    """
    joined_rows = np.cumsum(frequencies - 1)[base_prefix_length - 1 :][
        :MAX_REQUIRED_MATCHES
    ]
    candidates = joined_rows / np.arange(1, len(joined_rows) + 1)
    return (
        int(
            np.argmin(
                joined_rows + candidates * len(frequencies) / _MEMBERS_PER_JOINED_ROW
            )
        )
        + 1
    )


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap by flipping one bit per hash. Hamming distance lower-bounds the symmetric difference size."""
    n_bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount(hashes % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


@dataclass(frozen=True)
class ChunkProfiler:
    """Profiles a chunk in two passes: request shingle frequencies, then build profiles from the responses."""

    width: int
    threshold: Fraction
    buckets: int

    def ask(self, chunk: pa.Table) -> pa.Table:
        """Count the chunk's shingles by bucket. A hash's high 32 bits pick the bucket; the rest is the fingerprint."""
        hashes, _ = build_shingle_sets(chunk["text"].combine_chunks(), self.width)
        distinct, counts = np.unique(hashes, return_counts=True)
        buckets = ((distinct >> 32) * self.buckets >> 32).astype(np.int32)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
                "fingerprints": binary_array(distinct.astype(np.uint32), offsets),
                "counts": binary_array(counts.astype(np.uint32), offsets),
            }
        )

    def profile(self, texts: pa.Array, responses: pa.Table) -> dict[str, pa.Array]:
        """Compute the ``PROFILE_SCHEMA`` columns for a chunk's texts.

        ``shared`` lists the shingles that also occur in other texts, rarest first, and ``frequencies`` covers
        those in the prefix. Both are empty if the text shares too few shingles to meet the threshold.
        """
        hashes, offsets = build_shingle_sets(texts, self.width)
        distinct = np.sort(hashes)
        distinct = distinct.take(run_offsets(distinct)[:-1])
        totals = get_bytes_and_offsets(
            responses.sort_by("bucket")["frequencies"].combine_chunks()
        )[0].view(np.uint32)
        lookup_indices = (
            pc.index_in(hashes, pa.array(distinct[totals > 1])).fill_null(-1).to_numpy()
        )
        shared_indices = np.flatnonzero(lookup_indices >= 0)
        all_shared = hashes.take(shared_indices).view(np.int64)
        all_frequencies = (
            totals[totals > 1]
            .take(lookup_indices.take(shared_indices))
            .astype(np.int64)
        )

        sizes = np.diff(offsets)
        shared_offsets = np.searchsorted(shared_indices, offsets).tolist()
        shared, frequencies, parity = (
            [np.empty(0, np.int64)] * len(texts) for _ in range(3)
        )
        matches = np.zeros(len(texts), np.int32)
        for row, (size, start, end) in enumerate(
            zip(sizes.tolist(), shared_offsets, shared_offsets[1:])
        ):
            # Shingles unique to this text are the rarest, so they occupy the start of its prefix but never match.
            base_prefix_length = end - start - math.ceil(self.threshold * size) + 1
            if size and base_prefix_length > 0:
                order = start + np.argsort(all_frequencies[start:end], kind="stable")
                matches[row] = choose_required_matches(
                    all_frequencies[order], base_prefix_length
                )
                frequencies[row] = all_frequencies[
                    order[: base_prefix_length + matches[row] - 1]
                ]
                shared[row], parity[row] = all_shared[order], _parity_bitmap(
                    all_shared[order]
                )
        return {
            "size": pa.array(sizes),
            "shared": _to_list_array(shared),
            "frequencies": _to_list_array(frequencies),
            "matches": pa.array(matches),
            "parity": _to_list_array(parity),
        }
