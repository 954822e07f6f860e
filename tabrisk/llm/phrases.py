"""Phrase and proximity search in the posting lists of one index segment."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabrisk.llm.arrays import slice_by_size, concat_ranges
from tabrisk.llm.words import TokenizedTexts

_NO_TERM = -1
_POSITION_BITS = 32
_MAX_CANDIDATES_PER_BATCH = 2**20


class Spans(NamedTuple):
    """Half-open word ranges ``[start, end)`` that match a query text."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def merged(self) -> "Spans":
        """Merge the overlapping spans of each item."""
        order = np.lexsort((self.starts, self.items))
        items, starts, ends = (values[order] for values in self)
        running_max_end = np.maximum.accumulate(items << _POSITION_BITS | ends)
        group_starts = np.flatnonzero(
            items << _POSITION_BITS | starts >= np.append(0, running_max_end)[:-1]
        )
        return Spans(
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        )


class PostingLists:
    """The positions of each query term in a segment, stored as a sorted array of packed (term, position) keys."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, n_terms: int) -> None:
        self._keys = np.append(
            np.sort(terms << _POSITION_BITS | positions), np.iinfo(np.int64).max
        )
        self._offsets = np.searchsorted(
            self._keys, np.arange(n_terms + 1) << _POSITION_BITS
        )
        self.lengths = np.diff(self._offsets)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self._keys[concat_ranges(self._offsets[terms], self.lengths[terms])]
            & 2**_POSITION_BITS - 1
        )

    def distances(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or a very large value if none."""
        search_keys = terms << _POSITION_BITS | positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


@dataclass(frozen=True, eq=False)
class Phrases:
    """The distinct sliding windows of each query text. Row ``i`` of ``terms`` belongs to text ``items[i]``."""

    vocabulary: pa.Array
    items: np.ndarray
    terms: np.ndarray

    @classmethod
    def windows_of(cls, words: TokenizedTexts, width: int) -> "Phrases":
        """Build sliding windows of ``width`` words over each text. A shorter text yields one right-padded window."""
        n_words = np.diff(words.offsets)
        width = min(width, n_words.max(initial=1))
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        items = np.repeat(np.arange(len(n_words)), n_windows)
        positions = concat_ranges(words.offsets[:-1], n_windows)[:, None] + np.arange(
            width
        )
        terms = np.where(
            positions < words.offsets[items + 1, None],
            words.ids.take(positions, mode="clip"),
            _NO_TERM,
        )
        unique_windows = np.unique(np.column_stack([items, terms]), axis=0)
        return cls(words.vocabulary, unique_windows[:, 0], unique_windows[:, 1:])

    def find(
        self, postings: PostingLists, text_offsets: np.ndarray, slack: int
    ) -> Spans:
        """Find in-order matches of each window within a single text, allowing up to ``slack`` intervening words."""
        lengths = np.append(postings.lengths, np.iinfo(np.int64).max)[self.terms]
        min_lengths = lengths.min(axis=1)
        candidate_windows = np.flatnonzero(min_lengths)
        matches = [Spans(*np.empty((3, 0), np.int64))]
        for chunk in slice_by_size(
            min_lengths[candidate_windows] * (slack + 1), _MAX_CANDIDATES_PER_BATCH
        ):
            rows = candidate_windows[chunk]
            matched, starts = _intersect_postings(
                self.terms[rows], np.argsort(lengths[rows], axis=1), postings, slack
            )
            matched, starts, ends = _match_in_order(
                self.terms[rows], matched, starts, postings, slack
            )
            within_text = (
                ends <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
            )
            spans = Spans(self.items[rows[matched]], starts, ends)
            matches.append(Spans(*(values[within_text] for values in spans)).merged())
        return Spans(*map(np.concatenate, zip(*matches))).merged()


def _intersect_postings(
    terms: np.ndarray, frequency_order: np.ndarray, postings: PostingLists, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (window, start) pairs by intersecting offset-adjusted posting lists, rarest term first."""
    windows = np.arange(len(terms))
    rarest_terms = terms[windows, frequency_order[:, 0]]
    windows = np.repeat(windows, postings.lengths[rarest_terms] * (slack + 1))
    starts = (
        postings.positions(rarest_terms)[:, None] - np.arange(slack + 1)
    ).ravel() - frequency_order[windows, 0]
    windows = windows[starts >= 0]
    starts = starts[starts >= 0]
    for term_offsets in frequency_order.T[1:]:
        offsets = term_offsets[windows]
        term_ids = terms[windows, offsets]
        within_slack = (term_ids == _NO_TERM) | (
            postings.distances(term_ids, starts + offsets) <= slack
        )
        windows = windows[within_slack]
        starts = starts[within_slack]
    return windows, starts


def _match_in_order(
    terms: np.ndarray,
    windows: np.ndarray,
    starts: np.ndarray,
    postings: PostingLists,
    slack: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose terms occur in order from their start position, with the earliest end of each."""
    ends = starts
    for offset, column in enumerate(terms.T):
        term_ids = column[windows]
        gaps = np.where(term_ids == _NO_TERM, -1, postings.distances(term_ids, ends))
        within_slack = gaps <= (slack - (ends - starts - offset) if offset else 0)
        windows = windows[within_slack]
        starts = starts[within_slack]
        ends = ends[within_slack] + gaps[within_slack] + 1
    return windows, starts, ends
