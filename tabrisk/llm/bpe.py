"""Vectorized byte-level BPE over batches of texts.

The symbols of all distinct words in a batch are stored in one flat array. Each pass merges the lowest-ranked
pair in every word at once. Ranks are looked up by binary search over the vocabulary's sorted pair keys.
Very long words are merged at many positions per pass, so the number of passes does not grow with word length.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabrisk.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    run_offsets,
)
from tabrisk.llm.pieces import find_piece_boundaries

_NO_MERGE = np.iinfo(np.int32).max


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file does not describe plain byte-level BPE."""


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a BPE model without extras": model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options)),
        "no normaliser": not config.get("normalizer"),
        "byte-level splitting": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "a token for every byte": all(
            char in model["vocab"] for char in _build_byte_alphabet()
        ),
        "plain added tokens": len({token.get("normalized") for token in added_tokens})
        < 2
        and not any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise UnsupportedTokenizer(f"Batched BPE needs {' and '.join(unmet)}")


def _sliding_min(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return each position's minimum rank over a window extending at least ``radius`` positions on both sides."""
    blocks = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    return np.repeat(
        np.minimum.reduce([blocks[:-2], blocks[1:-1], blocks[2:]]), radius
    )[: len(ranks)]


def _drop_overlapping_merges(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other overlapping pair in a run like "aaa", provided the run's first pair is a candidate."""
    positions = positions_in_runs(candidates - np.arange(len(candidates)))
    return candidates[
        (positions & 1 == 0)
        & (ranks.take(candidates - positions - 1) != ranks.take(candidates))
    ]


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """An array-backed BPE tokenizer that produces the same ids and texts as the tokenizers library."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.Array
    longest_token: int
    added_ids: dict[bytes, int]

    @classmethod
    def from_json(cls, content: str | bytes) -> "ByteBpe":
        """Parse the contents of a tokenizers ``.json`` file, or raise ``UnsupportedTokenizer``."""
        config = json.loads(content)
        _require_plain_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        left_ids, right_ids, merged_ids = merges.reshape(-1, 3).T

        added_ids = {
            token["content"].encode(): token["id"]
            for token in config.get("added_tokens", [])
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (max([*vocab.values(), *added_ids.values()]) + 1)
        for token, token_id in (
            vocab | {text.decode(): added_id for text, added_id in added_ids.items()}
        ).items():
            is_byte_level = char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        # Merging all identical pairs in a word at once is only correct if no merge enables a lower-ranked one.
        ranks = np.arange(len(pairs), dtype=np.int32)
        creation_ranks = np.full(len(token_bytes), -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        if (
            np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) >= ranks
        ).any():
            raise UnsupportedTokenizer(
                "Batched BPE needs every token to be made before it is merged again"
            )

        keys = left_ids << 32 | right_ids
        order = np.lexsort((-ranks, keys))
        return cls(
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks[order], np.int32(_NO_MERGE)),
            merged_ids=merged_ids.astype(np.int32),
            token_bytes=pa.array(token_bytes, pa.large_binary()),
            longest_token=max(map(len, token_bytes)),
            added_ids=added_ids,
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        encoded_keys = pa.array(keys).dictionary_encode()
        unique_keys = encoded_keys.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, unique_keys)
        ranks = np.where(
            self.pair_keys[indices] == unique_keys, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks.take(encoded_keys.indices.to_numpy())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each word."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = self.byte_ids.take(data)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        ranks = np.empty(len(symbols), np.int32)
        stale_idx = np.arange(len(symbols))
        done_symbols = [symbols[:0]]
        done_word_idx = [word_idx[:0]]
        while len(symbols):
            # ranks[i] is the rank of the pair starting at symbol i. Only pairs adjacent to a merge need updating.
            offsets = run_offsets(word_idx)
            ranks[stale_idx] = self._ranks(
                symbols.take(stale_idx), symbols.take(stale_idx + 1, mode="wrap")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            lengths = np.diff(offsets)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
            is_active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~is_active)
            done_symbols.append(symbols.take(done_idx))
            done_word_idx.append(word_idx.take(done_idx))

            # A pair can only lose a symbol to a token built from a lower-ranked pair within that token's length.
            # With no lower-ranked pair in that range, it is guaranteed to merge and can be merged early.
            if lengths.max() > 3 * self.longest_token:
                min_ranks = np.maximum(
                    min_ranks, _sliding_min(ranks, self.longest_token)
                )
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)), ranks
            )
            symbols[merge_idx] = self.merged_ids.take(ranks.take(merge_idx))
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols.take(active_idx)
            word_idx = word_idx.take(active_idx)
            ranks = ranks.take(active_idx)
            stale_idx = np.flatnonzero(ranks < 0)
        word_idx = np.concatenate(done_word_idx)
        token_ids = np.concatenate(done_symbols)[np.argsort(word_idx, kind="stable")]
        return list_array(token_ids, lengths_to_offsets(np.bincount(word_idx)))

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the byte spans of added tokens such as ``<|endoftext|>``, preferring the longest match."""
        if not self.added_ids:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added_ids, key=len, reverse=True)))
        )
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(data, start, end)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without adding BOS or EOS tokens. Texts must not be null."""
        data, offsets = get_bytes_and_offsets(texts)
        added_spans = self._added_spans(data, offsets)
        text_boundaries = np.zeros(len(data) + 1, bool)
        text_boundaries[offsets] = text_boundaries[
            np.array(added_spans, np.int64).ravel()
        ] = True
        piece_boundaries = find_piece_boundaries(data, text_boundaries)
        for start, end in added_spans:
            piece_boundaries[start + 1 : end] = False
        piece_offsets = np.flatnonzero(piece_boundaries)

        pieces = binary_array(data, piece_offsets).dictionary_encode()
        word_token_ids = self._merge(pieces.dictionary)
        if added_spans:
            added_idx = pc.index_in(
                pieces.dictionary, pa.array(list(self.added_ids), pa.binary())
            )
            added_token_ids = pa.array(
                [[token_id] for token_id in self.added_ids.values()],
                word_token_ids.type,
            )
            word_token_ids = pc.coalesce(
                added_token_ids.take(added_idx), word_token_ids
            )
        ids = word_token_ids.take(pieces.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self.token_bytes))
        data, token_offsets = get_bytes_and_offsets(
            self.token_bytes.take(ids[is_known])
        )
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        row_offsets -= np.searchsorted(np.flatnonzero(~is_known), row_offsets)
        texts = binary_array(data, token_offsets[row_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
