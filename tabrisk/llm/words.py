"""Tokenize a batch of texts into lowercase words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabrisk.llm.arrays import binary_array, lengths_to_offsets

WHITE_SPACE = string.whitespace
NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Lowercase ASCII letters and split on the ASCII ``separators``. Other characters are unchanged."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode("ascii"),
        (string.ascii_lowercase + " " * len(separators)).encode("ascii"),
    )
    joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    word_mask = data != ord(" ")
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = (
        binary_array(data[word_mask], lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )
