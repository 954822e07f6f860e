r"""Pre-tokenization for byte-level BPE: split UTF-8 bytes into pieces that merges cannot cross.

The pieces are the matches of the standard GPT-2 pattern, computed with vectorized operations over a batch:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UTF8_WIDTH_STARTS = (0, 0x80, 0x800, 0x10000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_char_class_table(code_points: np.ndarray) -> np.ndarray:
    """Build a character class lookup table for ``code_points``, indexed by code point.

    Uses the tokenizers library's own regex engine, because engines differ in their Unicode version.
    """
    characters = "".join(map(chr, code_points.tolist()))
    table = np.full(max(code_points.max() + 1, 256), _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        table[
            _code_points(
                normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return table


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _code_points(data[non_ascii].tobytes().decode())
    table = _build_char_class_table(
        np.concatenate([np.arange(0x80), np.flatnonzero(np.bincount(code_points))])
    )
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    char_classes[non_ascii] = np.repeat(
        table[code_points], np.searchsorted(_UTF8_WIDTH_STARTS, code_points, "right")
    )
    return char_classes


def find_piece_boundaries(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return a boolean mask of piece boundaries in ``data``, given the equivalent mask of text boundaries."""
    char_classes = _classify_bytes(data)
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. A plain space becomes the prefix of the next piece.
    is_whitespace = char_classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~text_boundaries[1:-1]
    )
    boundaries[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    boundaries[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries
