"""Counts over the surface of whole texts: words, signs, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm._text import NEWLINE, SPACE, repeated_windows, row_sums, runs, text_bytes

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[0x41:0x5B] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[0x30:0x3A] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0x100)]] = True  # a letter beyond ASCII counts by its first byte
INNER_BYTE = np.zeros(256, dtype=bool)
INNER_BYTE[0x80:0xC0] = True  # of a character of several bytes, all but the first


def distinct_in_row(codes: np.ndarray, rows: np.ndarray, total: int) -> np.ndarray:
    """How many different codes each row has."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    pairs = np.unique(owner * np.int64(max(total, 1)) + codes)
    return np.bincount(pairs // max(total, 1), minlength=len(rows) - 1)


def surface_counts(texts: pa.Array, window: int = 5) -> dict[str, np.ndarray]:
    """One array for each count, with an entry for each text; a text without words has zeros.

    ``repeat_words`` are words in windows of ``window`` words that the text has twice or more, ``dup_lines``
    lines with a word that equal an earlier line.
    """
    data, bounds = text_bytes(texts)
    words, lines = runs(texts, SPACE), runs(texts, NEWLINE)
    filled = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[lines.codes]
    line_rows = np.concatenate([[0], np.cumsum(filled)])[lines.rows]
    line_codes = lines.codes[filled]
    return {
        "words": words.counts,
        "word_chars": row_sums(~(SPACE | INNER_BYTE)[data], bounds),
        "symbols": row_sums(SYMBOLS[data], bounds),
        "upper": row_sums(UPPER[data], bounds),
        "digits": row_sums(DIGIT[data], bounds),
        "letters": row_sums(LETTER[data], bounds),
        "lines": np.diff(line_rows),
        "dup_lines": np.diff(line_rows) - distinct_in_row(line_codes, line_rows, len(lines.values)),
        "distinct_words": distinct_in_row(words.codes, words.rows, len(words.values)),
        "repeat_words": row_sums(repeated_windows(words.codes, words.rows, window), words.rows),
    }
