"""Text statistics for quality scoring. Words are delimited by ASCII whitespace."""

import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np

REPEAT_WINDOW = 5

_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


class TextCounts(NamedTuple):
    """Per-text counts used by the quality operators.

    Attributes:
        word_chars: code points in words.
        n_symbols: occurrences of the characters `#*$%&|<>`.
        n_dup_lines: non-blank lines that duplicate an earlier line.
        n_repeat_words: words covered by a repeated 5-gram, including its first occurrence.
        n_lines: non-blank lines.
        n_echo_words: words identical to the preceding word.
        n_capitals, n_digits, n_punctuation: ASCII uppercase letters, digits and punctuation, respectively.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_echo_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def compute_text_counts(text: bytes) -> TextCounts:
    """Compute the counts over an entire UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_SPACE_AND_CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_echo_words=sum(map(operator.eq, words, words[1:])),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_punctuation=count_bytes(string.punctuation.encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    occurrences = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    gaps = np.diff(np.flatnonzero(occurrences > 1))
    return REPEAT_WINDOW + int(np.minimum(gaps, REPEAT_WINDOW).sum())
