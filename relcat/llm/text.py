"""Text as numpy arrays: characters, words and lines of many texts at once.

Tasks hand over a batch of texts; everything below works on one array of character codes for
the whole batch, so no Python loop runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

BLOCK_CHARS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts (null read as empty) of about ``limit`` characters, with the
    index of their first text. A longer text is a run of its own and stays whole."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def char_codes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the len(texts) + 1 offsets that separate them."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"), bounds


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For the first 65,536 code points: whether it is a letter or digit, and its lower case."""
    chars = [chr(i) for i in range(1 << 16)]
    word = np.fromiter(map(str.isalnum, chars), bool, 1 << 16)
    lower = np.fromiter((ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars), np.uint32, 1 << 16)
    return word, lower


def lower_codes(codes: np.ndarray) -> np.ndarray:
    """Code points in lower case, one for one."""
    low = _tables()[1][codes & 0xFFFF]
    return np.where(codes < 1 << 16, low, codes) if codes.size and codes.max() >= 1 << 16 else low


def word_spans(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end offset of every run of letters and digits; no run crosses a text's end."""
    is_word = np.zeros(codes.size + 2, bool)
    is_word[1:-1] = _tables()[0][codes & 0xFFFF] | (codes >= 1 << 16)
    edge = is_word[1:] != is_word[:-1]
    joined = bounds[1:-1][is_word[bounds[1:-1]] & is_word[bounds[1:-1] + 1]]
    starts, ends = np.flatnonzero(edge & is_word[1:]), np.flatnonzero(edge & is_word[:-1])
    if joined.size:  # one text ends and the next begins inside a run
        joined = np.unique(joined)
        starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
    return starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, in place of their own values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _BASE
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of one code array; equal text gives equal hashes everywhere."""

    def __init__(self, codes: np.ndarray):
        n = codes.size
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        inverse = np.full(n + 1, pow(int(_BASE), -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self._inverse = np.multiply.accumulate(inverse)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def words_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """Starts and ends of the words of all texts, the number of words before each text, and the
    hasher of their lower-case characters."""
    codes, bounds = char_codes(texts)
    starts, ends = word_spans(codes, bounds)
    return starts, ends, np.searchsorted(starts, bounds), SpanHasher(lower_codes(codes))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the consecutive segments that ``bounds`` separates; an empty segment gives 0."""
    sums = np.zeros((values.shape[0] + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
