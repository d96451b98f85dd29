"""Vectorized text processing: represent batches of documents as NumPy arrays to avoid per-word Python loops."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from latewatch.llm.arrays import ODD_MULTIPLIER, mix64, shifted

_SEPARATOR, _IN_WORD, _OWN_WORD = range(3)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Map `func` over all characters using a lookup table, calling it only once per distinct character."""
    distinct_codes = [*range(128), *np.unique(codes[codes >= 128]).tolist()]
    table = np.zeros(distinct_codes[-1] + 1, dtype)
    table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return table.take(codes)


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return (
            _IN_WORD if unicodedata.category(character).startswith("M") else _SEPARATOR
        )
    return _OWN_WORD if unicodedata.east_asian_width(character) == "W" else _IN_WORD


class SpanHasher:
    """Polynomial hash of any span of a sequence in constant time. Equal spans hash equally across sequences."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, ODD_MULTIPLIER))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64, copy=False) * self._powers[:-1], out=self._sums[1:]
        )
        self._rewind = np.uint64(pow(int(self._powers[-1]), -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._rewind
        )


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, in reading order. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def shingles(self, width: int) -> "Words":
        """Hash every n-gram of `width` words. A shorter, non-empty text yields one shingle of all its words."""
        text_ids = self.owners()
        starts = np.arange(len(self.hashes))
        ends = np.minimum(starts + width, self.bounds[1:][text_ids])
        starts = np.flatnonzero(
            (ends - starts == width) | (starts == self.bounds[text_ids])
        )
        return Words(
            SpanHasher(self.hashes)(starts, ends[starts]),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class TextBlock:
    """Concatenated code points of a batch of newline-terminated texts. Text `i` starts at `bounds[i]`."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "TextBlock":
        return cls(
            code_points("\n".join([*texts, ""])),
            np.cumsum([0, *(len(text) + 1 for text in texts)]),
        )

    def texts(self) -> list[str]:
        joined = self.codes.astype(np.uint32).tobytes().decode("utf-32-le")
        return [
            joined[start : end - 1]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]

    def lower(self) -> "TextBlock":
        """Lowercase the texts, preserving character offsets."""
        return TextBlock(
            map_characters(self.codes, lambda char: ord(char.lower()[0]), np.int64),
            self.bounds,
        )

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets. A word is an alphanumeric run or a single East Asian character."""
        char_classes = map_characters(self.codes, _classify_character)
        in_word = char_classes == _IN_WORD
        standalone = char_classes == _OWN_WORD
        starts = np.flatnonzero(standalone | in_word & ~shifted(in_word, 1))
        return starts, np.flatnonzero(standalone | in_word & ~shifted(in_word, -1)) + 1

    def words(self) -> Words:
        starts, ends = self.word_spans()
        return Words(
            SpanHasher(self.codes)(starts, ends), np.searchsorted(starts, self.bounds)
        )


def tokenize_words(texts: Sequence[str]) -> Words:
    """Tokenize `texts` into hashed words, ignoring case, punctuation and whitespace."""
    return TextBlock.of(texts).lower().words()
