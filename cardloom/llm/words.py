"""The words of a few texts as arrays, for the steps that run inside tasks."""

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables that turn every byte between words into a space.
# Words as they stand between ASCII white space:
VERBATIM = bytes(
    _SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
)
# Runs of digits, lower-cased A to Z, and anything beyond ASCII:
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Full stops, question marks and exclamation marks beyond ASCII.
_FULL_STOPS = "。！？؟।"


class TokenizedTexts:
    """All words of some UTF-8 texts, numbered through from the first text to the last.

    `starts` and `ends` locate each word in `folded`, which is the translated texts side by side.
    `text_starts` locates the texts there, and `bounds` holds the number of each text's first word;
    both have a closing entry.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes):
        # The padding lets `hashes` read eight bytes at any position.
        self.joined = b" ".join([b"", *texts, b" " * 8])
        self.folded = self.joined.translate(alphabet)
        in_word = np.frombuffer(self.folded, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long = np.flatnonzero(lengths > 8)
        pieces = (lengths[long] - 1) // 8
        word = np.repeat(long, pieces)
        offset = 8 * concat_ranges(np.ones_like(pieces), pieces)
        rest = self._eight_bytes(self.starts[word] + offset, lengths[word] - offset)
        np.add.at(hashes, word, mix64(mix64(rest) + offset.astype(np.uint64)))
        return hashes

    def phrase(self, first: int, count: int) -> bytes:
        """`count` words from word `first` on, joined by single spaces."""
        return b" ".join(
            self.folded[self.starts[first] : self.ends[first + count - 1]].split()
        )

    def window_starts(self, length: int) -> np.ndarray:
        """The words from which `length` words lie within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def byte_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in its own text each run of words begins and ends; the end is exclusive."""
        origin = self.text_starts[self.text_of[first]]
        return self.starts[first] - origin, self.ends[last] - origin

    def _eight_bytes(self, positions: np.ndarray, available: np.ndarray) -> np.ndarray:
        everywhere = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return everywhere[positions] & _LOW_BYTE_MASKS[np.minimum(available, 8)]


def normalize_non_ascii(texts: Sequence[bytes]) -> list[bytes]:
    """Beyond ASCII, lower-case the letters, write full stops as `.`, and blank all other signs.

    Every character keeps its number of bytes, so positions hold for the given texts too.
    """
    fold = cache(_normalize_character)
    character = re.compile(rb"[\xc0-\xff][\x80-\xbf]{1,3}")
    return [
        text if text.isascii() else character.sub(lambda m: fold(m[0]), text)
        for text in texts
    ]


def _normalize_character(encoded: bytes) -> bytes:
    character = encoded.decode(errors="replace")[0]
    if not unicodedata.category(character).startswith(("L", "M", "N")):
        return (b"." if character in _FULL_STOPS else b"").ljust(len(encoded))
    lowered = character.lower().encode()
    return lowered if len(lowered) == len(encoded) else encoded


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every `length` consecutive values, by combining halves that may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive word hashes."""
    return rolling_reduce(hashes, length, lambda left, right: mix64(left) + right)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from `starts[i]` on, for each `i` in turn."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last index of each stretch in which none of the `keys` changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    cuts = np.flatnonzero(changes)
    return cuts[:-1], cuts[1:] - 1


def consecutive(numbers: np.ndarray) -> np.ndarray:
    """A key for `runs` that stays the same while `numbers` count up by one."""
    return numbers - np.arange(len(numbers))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the intervals; ends are exclusive."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0
