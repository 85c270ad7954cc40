"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.RandomState(20).randint(1, 2**62, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 20
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for `size` byte positions."""
    global _powers, _inverses
    if len(_powers) < size:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is an empty one."""
    return (text or "").encode("utf-8", "surrogatepass")


def text_blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Split a list of texts into runs [first, end) of about a megabyte; a longer text is a run of its own."""
    first = size = 0
    for position, text in enumerate(texts):
        if size and size + len(text) > _BLOCK_BYTES:
            yield first, position
            first, size = position, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class TextBlock:
    """Several texts as one byte array, with the places of their words and lines and hashes of any span.

    A word is a run of bytes other than ASCII white space; a line ends at a line feed or with its text.
    `lower` folds A-Z to a-z first.  Text i owns words word_at[i]:word_at[i + 1] and lines likewise.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        joined = b"\n".join([b"", *texts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        self._powers, self._inverses = _power_tables(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * self._powers[: len(self.data)], out=self._sums[1:])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        edges = np.flatnonzero(np.diff(_SPACE[self.data])) + 1
        self.word_starts, self.word_ends = edges[::2], edges[1::2]
        self.word_at = np.searchsorted(self.word_starts, self.text_starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each span; equal bytes have equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and where each text's lines begin."""
        ends = np.flatnonzero(self.data == 10)
        starts, ends = ends[:-1] + 1, ends[1:]
        return starts, ends, np.searchsorted(starts, self.text_starts)

    def count(self, of_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many bytes of each span are marked in a table of 256 flags."""
        total = np.concatenate([[0], np.cumsum(of_bytes[self.data])])
        return total[ends] - total[starts]


def hash_words(texts: Sequence[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start."""
    block = TextBlock(texts, lower)
    return block.hashes(block.word_starts, block.word_ends), block.word_at


def byte_flags(characters: bytes) -> np.ndarray:
    """A table of 256 flags that marks the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[list(characters)] = True
    return flags


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words; a shorter sequence is one shingle as a whole."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    combined = hashes[: len(hashes) - width + 1].copy()
    for step in range(1, width):
        combined = mix(combined) + hashes[step : len(hashes) - width + 1 + step]
    return mix(combined)
