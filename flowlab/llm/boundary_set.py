"""The ends of a text's lines as a compressed set that finds the k-th end directly."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

# Positions that one container covers.
CONTAINER = 1 << 16
# Bytes of a bitmap over one container.
BITMAP_BYTES = CONTAINER // 8


class _Array:
    """Few positions: a sorted list."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.positions[rank])


class _Bitmap:
    """Many scattered positions: one bit for each possible position, and counts up to each word of 64 bits."""

    def __init__(self, positions: np.ndarray):
        bits = np.zeros(CONTAINER, dtype=np.uint8)
        bits[positions] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.upto, rank, side="right"))
        before = int(self.upto[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - before])


class _Runs:
    """Stretches of consecutive positions: where each begins and how many positions precede it."""

    def __init__(self, positions: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = positions[firsts].astype(np.uint16), firsts

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def _container(positions: np.ndarray) -> _Array | _Bitmap | _Runs:
    """The smallest form for sorted positions below CONTAINER."""
    firsts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(positions), BITMAP_BYTES):
        return _Runs(positions, firsts)
    return _Array(positions) if 2 * len(positions) <= BITMAP_BYTES else _Bitmap(positions)


class BoundarySet:
    """Positions in ascending order, in containers with the number of positions up to the end of each."""

    def __init__(self):
        self.bases: list[int] = []
        self.containers: list[_Array | _Bitmap | _Runs] = []
        self.upto: list[int] = []

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    def add(self, base: int, positions: np.ndarray) -> None:
        """Add sorted positions, counted from `base`; bases must ascend by at least CONTAINER."""
        if len(positions):
            self.upto.append(len(self) + len(positions))
            self.bases.append(base)
            self.containers.append(_container(positions))

    def select(self, rank: int) -> int:
        """The position that has `rank` smaller ones."""
        at = bisect_right(self.upto, rank)
        return self.bases[at] + self.containers[at].select(rank - (self.upto[at - 1] if at else 0))


def line_ends(text: str) -> BoundarySet:
    """The last character of each line: its line feed, or the end of the text."""
    ends = BoundarySet()
    for base in range(0, len(text), CONTAINER):
        codes = np.frombuffer(text[base:base + CONTAINER].encode("utf-32-le"), dtype=np.uint32)
        found = codes == 10
        if base + len(codes) == len(text):
            found[-1] = True
        ends.add(base, np.flatnonzero(found))
    return ends
