"""Induced sorting of suffixes with a queue that moves to disk when it outgrows memory.

A suffix is its first byte in front of a shorter suffix.  If the shorter ones are
sorted, taking their preceding bytes in that order and dealing them out by byte sorts
the longer ones.  The queue carries a tuple for each suffix: its first byte, its piece
and how many bytes it shares with the suffix before it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import chain

import numpy as np

HELD = 1 << 21  # tuples in memory; more go to a file that has no name and ends with the task
TUPLE = np.dtype([("byte", np.uint8), ("piece", np.int32), ("common", np.int16)])
_MOST = np.iinfo(np.int16).max - 1


class SuffixQueue:
    """Gives tuples back by byte and, within a byte, in the order in which they came."""

    def __init__(self) -> None:
        self._waiting: list[np.ndarray] = []
        self._count = 0
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []

    def push(self, tuples: np.ndarray) -> None:
        self._waiting.append(tuples)
        self._count += len(tuples)
        if self._count > HELD:
            run = self._sorted()
            file = tempfile.TemporaryFile()
            run.tofile(file)
            file.flush()
            self._runs.append((np.memmap(file, TUPLE, "r"), np.searchsorted(run["byte"], np.arange(257))))

    def _sorted(self) -> np.ndarray:
        tuples = np.concatenate(self._waiting) if self._waiting else np.empty(0, TUPLE)
        self._waiting, self._count = [], 0
        return tuples[np.argsort(tuples["byte"], kind="stable")]

    def drain(self) -> Iterator[np.ndarray]:
        """All tuples in order, in blocks."""
        last = self._sorted()
        if not self._runs:
            yield last
            return
        runs = [*self._runs, (last, np.searchsorted(last["byte"], np.arange(257)))]
        for byte in range(256):
            for run, bounds in runs:
                for start in range(bounds[byte], bounds[byte + 1], HELD):
                    yield np.array(run[start : min(start + HELD, bounds[byte + 1])])


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least of values[first..last] for each pair; _MOST for empty ranges."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    width = last - first + 1
    level = np.frexp(np.maximum(width, 1))[1] - 1
    found = np.full(len(first), _MOST, dtype=np.int16)
    for k, minima in enumerate(levels):
        at = np.flatnonzero((level == k) & (width > 0))
        found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << k) + 1])
    return found


def _induced(block: np.ndarray, going: np.ndarray, byte: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Tuples of the suffixes that are one byte longer than those of ``block``.

    ``going`` gives the places in the block that have a byte before them, ``byte`` that
    byte, and ``low`` for each byte what is common since its last tuple (-1: none yet)."""
    by_byte = np.argsort(byte, kind="stable")
    place, sorted_bytes = going[by_byte], byte[by_byte]
    opens = np.ones(len(place), dtype=bool)
    opens[1:] = sorted_bytes[1:] != sorted_bytes[:-1]
    since = np.zeros(len(place), dtype=np.int64)
    since[1:] = place[:-1] + 1
    since[opens] = 0
    common = _range_minima(block["common"], since, place)
    common[opens] = np.minimum(common[opens], low[sorted_bytes[opens]])
    closes = np.append(opens[1:], True)[: len(place)]
    np.minimum(low, block["common"].min(initial=_MOST), out=low)
    ends = place[closes]
    low[sorted_bytes[closes]] = _range_minima(block["common"], ends + 1, np.full(len(ends), len(block) - 1))
    longer = np.empty(len(going), TUPLE)
    longer["byte"], longer["piece"] = byte, block["piece"][going]
    longer["common"][by_byte] = common + 1
    return longer


def repeated_windows(text: np.ndarray, begins: np.ndarray, anchors: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, place in the piece) of each string of ``length`` bytes that another piece holds too.

    ``text`` holds the pieces; piece i runs from begins[i] to ends[i] and is lined up
    with the others at anchors[i].  Only strings that start at or before the anchor
    and at the same distance from it are compared."""
    if not len(begins):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    reach = ends - anchors
    by_reach = np.argsort(-reach, kind="stable")
    starts_at = np.searchsorted(-reach[by_reach], -np.arange(reach.max() + 2))
    order, pieces, places = SuffixQueue(), [], []
    last = -int((anchors - begins).max())
    for step in range(int(reach.max()) - 1, last - 2, -1):
        longer, low, previous = SuffixQueue(), np.full(256, -1, dtype=np.int16), np.empty(0, TUPLE)
        # A piece that ends here continues the empty suffix, which comes before all others.
        empty = np.zeros(starts_at[step] - starts_at[step + 1] if step >= 0 else 0, TUPLE)
        empty["piece"] = by_reach[starts_at[step + 1] : starts_at[step]] if step >= 0 else []
        for block in chain([empty], order.drain()):
            if not len(block):
                continue
            if step < 0:
                _note(previous, block, step + 1, length, anchors - begins, pieces, places)
                previous = block[-1:]
            at = anchors[block["piece"]] + step
            going = np.flatnonzero(at >= begins[block["piece"]])
            longer.push(_induced(block, going, text[at[going]], low))
        order = longer
    return np.concatenate(pieces), np.concatenate(places)


def _note(previous: np.ndarray, block: np.ndarray, step: int, length: int, offsets: np.ndarray, pieces: list, places: list) -> None:
    """Add the suffixes ``step`` bytes from their anchors that share ``length`` bytes with a neighbour."""
    near = np.concatenate([previous, block])
    alike = near["common"] >= length
    if len(previous):
        alike[0] = False
    alike[:-1] |= alike[1:]
    found = near["piece"][alike].astype(np.int64)
    pieces.append(found)
    places.append(offsets[found] + step)
