"""Splitting and hashing the words of many texts at once with numpy.

Texts arrive as Arrow string columns.  They are handled in pieces of a few
megabytes, so that temporary arrays stay small whatever the batch holds; a
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Anything but ASCII white space belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII digits, lower-case letters and every non-ASCII character belong to a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of consecutive rows, of about ``most`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


class Words:
    """The lower-cased words of some texts: where they lie and which text each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE):
        self.data = LOWER[data]
        self.inside = inside = member[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)  # word range of each text

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    @classmethod
    def of_runs(cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> Words:
        """Words given by where they begin and end; ``inside`` marks their bytes."""
        words = cls.__new__(cls)
        words.data, words.inside, words.starts, words.ends = data, inside, starts, ends
        words.bounds = np.searchsorted(starts, offsets)
        return words

    def hashes(self, *leading: int) -> list[np.ndarray]:
        """64-bit hash of each word, then of its first n bytes for every n in ``leading``."""
        if not len(self.starts):
            return [np.zeros(0, np.uint64)] * (1 + len(leading))
        lengths = self.ends - self.starts
        at = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(at, lengths)
        values = (self.data[self.inside].astype(np.uint64) + np.uint64(1)) * _odd(int(lengths.max()))[place]
        return [np.add.reduceat(values, at)] + [np.add.reduceat(np.where(place < n, values, np.uint64(0)), at)
                                                for n in leading]


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int) -> np.ndarray:
    """The same odd multiplier for the same place in any word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def joined(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash of each run of ``width`` words that lie ``step`` apart."""
    n = max(0, len(hashes) - (width - 1) * step)
    out = np.zeros(n, np.uint64)
    for k, odd in enumerate(_odd(width + 1)[1:]):
        out += hashes[k * step:k * step + n] * (odd + np.uint64(2 * step))
    return mix(out)


#: Blank, letter, digit or another sign, for the bytes of plain texts; 9 marks all that isn't plain.
KINDS = np.full(256, 9, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[33:127] = 3
KINDS[48:58] = 2
KINDS[65:91] = KINDS[97:123] = KINDS[128:192] = KINDS[0xC3] = 1
KINDS[[39, 60]] = 9  # quotes begin contractions, angle brackets may begin a special token


def odd_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold more than ASCII signs and the accented letters of Latin-1."""
    second = data[1:]
    sign = (data[:-1] == 0xC3) & ((second == 0x97) | (second == 0xB7))
    at = np.concatenate([np.flatnonzero(KINDS[data] == 9), np.flatnonzero(sign)])
    odd = np.zeros(len(offsets) - 1, bool)
    odd[np.searchsorted(offsets, at, "right") - 1] = True
    return odd


class IdCache:
    """Token ids of words met before, in arrays ordered by the words' hashes."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def ids(self, words: Words, learn) -> list[np.ndarray]:
        """Ids of each text; ``learn`` gets a list of new words and returns their ids in one row and the number of each."""
        if not len(words.starts):
            return [self.flat[:0]] * (len(words.bounds) - 1)
        if len(self.keys) > self.most:
            self.clear()
        keys = mix(words.hashes()[0])
        order = np.argsort(keys)
        fresh = np.concatenate([[True], np.diff(keys[order]) != 0])
        own, first = keys[order][fresh], order[fresh]
        place = np.searchsorted(self.keys, own)
        new = np.ones(len(own), bool) if not len(self.keys) else self.keys[np.minimum(place, len(self.keys) - 1)] != own
        if new.any():
            raw = words.data.tobytes()
            ids, sizes = learn([raw[a:b] for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
            starts = np.cumsum(sizes) - sizes + len(self.flat)
            self.flat = np.concatenate([self.flat, np.asarray(ids, np.uint32)])
            self.keys, self.starts, self.sizes = (np.insert(a, place[new], b) for a, b in (
                (self.keys, own[new]), (self.starts, starts), (self.sizes, sizes)))
            place = np.searchsorted(self.keys, own)
        found = np.empty(len(keys), np.int64)
        found[order] = place[np.cumsum(fresh) - 1]
        starts, sizes = self.starts[found], self.sizes[found]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        all_ids = self.flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return np.split(all_ids, ends[words.bounds[1:-1]])
