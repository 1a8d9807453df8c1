"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least four periods and six words, and that no neighbouring word
continues.  Runs are found on a grammar of the text: pairs of neighbouring
symbols that occur more than once are replaced by a new symbol, round by round,
until no pair repeats; a balanced tree joins what is left.  Every run crosses
the middle of exactly one smallest symbol that holds it whole.  So only runs
across the middle of each symbol are looked for, once per symbol, copied to
every place where the symbol stands, and merged where they overlap.

Words are what lies between ASCII white space; upper and lower case differ.
Null and empty texts have no runs.  Rows are independent of each other: repeated
rows give repeated results, other columns stay as they are, and columns of the
result whose names are taken get an underscore.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.tables import unused, with_columns
from glowgrid.llm.text import Words, mix, pieces

LEAST_PERIODS = 4
SHORTEST = 6
#: Comparisons held in memory at once.
CHUNK = 1 << 20


def repeated_pairs(ids: np.ndarray):
    """Replace repeated pairs of symbols until none is left.

    ``ids`` are word numbers that no two texts share, so pairs across texts never
    repeat.  Yields start, middle and end of every replaced pair with the number
    of its new symbol; the last item has the starts of the symbols that remain.
    A pair that doesn't repeat now never will, since later symbols hold today's:
    such places are closed, and symbols between closed places are left alone.
    """
    remain = np.ones(len(ids), bool)
    symbols, starts, ends = ids.astype(np.int64), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    often = np.bincount(ids)[ids] > 1
    open_ = often & np.append(often[1:], False)
    fresh = len(ids)
    while True:
        at = np.flatnonzero(open_)
        _, pair, counts = np.unique(symbols[at] << 32 | symbols[np.minimum(at + 1, len(symbols) - 1)], return_inverse=True, return_counts=True)
        open_[at] = twice = counts[pair] > 1
        at, pair = at[twice], pair[twice]
        if not len(at):
            break
        # in "a a a a" every second pair counts
        again = np.concatenate([[False], (np.diff(at) == 1) & (pair[1:] == pair[:-1])])
        order = np.arange(len(at))
        use = (order - np.maximum.accumulate(np.where(again, 0, order))) % 2 == 0
        counts = np.bincount(pair[use], minlength=len(counts))[pair]
        # the more frequent of two overlapping pairs wins, then an arbitrary but fixed one
        weight = np.zeros(len(symbols) + 2, np.int64)
        weight[at + 1] = np.where(use & (counts > 1), counts << 32 | (pair * 0x9E3779B1 & 0xFFFFFFFF), 0)
        won = (weight[at + 1] > weight[at]) & (weight[at + 1] > weight[at + 2])
        at, pair = at[won], pair[won]
        won = np.bincount(pair)[pair] > 1 if len(at) else won[:0]
        at, pair = at[won], pair[won]
        if not len(at):
            break
        _, new = np.unique(pair, return_inverse=True)
        yield starts[at], ends[at], ends[at + 1], new
        remain[ends[at]] = False
        symbols[at] = fresh + new
        fresh += int(new.max()) + 1
        ends[at], open_[at] = ends[at + 1], open_[at + 1]
        stay = open_.copy()
        stay[1:] |= open_[:-1]
        stay[at + 1] = False
        symbols, starts, ends, open_ = symbols[stay], starts[stay], ends[stay], open_[stay]
    yield np.flatnonzero(remain), None, None, None


def joined_up(starts: np.ndarray, bounds: np.ndarray):
    """Nodes of a balanced tree over the symbols of each text (``bounds`` are the texts' word offsets)."""
    text = np.searchsorted(bounds, starts, "right") - 1
    first = np.searchsorted(starts, bounds)
    place, size = np.arange(len(starts)) - first[text], np.diff(first)[text]
    half, most = 1, int(size.max()) if len(size) else 0
    ends = np.append(starts, bounds[-1])
    while half < most:
        at = np.flatnonzero((place % (2 * half) == 0) & (place + half < size))
        last = np.minimum(place[at] + 2 * half, size[at]) + at - place[at]
        yield starts[at], starts[at + half], np.where(last == first[text[at] + 1], bounds[text[at] + 1], ends[last])
        half *= 2


def _equal(ids: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on (backwards for step -1) equal those from ``b`` on, at most ``most``."""
    found, open_, width = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 8
    while len(open_):
        stay = []
        for part in np.array_split(open_, len(open_) * width // CHUNK + 1):
            ahead = found[part, None] + np.arange(width)
            within = ahead < most[part, None]
            ahead = np.where(within, ahead, 0) * step
            same = (ids[a[part, None] + ahead] == ids[b[part, None] + ahead]) & within
            whole = same.all(1)
            found[part] += np.where(whole, width, same.argmin(1))
            stay.append(part[whole])
        open_, width = np.concatenate(stay), min(2 * width, CHUNK)
    return found


def _candidates(ids: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """Periods that a run across each node's middle may have: node, period, and on which side two periods lie."""
    out = []
    for right, room in ((True, high - middle), (False, middle - low)):
        most = np.minimum((high - low) // LEAST_PERIODS, room // 2)
        done = np.concatenate([[0], np.cumsum(most)])
        begin = 0
        while begin < len(most):
            stop = max(begin + 1, int(np.searchsorted(done, done[begin] + CHUNK, "right")) - 1)
            node = np.repeat(np.arange(begin, stop), most[begin:stop])
            q = np.arange(1, len(node) + 1) - (done[node] - done[begin])
            m = middle[node]
            for near, far in ((lambda: m, lambda: m + q), (lambda: m - 1, lambda: m - 1 + q), (lambda: m + q - 1, lambda: m + 2 * q - 1)) \
                    if right else ((lambda: m, lambda: m - q), (lambda: m - 1, lambda: m - 1 - q), (lambda: m - q, lambda: m - 2 * q)):
                same = ids[near()] == ids[far()]
                node, q, m = node[same], q[same], m[same]
            out.append((node, q, np.full(len(q), right)))
            begin = stop
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3


def crossing(ids: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """Runs across the middle of each node, as far as they lie in it: node, start, end and period."""
    big = np.flatnonzero(high - low >= SHORTEST)
    low, middle, high = low[big], middle[big], high[big]
    node, q, right = _candidates(ids, low, middle, high)
    group = node * 2 + right
    order = np.lexsort((q, group))
    node, q, right, group = node[order], q[order], right[order], group[order]
    out = []
    while len(node):  # the smallest open period of each node and side
        first = np.concatenate([[True], group[1:] != group[:-1]])
        n, p, side = node[first], q[first], right[first]
        anchor = np.where(side, middle[n], middle[n] - p)
        end = anchor + p + _equal(ids, anchor, anchor + p, high[n] - anchor - p, 1)
        start = anchor - _equal(ids, anchor - 1, anchor + p - 1, anchor - low[n], -1)
        run = end - start >= np.maximum(SHORTEST, LEAST_PERIODS * p)
        out.append((big[n[run]], start[run], end[run], p[run]))
        # within a found run its multiples are no smallest periods
        mine = np.cumsum(first) - 1
        reach = np.where(side, end - middle[n], middle[n] - start)
        left = ~first & ~((q % p[mine] == 0) & (reach[mine] >= q))
        node, q, right, group = node[left], q[left], right[left], group[left]
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray):
    """Each run once, from its overlapping parts; ordered by text, start and period."""
    order = np.lexsort((-end, start, period, text))
    text, start, end, period = text[order], start[order], end[order], period[order]
    key = np.concatenate([[True], (text[1:] != text[:-1]) | (period[1:] != period[:-1])])[:len(text)]
    # ends only grow within one text and period once those of earlier groups lie below all of them
    shift = np.cumsum(key) * (int(end.max()) + 1 if len(end) else 1)
    reach = np.maximum.accumulate(end + shift)
    new = key.copy()
    new[1:] |= start[1:] + shift[1:] + period[1:] > reach[:-1]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(new)) - 1 if len(at) else at
    text, start, end, period = text[at], start[at], (reach - shift)[last], period[at]
    order = np.lexsort((period, start, text))
    return text[order], start[order], end[order], period[order]


def find_runs(ids: np.ndarray, bounds: np.ndarray):
    """Text, start, end and period of every run; ``bounds`` are the texts' word offsets in ``ids``."""
    found = []
    for starts, middles, ends, symbol in repeated_pairs(ids):
        if symbol is None:
            for low, middle, high in joined_up(starts, bounds):
                found.append(crossing(ids, low, middle, high)[1:])
            continue
        _, own, counts = np.unique(symbol, return_index=True, return_counts=True)
        node, start, end, period = crossing(ids, starts[own], middles[own], ends[own])
        if len(node):  # from the symbol's first place to all of its places
            order = np.argsort(symbol, kind="stable")
            times = counts[node]
            k = np.repeat(np.arange(len(node)), times)
            place = order[(np.cumsum(counts) - counts)[node[k]] + np.arange(len(k)) - np.repeat(np.cumsum(times) - times, times)]
            shift = starts[place] - starts[own][node[k]]
            found.append((start[k] + shift, end[k] + shift, period[k]))
    start, end, period = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    text, start, end, period = _merged(np.searchsorted(bounds, start, "right") - 1, start, end, period)
    keep = ~_multiples(start, end, period)
    return text[keep], start[keep], end[keep], period[keep]


def _multiples(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which runs lie in one whose period divides theirs, so that theirs isn't the smallest."""
    order = np.lexsort((start, period))
    periods, cuts = np.unique(period[order], return_index=True)
    of = dict(zip(periods.tolist(), np.split(order, cuts[1:])))
    found = np.zeros(len(start), bool)
    for q in periods.tolist():
        for p in periods[(periods < q) & (q % periods == 0)].tolist():
            # runs of one period are in the same order by start and by end
            last = np.searchsorted(start[of[p]], start[of[q]], "right") - 1
            found[of[q]] |= (last >= 0) & (end[of[p]][last] >= end[of[q]])
    return found


def _without_repeats(words: Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[bytes]:
    """The words of each text joined by blanks, without what runs repeat after their first period."""
    inside = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(inside, start + period, 1)
    np.add.at(inside, end, -1)
    kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    edge = np.searchsorted(kept, words.bounds)
    size = words.ends[kept] - words.starts[kept] + 1  # with the sign behind the word, which becomes a blank
    size[edge[1:][edge[1:] > edge[:-1]] - 1] -= 1
    ends = np.concatenate([[0], np.cumsum(size)])
    data = np.append(words.data, np.uint8(32))
    data = data[np.arange(ends[-1]) + np.repeat(words.starts[kept] - ends[:-1], size)]
    data[(data < 33) & ((data == 32) | (data > 8) & (data < 14))] = 32
    flat, cuts = data.tobytes(), ends[edge].tolist()
    return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of every whole text, and the text without their repeats.

    ``runs`` is ordered by start and period; a run has the number of its first
    word, its length in words and its period.  ``collapsed`` keeps the first
    period of each run and every word outside of runs, joined by one blank.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def make(batch: pa.RecordBatch) -> list:
        lists, texts = [], []
        for data, offsets in pieces(batch.column(text)):
            words = Words(data, offsets)
            words.data = data
            owner = words.owners()
            own = mix(words.hashes()[0]) + mix(owner.astype(np.uint64) + np.uint64(1))
            _, ids = np.unique(own, return_inverse=True)
            found = find_runs(ids, words.bounds)
            texts += _without_repeats(words, *found[1:])
            k, start, end, period = found
            cuts = np.searchsorted(k, np.arange(len(offsets)))
            rows = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.bounds[k], end - start, period)],
                                              names=["start", "length", "period"])
            lists.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows).cast(kind))
        return [pa.concat_arrays(lists) if lists else pa.array([], kind), pa.array(texts, pa.binary()).cast(pa.string())]

    runs, collapsed = unused(docs, runs), unused(docs, collapsed)
    return with_columns(docs, f"`{runs}` array<struct<start:long,length:long,period:long>>, `{collapsed}` string", make)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats."""
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
                          lambda best, x: F.when(best.isNull() | (x["length"] > best["length"]), x).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
