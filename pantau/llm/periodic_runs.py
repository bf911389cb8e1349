"""Stretches of a text that repeat the same few words over and over, and the text with each said once.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that is at least four periods and six words long and can't be extended.
Every word of a run occurs in it four times or more. So words that are rarer
within a segment split it, which makes others rare, until nothing changes. Only
the segments that survive are scanned for equal words at each distance.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.llm.texts import add_columns, mix, powers, ragged_take

#: A run has at least so many periods, and so many words.
PERIODS, WORDS = 4, 6
#: Places that are compared at a time.
SAMPLES = 1 << 20

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments in which every word occurs ``PERIODS`` times or more.

    ``segment`` has the text of each word at first. A segment without rare words
    is done; the others are split at theirs and looked at again.
    """
    place, kinds = np.arange(len(words)), int(words.max(initial=0)) + 1
    starts, ends = [], []
    while len(place):
        _, kind, counts = np.unique(segment * kinds + words[place], return_inverse=True, return_counts=True)
        rare = counts[kind] < PERIODS
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[rare]] = True
        done = ~split[segment]
        edge = np.flatnonzero(np.diff(segment[done], prepend=-1, append=-1))
        starts.append(place[done][edge[:-1]])
        ends.append(place[done][edge[1:] - 1] + 1)
        place, segment = place[~done & ~rare], segment[~done & ~rare]
        segment = np.cumsum((np.diff(place, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0))
        long = np.bincount(segment, minlength=1)[segment] >= WORDS
        place, segment = place[long], segment[long]
    starts, ends = np.concatenate([[], *starts]).astype(np.int64), np.concatenate([[], *ends]).astype(np.int64)
    return starts[ends - starts >= WORDS], ends[ends - starts >= WORDS]


def repeated_blocks(words: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Yield (segment, lag, place) where three blocks of ``lag`` words in a row are equal, by segment and lag.

    A run of four periods or more holds three whole blocks that start at a
    multiple of its period from the segment's start, so only these are compared:
    about n log n places for n words. Blocks are compared by hash.
    """
    sums = np.zeros(len(words) + 1, np.uint64)
    power = powers(len(words) + 1)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    size = ends - starts
    segment = np.repeat(np.arange(len(starts)), size // PERIODS)
    lag = ragged_take(np.ones(len(starts), np.int64), size // PERIODS)
    blocks = size[segment] // lag - 2
    total = np.cumsum(blocks)
    first = 0
    while first < len(lag):
        last = max(first + 1, int(np.searchsorted(total, total[first] - blocks[first] + SAMPLES, "right")))
        n = blocks[first:last]
        pair = np.repeat(np.arange(first, last), n)
        q = lag[pair]
        at = starts[segment[pair]] + ragged_take(np.zeros(last - first, np.int64), n) * q
        same = (sums[at + 2 * q] - sums[at]) * power[q] == sums[at + 3 * q] - sums[at + q]
        # Of neighbouring hits of a lag, which belong to one run, the first is enough.
        new = same & ~(np.concatenate([[False], same[:-1]]) & (np.diff(pair, prepend=-1) == 0))
        yield from zip(segment[pair[new]].tolist(), q[new].tolist(), at[new].tolist())
        first = last


def extend(words: np.ndarray, place: int, lag: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``place``, between ``low`` and ``high``, whose words equal those ``lag`` further on."""
    begin, end, step = place, place, 16
    while begin > low:
        stop = max(low, begin - step)
        differ = np.flatnonzero(words[stop:begin] != words[stop + lag:begin + lag])
        if len(differ):
            begin = stop + int(differ[-1]) + 1
            break
        begin, step = stop, step * 2
    step = 16
    while end + lag < high:
        stop = min(high - lag, end + step)
        differ = np.flatnonzero(words[end:stop] != words[end + lag:stop + lag])
        if len(differ):
            end += int(differ[0])
            break
        end, step = stop, step * 2
    return begin, end + lag


def runs_of(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in order; ``words`` are numbers that tell words apart, ``text`` has each one's text."""
    starts, ends = frequent_segments(words, text)
    found, reach = [], np.zeros(len(words), np.int64)
    for segment, lag, place in repeated_blocks(words, starts, ends):
        # A run is met again at the multiples of its period.
        if reach[place] < place + 3 * lag:
            begin, end = extend(words, place, lag, int(starts[segment]), int(ends[segment]))
            if end - begin >= max(WORDS, PERIODS * lag):
                found.append((begin, end, lag))
                np.maximum(reach[begin:end], end, out=reach[begin:end])
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``runs`` of each text, by start and period, and the text with each run's unit said once.

    Words are split at ASCII white space and numbered from 0. ``collapsed`` has
    the words that are left, joined by single spaces. NULL, empty and blank
    texts have no runs and an empty ``collapsed``. Equal rows get equal results.
    """
    def make(texts: pa.Array) -> list:
        split = [(t.as_py() or b"").split() for t in texts.cast(pa.binary())]
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter((numbers[w] for some in split for w in some), np.int64, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(split)), sizes)
        runs: list[list[dict]] = [[] for _ in split]
        dropped: dict[int, np.ndarray] = {}
        for begin, end, period in runs_of(words, owner):
            i = int(owner[begin])
            begin, end = begin - int(first[i]), end - int(first[i])
            runs[i].append({"start": begin, "length": end - begin, "period": period})
            dropped.setdefault(i, np.zeros(len(split[i]), bool))[begin + period:end] = True
        for i, gone in dropped.items():
            split[i] = [split[i][j] for j in np.flatnonzero(~gone).tolist()]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return [pa.array(runs, kind), pa.array([b" ".join(some) for some in split], pa.binary()).cast(pa.string())]

    return add_columns(docs, text, RUNS, make, keep)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the one with most periods (of equal ones the first,
    then the shortest period; NULLs if there is none), and digests of the runs and of the collapsed text."""
    keys = [c for c in collapsed.columns if c not in ("runs", "collapsed")]
    # Quotients of numbers below 2**26 are equal as doubles only if they are equal.
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-(r["length"] / r["period"])).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapsed.withColumn("_top", top).select(
        *keys, F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.floor(F.lit(1000) * F.col("_top.length") / F.col("_top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
