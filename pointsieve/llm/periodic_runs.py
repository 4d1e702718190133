"""Periodic runs of words: the same few words over and over.

A run is a stretch of a text whose words repeat with a period, at least four
times and over at least six words, and which no neighbouring word prolongs.

Every word of a run occurs in it at least four times.  So words that occur less
often cut a text into segments, in which other words have now become too rare;
what is left when nothing more can be cut is short in most texts.  The segments
are then scanned lag by lag.  A run with period ``lag`` covers four multiples of
``lag``, so only the words at these are compared; for all lags together that is
about n log n words of n.  Fingerprints of slices confirm what the samples suggest
and measure how far each run reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.text_blocks import blocks, ragged_take, word_prints

REPEATS = 4
SHORTEST = 6
# Rounds of cutting.  Hardly any text needs more than a few, and the scan finds
# the same runs in segments that could have been cut further.
ROUNDS = 64
# Suspected runs that are confirmed together.
SUSPECTS = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def frequent_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches within the given ones in which every
    word occurs at least REPEATS times."""
    settled = []
    for _ in range(ROUNDS):
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        lengths = ends - starts
        heads = np.cumsum(lengths) - lengths
        segment = np.repeat(np.arange(len(starts)), lengths)
        at = starts[segment] + np.arange(len(segment)) - heads[segment]
        _, which, counts = np.unique(
            words[at] + segment.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True
        )
        often = counts[which] >= REPEATS
        whole = np.logical_and.reduceat(often, heads)
        settled.append((starts[whole], ends[whole]))
        often &= ~whole[segment]
        opens, closes = often.copy(), often.copy()
        opens[1:] &= ~(often[:-1] & (segment[1:] == segment[:-1]))
        closes[:-1] &= ~(often[1:] & (segment[1:] == segment[:-1]))
        starts, ends = at[opens], at[closes] + 1
    settled.append((starts, ends))
    return np.concatenate([s for s, _ in settled]), np.concatenate([e for _, e in settled])


class Slices:
    """Compares slices of an array of small numbers by fingerprints modulo two primes."""

    MODULES = ((2147483647, 1103515245), (2147483629, 1812433253))

    def __init__(self, values: np.ndarray):
        self.length, self.tables = len(values), []
        for prime, base in self.MODULES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(values):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            sums = np.cumsum((values + 1) % prime * powers[: len(values)] % prime) % prime
            self.tables.append((prime, powers, np.concatenate([[0], sums])))

    def same(self, first: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the slices at ``first`` and ``first + lag`` are equal; they may
        not reach beyond the array."""
        equal, second = np.ones(len(first), bool), first + lag
        for prime, powers, sums in self.tables:
            own, other = sums[first + length] - sums[first], sums[second + length] - sums[second]
            equal &= own % prime * powers[lag] % prime == other % prime
        return equal

    def reach(self, first: np.ndarray, lag: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from ``first`` on (or before it) equal those ``lag`` further."""
        room = self.length - first - lag if forward else first
        found = np.zeros(len(first), np.int64)
        for digit in range(int(room.max(initial=0)).bit_length() - 1, -1, -1):
            step = 1 << digit
            fits = np.flatnonzero(found + step <= room)
            begin = first[fits] + found[fits] if forward else first[fits] - found[fits] - step
            found[fits[self.same(begin, lag[fits], np.int64(step))]] += step
        return found


def scan_lags(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in the given segments, by start
    and period."""
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, lengths = starts[order], (ends - starts)[order]
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    # Segments end to end, a value that occurs nowhere else behind each.
    begins = np.cumsum(lengths + 1) - (lengths + 1)
    borders = begins + lengths
    inner = np.ones(borders[-1] + 1, bool)
    inner[borders] = False
    values = np.empty(len(inner), np.int64)
    values[inner] = np.unique(ragged_take(words, starts, lengths), return_inverse=True)[1]
    values[borders] = len(values) + np.arange(len(borders))
    slices = Slices(values)
    found: list[np.ndarray] = []
    at: list[np.ndarray] = []
    lags: list[int] = []

    def confirm() -> None:
        first = np.concatenate(at)
        lag = np.repeat(np.array(lags), [len(a) for a in at])
        real = slices.same(first, lag, 2 * lag + 1)
        first, lag = first[real], lag[real]
        # Neighbouring multiples of one lag belong to one run.
        new = np.ones(len(first), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + lag[1:])
        first, lag = first[new], lag[new]
        before, after = slices.reach(first, lag, False), slices.reach(first, lag, True)
        length = before + after + lag
        long = length >= np.maximum(SHORTEST, REPEATS * lag)
        found.append(np.stack([first - before, length, lag], 1)[long])
        at.clear(), lags.clear()

    waiting = 0
    longest = np.arange(1, lengths[0] // REPEATS + 1)
    sizes = borders[np.searchsorted(-lengths, -REPEATS * longest, "right") - 1]
    for lag, size in zip(longest.tolist(), sizes.tolist()):
        sample = values[:size:lag]
        same = sample[1:] == sample[:-1]
        suspects = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if len(suspects):
            at.append(suspects)
            lags.append(lag)
            waiting += len(suspects)
            if waiting >= SUSPECTS:
                confirm()
                waiting = 0
    if at:
        confirm()
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    # A run shows at multiples of its period too; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    segment = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] += starts[segment] - begins[segment]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, runs: np.ndarray) -> list[bytes]:
    """Texts without the words that runs hold after their first period."""
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth[:-1]) == 0
    all_kept = np.logical_and.reduceat(np.append(kept, True), np.minimum(bounds[:-1], len(kept)))
    texts = []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        words = data[a:b].tobytes().split()
        if words and not all_kept[i]:
            words = [w for w, stays in zip(words, kept[bounds[i] : bounds[i + 1]].tolist()) if stays]
        texts.append(b" ".join(words))
    return texts


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``runs`` and ``collapsed`` to every row.

    Words are what white space (space, tab, line ends, ``\\v``, ``\\f``) separates, numbered
    from 0.  ``runs`` lists (start, length, period) of every run of the whole text, by
    start and period, with its smallest period; runs may overlap.  ``collapsed`` holds
    the words that no run repeats (each run keeps its first period), joined by one
    space.  Null and empty texts have no words and no runs and collapse to ''.
    Given columns of these three names are replaced, all others stay.
    """
    made = ["n_words", "runs", "collapsed"]
    others = [c for c in docs.columns if c not in made]
    given = [F.col(f"`{c}`") for c in others]
    rows = docs.select(*given, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("collapsed"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(len(others))):
                words, bounds = word_prints(data, offsets)
                runs = scan_lags(words, *frequent_segments(words, bounds[:-1], bounds[1:]))
                texts = _collapsed(data, offsets, bounds, runs)
                splits = np.searchsorted(runs[:, 0], bounds)
                own = np.repeat(np.arange(end - first), np.diff(splits))
                fields = [pa.array(runs[:, 0] - bounds[own]), pa.array(runs[:, 1].copy()), pa.array(runs[:, 2].copy())]
                lists = pa.ListArray.from_arrays(
                    pa.array(splits.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                )
                kept = [c.slice(first, end - first) for c in batch.columns[: len(others)]]
                columns = [*kept, pa.array(np.diff(bounds)), lists, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*others, *made])

    empty = [F.lit(0).cast("long").alias("n_words"), F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")]
    return rows.mapInArrow(find, docs.select(*given, *empty).schema)
