"""Finding and removing stretches of text that repeat themselves over and over.

A run is a stretch of words with a period: every word equals the one a period
later.  It counts from four repetitions and six words on, and reaches as far as
its period does.

Each word of a run occurs in it at least four times.  So words that occur less
often in a segment cannot belong to a run there, and split it.  The parts are
split again by their own counts until nothing changes.  Ordinary prose falls
apart entirely; what survives is scanned lag by lag.  A run that repeats four
times holds three whole periods that start at a multiple of the period.  For
each lag only those places are compared, by hashes of the stretches between
them, which takes ``n log n`` steps for ``n`` words.  Matches are then checked and
extended word by word.

Edge cases: a null or blank text has no words and no runs.  Words are separated by
ASCII white space only and differ if any character does.  Very long texts are read
whole; a task holds one text at a time with a few dozen bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
_BASE = 0x9E3779B97F4A7C15


def _segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches in which every word occurs often enough to be part of a run, as start and end."""
    at, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(at):
        _, which, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        stays = counts[which] >= REPEATS
        at = at[stays]
        breaks = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        if stays.all():
            ends = np.r_[breaks[1:], len(at)]
            yield from ((int(at[a]), int(at[b - 1]) + 1) for a, b in zip(breaks, ends) if b - a >= SHORTEST)
            return
        sizes = np.diff(np.r_[breaks, len(at)])
        segment = np.repeat(np.arange(len(breaks)), sizes)
        long_enough = np.repeat(sizes >= SHORTEST, sizes)
        at, segment = at[long_enough], segment[long_enough]


def _reach(same: np.ndarray) -> int:
    """How many leading values are true."""
    return len(same) if same.all() else int(same.argmin())


def _extent(words: np.ndarray, start: int, end: int, lag: int) -> tuple[int, int]:
    """Extend a stretch with period ``lag`` as far as it goes, in steps that double."""
    step = 64
    while end < len(words):
        stop = min(end + step, len(words))
        more = _reach(words[end:stop] == words[end - lag:stop - lag])
        end, step = end + more, 2 * step
        if end < stop:
            break
    step = 64
    while start > 0:
        stop = max(start - step, 0)
        more = _reach((words[stop:start] == words[stop + lag:start + lag])[::-1])
        start, step = start - more, 2 * step
        if start > stop:
            break
    return start, end


def _scan(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of a segment: ``start, length, period``."""
    n = len(words)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.r_[np.uint64(0), np.add.accumulate((values ^ (values >> np.uint64(32))) * powers[:-1])]
    known, latest = [(0, 0, 1)], np.zeros(n, np.int64)  # the run found last at each word
    stretches = set()
    for lag in range(1, n // REPEATS + 1):
        at = np.arange(0, n - 3 * lag + 1, lag)
        hits = at[(sums[at + 2 * lag] - sums[at]) * powers[lag] == sums[at + 3 * lag] - sums[at + lag]]
        end = 0
        for start in hits.tolist():
            if start + 3 * lag <= end:
                continue
            _, reached, period = known[latest[start]]
            if start + 3 * lag <= reached and lag % period == 0:
                end = reached
                continue
            if (words[start:start + 2 * lag] != words[start + lag:start + 3 * lag]).any():
                continue
            first, end = _extent(words, start, start + 3 * lag, lag)
            # a stretch that also has a shorter period was found with that one
            if end - first >= max(SHORTEST, REPEATS * lag) and (first, end) not in stretches:
                stretches.add((first, end))
                latest[first:end] = len(known)
                known.append((first, end, lag))
                yield first, end - first, lag


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as ``start, length, period``, in order."""
    return sorted((start + at, length, period) for start, end in _segments(words)
                  for at, length, period in _scan(words[start:end]))


def periodic_runs(text: Column) -> Column:
    """``n_words``, the ``runs`` (``start, length, period`` in words), and the text with each run ``collapsed`` to one period.

    A word stays unless some run holds it after that run's first period.  Words
    that stay are joined by one space.
    """

    @F.pandas_udf("n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for content in batch:
                words, numbers = (content or b"").split(), {}
                ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                here = runs(ids) if len(words) >= SHORTEST else []
                for start, length, period in here:
                    words[start + period:start + length] = [None] * (length - period)
                kept = b" ".join(filter(None, words) if here else words)
                out.append((len(ids), [dict(zip(("start", "length", "period"), r)) for r in here], kept.decode()))
            yield pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return found(text.cast("binary"))
