"""Repeated stretches of text: maximal runs of words that recur with a fixed period.

Every stretch of 1, 2, 4, 8, ... words gets a number that equal stretches share (a
dictionary of basic factors). Occurrences of one stretch that follow each other within
half its length form an arithmetic progression. The distances between neighbouring
progressions, at most twice the stretch's length, are the proposed periods. Each
proposal is extended to both sides by comparing numbers of ever shorter stretches, and
equal runs are kept once, with their smallest period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbers(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the keys that occur more than once, and their places ``at``, both sorted by these."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    repeated = ~(new[:-1] & new[1:])
    return np.cumsum(new[:-1])[repeated], at[order[repeated]]


def _proposals(name: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows (place, period) proposed by the repeated stretches of ``size`` words."""
    joined = np.concatenate([[False], (name[1:] == name[:-1]) & (at[1:] - at[:-1] <= size // 2)])
    first = np.flatnonzero(~joined)  # progressions: where they begin and end, and their step
    last = np.concatenate([first[1:], [len(at)]]) - 1
    name, step = name[first], at[np.minimum(first + 1, last)] - at[first]
    first, last = at[first], at[last]
    found = []
    for further in (1, 2, 3):  # more than three cannot begin within twice the size
        same = np.flatnonzero(name[further:] == name[:-further])
        for ends in (first, last):
            found.append((ends[same], ends[same + further] - ends[same]))
        if further == 1:
            # Where two progressions touch, each distance between their members can be a period.
            step_of = np.maximum(step[same], step[same + 1])
            gap = first[same + 1] - last[same]
            touch = (step_of > 0) & (gap <= size + 2 * step_of)
            same, step_of, gap = same[touch], step_of[touch], gap[touch]
            left = (last[same] - first[same]) // np.maximum(step_of, 1)
            most = left + (last[same + 1] - first[same + 1]) // np.maximum(step_of, 1)
            most = np.minimum(most, (2 * size - gap) // np.maximum(step_of, 1))
            times = np.maximum(most + 1, 0)
            turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            back = np.minimum(turn, np.repeat(left, times))
            found.append((np.repeat(last[same], times) - back * np.repeat(step_of, times),
                          np.repeat(gap, times) + turn * np.repeat(step_of, times)))
    place, period = (np.concatenate(x) for x in zip(*found))
    inside = (period >= size) & (period < 2 * size)
    return np.stack([place[inside], period[inside]])


def find_runs(words: np.ndarray, min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    A run is a stretch of at least ``min_length`` words and two periods that no neighbouring
    word extends. ``words`` holds a number per word; negative ones equal none, not even themselves.
    """
    n = len(words)
    at = np.flatnonzero(words >= 0)
    name, at = _numbers(words[at], at)
    levels, proposed, size = [], [np.zeros((2, 0), np.int64)], 1
    while len(at):
        level = np.full(n + 1, -1, np.int32)  # the last cell stands for places outside
        level[at] = name
        levels.append(level)
        proposed.append(_proposals(name, at, size))
        if 2 * size > n:
            break
        at = np.flatnonzero(level[:n - size] >= 0)
        at = at[level[at + size] >= 0]
        name, at = _numbers(level[at].astype(np.int64) << 32 | level[at + size], at)
        size *= 2
    place, period = np.concatenate(proposed, axis=1)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    fresh = np.ones(len(place), bool)  # neighbouring places with one period lie in one run
    fresh[1:] = (np.diff(period) != 0) | (np.diff(place) > 1)
    place, period = place[fresh], period[fresh]

    start, end = place.copy(), place.copy()  # words from start to end equal those a period later
    for k in reversed(range(len(levels))):
        level, size = levels[k], 1 << k
        here, there = np.minimum(end, n), np.minimum(end + period, n)
        end += size * ((level[here] >= 0) & (level[here] == level[there]))
        here = np.where(start >= size, start - size, n)
        there = np.minimum(here + period, n)
        start -= size * ((level[here] >= 0) & (level[here] == level[there]))
    length = end - start + period
    good = (length >= 2 * period) & (length >= min_length)
    start, length, period = start[good], length[good], period[good]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(texts: pa.Array, min_length: int) -> list[pa.Array]:
    """Word counts, runs and collapsed texts of a batch."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, cuts = split.values, split.offsets.to_numpy()
    words = words.slice(cuts[0], cuts[-1] - cuts[0])
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at the ends gives empty words
    cuts = np.concatenate([[0], np.cumsum(real)])[cuts - cuts[0]]
    words = words.filter(pa.array(real)).dictionary_encode()
    sizes, numbers = np.diff(cuts), words.indices.to_numpy().astype(np.int64)
    # Words of different texts get different numbers, so no run spans two texts.
    start, length, period = find_runs(np.repeat(np.arange(len(sizes)), sizes) * len(words.dictionary) + numbers,
                                      min_length)

    depth = np.zeros(len(words) + 1, np.int64)  # how many runs hold each word after their first period
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[cuts]
    rest = words.filter(pa.array(kept)).dictionary_decode()
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), rest), " ")

    owner = np.searchsorted(start, cuts)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (
        start - cuts[np.searchsorted(cuts, start, "right") - 1], length, period)], fields=list(RUN))
    return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(owner, pa.int32()), runs),
            text]


def collapse_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The repeated stretches of every whole text, and the text with each told once.

    Words are separated by ASCII white space and compared exactly. Columns: the id,
    ``n_words``, ``runs`` (array of start, length and period in words, by start and period;
    see ``find_runs``) and ``collapsed``, the words joined by single spaces without those that
    some run holds after its first period. Every input row gives one row; null and empty texts
    have no words and no runs. Other columns are ignored. A text is held in memory with a few
    numbers per word for every doubling of its longest repeated stretch.
    """
    def run(batches):
        for batch in slices(batches, text_col, max_bytes=4 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *_collapsed(batch.column(text_col), min_length)],
                                             [id_col, "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
             "collapsed string")


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the longest (of equal ones the first, then that of the
    smallest period), and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as s, -r.period as p)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (found.withColumn("_r", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_r.s")).alias("start"),
        F.col("_r.length").alias("length"), (-F.col("_r.p")).alias("period"),
        F.expr("1000 * _r.length div -_r.p").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
