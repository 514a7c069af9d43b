"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root


class WordTable(dict):
    """A value per word, computed when the word is first met.

    Text repeats its words, so per-word work is done once per word and task. The
    table is emptied when it reaches ``limit`` words, which bounds its memory.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class RecentWords(dict):
    """Like ``WordTable``, but words that return stay, and ``max_bytes`` bounds the memory.

    When half of it is reached, the words are set aside; those that have not returned when this
    happens again are dropped.
    """

    def __init__(self, compute: Callable, max_bytes: int = 24 << 20):
        super().__init__()
        self.compute, self.max_bytes, self.held, self.aside = compute, max_bytes // 2, 0, {}

    def _make_room(self) -> None:
        if self.held >= self.max_bytes:
            self.aside, self.held = dict(self), 0
            self.clear()

    def __missing__(self, word):
        self._make_room()
        value = self.aside.pop(word, None)
        if value is None:
            value = self.compute(word)
        self[word] = value
        self.held += 5 * len(word) + 200  # the word, a value of about its size, their places
        return value

    def learn(self, words: set, compute_all: Callable[[list], list], at_once: int = 10_000) -> None:
        """Take in all ``words``, which stay until the next call; new ones are computed many at once."""
        self._make_room()
        missing, new = [word for word in words if word not in self], []
        for word in missing:
            value = self.aside.pop(word, None)
            if value is None:
                new.append(word)
            else:
                self[word] = value
        for at in range(0, len(new), at_once):
            part = new[at:at + at_once]
            self.update(zip(part, compute_all(part)))
        self.held += 5 * sum(map(len, missing)) + 200 * len(missing)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs a re-read, not the work
    before this point. Spark deletes the files with the table when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that none holds much more than ``max_bytes`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, batch.num_rows * max_bytes // max(batch.column(text).nbytes, max_bytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def crc_bucket(column: str, buckets: int) -> Column:
    """Stable split of rows by an id: the CRC-32 of the id as text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def deal_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Tasks for comparing the ``listed`` members of each ``key`` with all its members.

    ``members`` has key, id and listed. A key with many members is cut into blocks of about
    ``block_rows`` members, and each pair of blocks (i, j) is compared on its own. Columns: key,
    i, j, ``role`` (0: left side of the comparison, 1: both sides, 2: right side), listed, id.
    Keys with fewer than two members or none listed are left out.
    """
    crowded = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("listed").alias("any"))
               .where("n > 1 and any").select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    turns = (members.join(crowded, "key")
             .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
             .withColumn("turn", F.explode(F.expr("sequence(0, blocks - 1)"))))
    left = turns.where("listed").selectExpr(
        "key", "own as i", "turn as j", "if(turn = own, 1, 0) as role", "listed", "id")
    right = turns.where("not (listed and turn = own)").selectExpr(
        "key", "turn as i", "own as j", "2 as role", "listed", "id")
    return left.union(right)


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each (key, i, j) as arrays by column; rows must come sorted by these."""
    held: dict[str, np.ndarray] = {}  # the last block, which the next batch may continue
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        if held:
            rows = {n: np.concatenate([held[n], rows[n]]) for n in rows}
        changed = np.any([rows[n][1:] != rows[n][:-1] for n in ("key", "i", "j")], axis=0)
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(rows["key"])]
        for start, end in zip(cuts, cuts[1:-1]):
            yield {n: x[start:end] for n, x in rows.items()}
        held = {n: x[cuts[-2]:] for n, x in rows.items()}
    if held:
        yield held


def arrow_chunks(rows: Iterator[tuple[np.ndarray, ...]], names: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Many small groups of columns as few Arrow batches."""
    held = []
    for columns in rows:
        held.append(columns)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names)
