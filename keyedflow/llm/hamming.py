"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with its own index. If every segment index
has been searched up to radius r, every code within a total distance of 4 r + 3 has been
seen. So the search starts at radius 0 and grows until the k-th smallest verified
distance lies within that bound: then no unseen code can be nearer.

Codes and queries are packed into blocks of bounded size. Queries first search one block
each; the k-th distance found there bounds the search in all others.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import saved

SEGMENTS, BITS = 4, 16
FAR = 65


def binary_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``code``: the signs of 64 random projections of each vector, as one long.

    Vectors that are null, empty, zero or hold null or non-finite numbers have no code.
    """
    def run(batches):
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            size = np.array([len(v) for v in batch.column("vector")])
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                x = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)
                planes = np.random.default_rng(int(n)).standard_normal((n, 64))
                codes = ((x @ planes > 0) * weights).sum(axis=1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(codes.view(np.int64))], ["id", "code"])

    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(finite & F.exists(vector_col, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .mapInArrow(run, "id long, code long"))


class SegmentIndex:
    """The codes of one block, listed by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order].view(np.uint64), ids[order]
        self.rows, self.starts = [], []
        for s in range(SEGMENTS):
            value = self.segment(self.codes, s)
            self.rows.append(np.argsort(value, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(value, minlength=1 << BITS))]))

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(BITS * s)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def search(self, query: np.uint64, own_id: int, k: int, bound: int, masks: list[np.ndarray]):
        """The k nearest codes by (distance, id) among those at most ``bound`` away."""
        best, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(BITS + 1):
            for s in range(SEGMENTS):
                value = int(self.segment(np.array([query]), s)[0]) ^ masks[radius]
                first, size = self.starts[s][value], self.starts[s][value + 1] - self.starts[s][value]
                full = size > 0
                first, size = first[full], size[full]
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                rows = self.rows[s][at]
                d = np.bitwise_count(self.codes[rows] ^ query).astype(np.int64)
                near = (d <= bound) & (self.ids[rows] != own_id)
                # Rows are in id order, so this number orders by distance and then by id.
                ranked = np.unique(np.concatenate([distance << 40 | best, d[near] << 40 | rows[near]]))[:k]
                distance, best = ranked >> 40, ranked & ((1 << 40) - 1)
                if len(best) == k:
                    bound = min(bound, int(distance[-1]))
            if bound < SEGMENTS * (radius + 1):
                break
        return self.ids[best], distance


def _search(k: int):
    def run(batches):
        masks = [np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), r)], np.int64)
                 for r in range(BITS + 1)]
        for batch in batches:
            for codes, queries in zip(batch.column("codes"), batch.column("queries")):
                code, query = (x.values.flatten() for x in (codes, queries))
                index = SegmentIndex(code[1].to_numpy(), code[0].to_numpy())
                found = [(own, *index.search(q, own, k, limit, masks)) for own, q, limit in zip(
                    query[0].to_pylist(), query[1].to_numpy().view(np.uint64), query[2].to_pylist())]
                for at in range(0, len(found), 1000):
                    part = found[at:at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([p[0] for p in part], [len(p[1]) for p in part]).astype(np.int64)),
                         pa.array(np.concatenate([p[1] for p in part])),
                         pa.array(np.concatenate([p[2] for p in part]))], ["query_id", "id", "distance"])

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, codes_per_block: int = 1 << 18,
                  queries_per_block: int = 1 << 11) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, exactly.

    Both inputs have a long ``id`` and a long ``code``. Columns: query_id, rank (from 1), id,
    distance. Ties go to the smaller id. A code with the query's own id is left out; with
    fewer than ``k`` other codes all are returned. Ids must be unique.
    """
    codes, queries = saved(codes.select("id", "code")), saved(queries.select("id", "code"))
    n_codes = max(1, -(-codes.count() // codes_per_block))
    n_queries = max(1, -(-queries.count() // queries_per_block))
    packed = saved(codes.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_codes)).alias("block"))
                   .agg(F.collect_list(F.struct("id", "code")).alias("codes")))

    def pack(limits: DataFrame) -> DataFrame:
        """Queries with the distance beyond which a code is of no use to them."""
        return (limits.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_queries)).alias("part"))
                .agg(F.collect_list(F.struct("id", "code", "bound")).alias("queries")))

    def search(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
        return (blocks.join(wanted, "part").select("codes", "queries")
                .repartition(max(n_codes, n_queries)).mapInArrow(_search(k), "query_id long, id long, distance long"))

    # Each part of the queries starts in one block.
    parts = packed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))))
    at_home = F.col("block") == F.col("part") % n_codes
    found = saved(search(parts.where(at_home), pack(queries.withColumn("bound", F.lit(FAR)))))
    if n_codes > 1:
        worst = (found.groupBy("query_id").agg(F.max("distance").alias("d"), F.count(F.lit(1)).alias("n"))
                 .select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("d")).alias("d")))
        bounded = queries.join(worst, "id", "left").select("id", "code", F.coalesce("d", F.lit(FAR)).alias("bound"))
        found = found.union(search(parts.where(~at_home), pack(bounded)))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
