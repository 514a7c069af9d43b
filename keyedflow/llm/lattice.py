"""Near-duplicate vectors: E8 lattice hashing with neighbour probes and exact cosine checks.

Random projections take a unit vector to 8 dimensions, once per table, where it falls into
the cell of its nearest E8 lattice point. Close vectors share a cell or lie in
neighbouring ones, so a vector is listed under its own cell and looks into the
neighbouring cells nearest to it. Vectors that meet in a cell are compared exactly.

Equal vectors are compared once, with their number. A crowded cell is cut into blocks that
are compared by matrix products in separate tasks; tasks emit link counts and one edge per
vector, not pairs. A pair that meets in several cells counts only in the first of them.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import arrow_chunks, blocks_of, deal_blocks, saved
from keyedflow.llm.components import components, local_roots

TABLES, PROBES, SCALE = 8, 3, 1.0


def roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [[s / 2 for s in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(pairs + halves)


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and where the sum is odd, round
    the coordinate with the largest error the other way."""
    p = np.rint(y)
    error = y - p
    odd = np.flatnonzero(p.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    p[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return p


def nearest_point(y: np.ndarray) -> np.ndarray:
    """Nearest E8 points: even-sum integers, or those shifted by one half everywhere."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    closer = ((y - half) ** 2).sum(axis=1) < ((y - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cell_keys(unit: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each vector's own cell (rows x tables) and of the cells it looks into
    (rows x tables x probes). Vectors of different ``group`` never share a key."""
    rng = np.random.default_rng(unit.shape[1])
    steps = roots()
    mix = np.random.default_rng(8).integers(1, 1 << 62, 8, np.int64) * 2 + 1
    own = np.empty((len(unit), TABLES), np.int64)
    near = np.empty((len(unit), TABLES, PROBES), np.int64)
    with np.errstate(over="ignore"):
        for t in range(TABLES):
            y = unit @ rng.standard_normal((unit.shape[1], 8)) * SCALE
            point = nearest_point(y)
            toward = np.argpartition((y - point) @ steps.T, -PROBES, axis=1)[:, -PROBES:]
            salt = group * np.int64(0x9E3779B97F4A7C1) + t

            def key(p: np.ndarray, salt: np.ndarray) -> np.ndarray:
                h = ((2 * p).astype(np.int64) * mix).sum(axis=-1) + salt
                return (h ^ (h >> 29)) * np.int64(0x5851F42D4C957F2D)

            own[:, t] = key(point, salt)
            near[:, t] = key(point[:, None, :] + steps[toward], salt[:, None])
    return own, near


def _with_cells(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        width = np.array([len(v) for v in batch.column("vector")])
        for n in np.unique(width):
            part = batch.filter(pa.array(width == n))
            x = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, n).astype(np.float64)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            own, near = cell_keys(unit, part.column("label_key").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("weight"), pa.array([u.tobytes() for u in unit], pa.binary()),
                 pa.array(list(own), pa.list_(pa.int64())), pa.array(list(near.reshape(len(x), -1)), pa.list_(pa.int64()))],
                ["id", "weight", "unit", "own", "near"])


def _first_meeting(own_u, near_u, own_v, near_v) -> np.ndarray:
    """Key of the first cell in which u and v meet."""
    same = own_u == own_v
    in_u = (near_v == own_u[:, :, None]).any(axis=2)
    in_v = (near_u == own_v[:, :, None]).any(axis=2)
    at = (same | in_u | in_v).argmax(axis=1)
    rows = np.arange(len(at))
    return np.where(same[rows, at] | in_u[rows, at], own_u[rows, at], own_v[rows, at])


def _compare(cosine: float):
    """Links inside each block of rows that share (key, i, j)."""
    def block(rows: dict) -> tuple | None:
        left, right = np.flatnonzero(rows["role"] <= 1), np.flatnonzero(rows["role"] >= 1)
        if not len(left) or not len(right):
            return None
        unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows["id"]), -1)
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        ids = rows["id"]
        good = np.where(rows["listed"][b], ids[a] < ids[b], ids[a] != ids[b])
        a, b = a[good], b[good]
        if not len(a):
            return None
        own = np.array(rows["own"].tolist())
        near = np.array(rows["near"].tolist()).reshape(len(ids), TABLES, PROBES)
        u, v = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        first = _first_meeting(own[u], near[u], own[v], near[v]) == rows["key"][0]
        a, b = a[first], b[first]
        if not len(a):
            return None
        links = (np.bincount(a, rows["weight"][b], len(ids)) + np.bincount(b, rows["weight"][a], len(ids)))
        root = local_roots(a, b, len(ids))
        some = np.flatnonzero(links)
        return ids[some], links[some].astype(np.int64), ids[root[some]]

    def run(batches):
        found = (block(rows) for rows in blocks_of(batches))
        yield from arrow_chunks((f for f in found if f is not None), ["id", "links", "root"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", block_rows: int = 1000) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Columns: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (true for that id). Null labels, and
    vectors that are null, empty, zero or hold null or non-finite numbers, link with nothing.
    Vectors of different length are never compared. Links are exact; a few may be missed,
    as two close vectors share no probed cell in any table with a small probability.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    keyed = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), usable.alias("usable"),
                           F.xxhash64(label_col).alias("label_key"),
                           F.xxhash64(vector_col, label_col).alias("k1"),
                           F.xxhash64(F.lit(1), label_col, vector_col).alias("k2"))
    classes = (keyed.where("usable").groupBy("k1", "k2")
               .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("weight")))
    first = keyed.where("usable").join(classes, ["k1", "k2"]).where("id = class").dropDuplicates(["id"])
    cells = saved(first.select("id", "weight", "label_key", "vector")
                  .mapInArrow(_with_cells, f"id {keyed.schema['id'].dataType.simpleString()}, weight long, "
                                           "unit binary, own array<long>, near array<long>"))

    members = cells.select("id", F.explode(F.concat(
        F.transform("own", lambda k: F.struct(k.alias("key"), F.lit(True).alias("listed"))),
        F.transform("near", lambda k: F.struct(k.alias("key"), F.lit(False).alias("listed"))))).alias("m")
    ).select("id", "m.key", "m.listed")
    found = saved(deal_blocks(members, block_rows).join(cells, "id")
                  .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                  .select("key", "i", "j", "role", "listed", "id", "weight", "unit", "own", "near")
                  .mapInArrow(_compare(cosine), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_class = (classes.join(links, classes["class"] == links["id"], "left").drop("id")
                .join(known, F.col("class") == known["node"], "left")
                .select("k1", "k2", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "class").alias("component")))
    return (keyed.select("id", "usable", F.when(F.col("usable"), F.col("k1")).alias("k1"), "k2")
            .join(of_class, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.col("id") == F.coalesce("component", "id")).alias("kept")))
