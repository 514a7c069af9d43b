"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact checks.

1. Every document becomes its set of word shingles, a MinHash signature of that set and
   keys of signature bands. Documents with equal sets form a class with one representative.
2. Representatives that share a band key are candidates. First each is compared only with
   one center of its bucket, the one that meets most others in all its buckets (the text that
   the others were copied from, if it is there). Components are built from the links found.
3. What is then still in different components of one bucket is compared in blocks, whose
   tasks emit links only, never candidate pairs. So a large group of copies costs few
   comparisons, and no link between components is missed.
4. A candidate pair's signatures are compared batch by batch. After each batch the pair is
   dropped if, given the matches so far, a similarity at or above the threshold has a
   posterior probability below the chosen miss probability.
5. Survivors are compared exactly, on their full shingle sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import WordTable, arrow_chunks, blocks_of, deal_blocks, saved, slices
from keyedflow.llm.components import components, local_roots

HASHES = 120
BATCH = 30
UNMET = 1e-4  # the largest share of pairs at the threshold that may differ in all bands
MIX = np.uint64(0x9E3779B97F4A7C15)


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Hashed sets of word shingles: lower-case A-Z, words between ASCII white space."""

    def __init__(self, width: int = 5):
        from xxhash import xxh3_64_intdigest

        self.width = width
        self.words = WordTable(xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles, sorted. A shorter text is one shingle; one without words has none."""
        words = (text or "").encode().lower().split()
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(h))
        if not width:
            return h
        out = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            out = _scatter(out + h[i:len(h) - width + 1 + i])
        return np.unique(out)


def _coefficients() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return (rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, HASHES, np.uint32))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set that is not empty."""
    times, plus = _coefficients()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        least = np.minimum(least, (low[None, at:at + 2048] * times[:, None] + plus[:, None]).min(axis=1))
    return least


def band_rows(threshold: float) -> int:
    """Most hashes per band with which at most ``UNMET`` of the pairs at the threshold share no band.

    Longer bands make fewer candidates. Below a threshold of about 0.08 even bands of one hash miss more.
    """
    return max((rows for rows in range(1, HASHES + 1)
                if HASHES % rows == 0 and (1 - threshold ** rows) ** (HASHES // rows) <= UNMET), default=1)


def band_keys(sign: np.ndarray, rows: int) -> np.ndarray:
    keys = np.arange(HASHES // rows, dtype=np.uint64)
    for row in sign.reshape(-1, rows).T:
        keys = _scatter(keys + row)
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int, band: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: n_shingles, and unless that is 0, set_key, signature and bands."""
    def run(batches):
        shingler = Shingler(width)
        from xxhash import xxh3_128_digest

        for batch in slices(batches, text_col):
            rows = []
            for text in batch.column(text_col):
                s = shingler(text.as_py())
                if len(s):
                    sign = signature(s)
                    rows.append((len(s), xxh3_128_digest(s.tobytes()), sign.tobytes(), band_keys(sign, band).tolist()))
                else:
                    rows.append((0, None, None, None))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                [id_col, "n_shingles", "set_key", "signature", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_shingles long, set_key binary, signature binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int, text_col: str) -> DataFrame:
    """``docs`` (id, text) as ``id`` and ``shingles``."""
    def run(batches):
        shingler = Shingler(width)
        for batch in slices(batches, text_col):
            sets = [shingler(text.as_py()).view(np.int64) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def least_matches(threshold: float, compared: int, miss: float) -> int:
    """Fewest matches among ``compared`` hashes that keep a pair.

    With a uniform prior, the posterior probability that the similarity is at least
    ``threshold`` after m matches of n is P(Binomial(n + 1, threshold) <= m).
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _cross_links(percent: int, least: dict[int, int]):
    """Links between rows of different components inside each block, one edge per row."""
    def block(rows: dict) -> tuple | None:
        left, right = np.flatnonzero(rows["role"] <= 1), np.flatnonzero(rows["role"] >= 1)
        if not len(left) or not len(right):
            return None
        signs = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)
        part = rows["component"]
        a, b = [], []
        for at in range(0, len(left), 64):
            x, y = np.nonzero(part[left[at:at + 64], None] != part[right])
            x, y = left[at + x], right[y]
            matches = np.zeros(len(x), np.int64)
            for n, enough in least.items():
                batch = slice(n - BATCH, n)
                matches += (signs[x, batch] == signs[y, batch]).sum(axis=1)
                alive = matches >= enough
                x, y, matches = x[alive], y[alive], matches[alive]
            a.append(x)
            b.append(y)
        a, b = np.concatenate(a), np.concatenate(b)
        if not len(a):
            return None
        # Exact sizes of all intersections: products of 0/1 rows over the shingles that occur twice.
        used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        sets = [rows["shingles"][i] for i in used]
        sizes = np.array([len(s) for s in sets])
        values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        column, row = (np.cumsum(shared) - 1)[column][shared[column]], np.repeat(np.arange(len(sets)), sizes)[shared[column]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for start in range(0, int(shared.sum()), 4096):
            s, e = np.searchsorted(column, [start, start + 4096])
            member = np.zeros((len(sets), 4096), np.float32)
            member[row[s:e], column[s:e] - start] = 1
            common += member @ member.T
        u, v = places[:len(a)], places[len(a):]
        both = common[u, v].astype(np.int64)
        linked = 100 * both >= percent * (sizes[u] + sizes[v] - both)
        if not linked.any():
            return None
        root = local_roots(u[linked], v[linked], len(used))
        moved = np.flatnonzero(root != np.arange(len(used)))
        return rows["id"][used[moved]], rows["id"][used[root[moved]]]

    def run(batches):
        found = (block(rows) for rows in blocks_of(batches))
        yield from arrow_chunks((f for f in found if f is not None), ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text", block_rows: int = 500) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest id). Documents without words or with null
    text link with nothing. Rows that repeat an id count as one document each and share
    its component. Ids must not be null; other columns are ignored.
    """
    signed = saved(signatures(docs, width, band_rows(percent / 100), id_col, text_col).withColumnRenamed(id_col, "id"))
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class"))
    chosen = saved(signed.join(classes, "set_key").where("id = class").select("id", "signature", "bands"))

    bands = chosen.select("id", F.explode("bands").alias("key"))
    crowds = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(bands.join(crowds, "key"))  # buckets of one are gone
    met = saved(shared.groupBy("id").agg(F.sum("n").alias("met")).join(chosen.select("id", "signature"), "id"))
    # Only texts that share a bucket are read again, for their full sets.
    sets = saved(shingle_sets(docs.select(F.col(id_col).alias("id"), text_col)
                              .join(met.select("id"), "id", "left_semi"), width, text_col).dropDuplicates(["id"]))

    least = {n: least_matches(percent / 100, n, miss) for n in range(BATCH, HASHES + 1, BATCH)}

    @F.pandas_udf("boolean")
    def plausible(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, HASHES) for s in (left, right))
        alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
        for n, enough in least.items():
            part = slice(n - BATCH, n)
            matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= enough]
        return pd.Series(np.isin(np.arange(len(x)), alive))

    ranked = shared.join(met.select("id", "met"), "id")
    center = ranked.groupBy("key").agg(F.max(F.struct("met", -F.col("id"))).alias("c")).select(
        "key", (-F.col("c.col2")).alias("center"))
    centered = saved(shared.join(center, "key").select("key", "id", "center"))
    signs = met.select("id", "signature")
    likely = (centered.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
              .join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
              .where(plausible("sign_a", "sign_b")).select("a", "b"))
    both = likely.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    links = saved(both.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
                  .where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
                  .select("a", "b"))
    known = components(links)

    labelled = (centered.join(known, centered["id"] == known["node"], "left")
                .select("key", "id", "center", F.coalesce("component", "id").alias("component")))
    main = labelled.where("id = center").select("key", F.col("component").alias("main")).distinct()
    members = labelled.join(main, "key").select("key", "id", (F.col("component") != F.col("main")).alias("listed"))
    parts = (met.join(known, met["id"] == known["node"], "left")
             .select("id", "signature", F.coalesce("component", "id").alias("component")))
    kind = chosen.schema["id"].dataType.simpleString()
    crossing = saved(deal_blocks(members, block_rows).join(parts, "id").join(sets, "id")
                     .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                     .mapInArrow(_cross_links(percent, least), f"a {kind}, b {kind}"))
    if crossing.take(1):
        known = components(links.union(crossing))

    found = (signed.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
             .join(known, F.col("class") == known["node"], "left")
             .withColumn("component_id", F.coalesce("component", "class", "id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
