"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizations of a text cut the same bytes. Tokens that overlap belong together, so the
places where both sides end a token cut the text into groups. To find them, every token points to
the token that reaches farthest right among those that overlap it. Replacing all pointers by
their pointers' pointers, again and again, leads each token to the last one of its group in as
many steps as the distance can be doubled.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.bpe import SPACE, SPLIT, byte_letters
from keyedflow.llm.common import saved, slices


def group_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, given by the bytes where it ends, the last right token of its group.

    Both sides must cover the same bytes, and no token may be empty.
    """
    over, under = np.searchsorted(right, left), np.searchsorted(left, right)
    # Left tokens first, then right ones. A right token that ends with a left one ends the group.
    own = len(left) + np.arange(len(right))
    ends = np.concatenate([len(left) + over, np.where(left[under] == right, own, under)]) if len(left) else own
    while not np.array_equal(ends, further := ends[ends]):
        ends = further
    return ends[:len(left)] - len(left), ends[len(left):] - len(left)


def _flags(group: np.ndarray) -> np.ndarray:
    """Where a new group begins; the members of a group are neighbours."""
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    return new


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their times added up."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(_flags(keys))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


class TokenAligner:
    """Two tokenizers, and the alignment of what they make of the same texts."""

    def __init__(self, byte_tokenizer: str, piece_model: str, crowded: int = 64):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        special, byte_of = {t["content"] for t in spec["added_tokens"]}, {c: b for b, c in byte_letters().items()}
        # A vocabulary numbers its tokens in the order of their merges, so the ids serve as ranks.
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.left = Encoding("left", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.right = SentencePieceProcessor(model_file=piece_model)
        self.left_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.left_bytes[i] = token
        pieces = map(self.right.id_to_piece, range(self.right.get_piece_size()))
        self.right_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                            else p.replace("▁", " ").encode() for p in pieces]
        self.sizes = [np.array([*map(len, table)]) for table in (self.left_bytes, self.right_bytes)]
        a, b = range(len(self.left_bytes)), range(len(self.right_bytes))
        self.names = [f"{i}{mark}" for ids, mark in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids]
        self.cut = re.compile(f"(?<=[^{SPACE}])(?= .)", re.DOTALL).search
        self.crowded = crowded

    def stretches(self, text: str, size: int = 1 << 16) -> list[str]:
        """The text in parts of about ``size`` characters, cut before spaces that follow a word, where
        both vocabularies end a token. Each space that was cut at is left out."""
        parts, at = [], 0
        while len(text) - at > size and (end := self.cut(text, at + size)):
            parts.append(text[at:end.start()])
            at = end.start() + 1
        return [*parts, text[at:]]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides for a space and the text; none if one of them does not give it back."""
        sides = [], []
        for part in self.stretches(text) if text else []:
            a, b = self.left(" " + part), self.right.encode(part)  # the piece model puts a space first itself
            whole = b" " + part.encode()
            if b"".join(map(self.left_bytes.__getitem__, a)) != whole or (
                    b"".join(map(self.right_bytes.__getitem__, b)) != whole):
                return [], []
            sides[0].extend(a)
            sides[1].extend(b)
        return sides

    def _members(self, group: np.ndarray, ids: np.ndarray, crowded: np.ndarray):
        """Group, id and times of the members, where equal members of crowded groups count as one."""
        times = np.ones(len(ids), np.int64)
        if not (some := crowded[group]).any():
            return group, ids, times
        keys, many = _merged(group[some] << 32 | ids[some], times[some])
        group, ids, times = (np.concatenate([x[~some], y]) for x, y in (
            (group, keys >> 32), (ids, keys & 0xFFFFFFFF), (times, many)))
        order = np.argsort(group, kind="stable")
        return group[order], ids[order], times[order]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Counts, groups and distinct links of every text: the columns of ``align_tokens``."""
        sides = [*zip(*map(self.tokens, texts))] if texts else [(), ()]
        cuts = np.array([np.cumsum([0, *map(len, side)]) for side in sides])  # where each text's tokens begin
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n) for side, n in zip(sides, cuts[:, -1])]
        ends = group_ends(*(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)))
        group = [np.cumsum(_flags(end)) - 1 for end in ends]
        n = int(group[0][-1]) + 1 if len(group[0]) else 0
        sizes = [np.bincount(g, minlength=n) for g in group]
        after = [np.cumsum(s) for s in sizes]
        owner = np.searchsorted(cuts[0], after[0], "left") - 1  # the text of each group
        counts = [*np.diff(cuts), np.bincount(owner, minlength=len(texts)),
                  np.bincount(owner, sizes[0] * sizes[1], len(texts)).astype(np.int64)]

        # Every left id of a group with every right id of it.
        crowd = sizes[0] * sizes[1] > self.crowded
        (g, a, times), (h, b, more) = (self._members(*x, crowd) for x in zip(group, ids))
        many = np.bincount(h, minlength=n)
        begin, many = (np.cumsum(many) - many)[g], many[g]
        at = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
        width = len(self.left_bytes) * len(self.right_bytes)
        key, times = _merged(np.repeat(owner[g] * width + a * len(self.right_bytes), many) + b[at],
                             np.repeat(times, many) * more[at])
        bounds = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * width), pa.int32())

        # Each group's left ids, then its right ids, each with the mark that follows it.
        names = np.empty(cuts[:, -1].sum(), np.int64)
        marks = [np.zeros(len(g), np.int64) for g in group]
        for mark, last, table in zip(marks, after, (self.left_bytes, self.right_bytes)):
            mark[last - 1] = len(table)
        names[np.arange(len(ids[0])) + (after[1] - sizes[1])[group[0]]] = ids[0] + marks[0]
        names[np.arange(len(ids[1])) + after[0][group[1]]] = ids[1] + marks[1] + 2 * len(self.left_bytes)
        names, total = [*map(self.names.__getitem__, names.tolist())], cuts.sum(axis=0).tolist()
        groups = ["".join(names[i:j])[:-1] for i, j in zip(total, total[1:])]
        a, b = np.divmod(key % width, len(self.right_bytes))
        return [*map(pa.array, counts), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(bounds, pa.array(a << 32 | b)),
                pa.ListArray.from_arrays(bounds, pa.array(times))]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every whole text cut by a byte-level vocabulary (left) and a piece model (right), aligned.

    Columns: the id, ``n_a`` and ``n_b`` (left and right tokens), ``n_groups``, ``n_links`` (pairs of a
    left and a right token of one group), ``groups`` (ids of both sides of each group in order, as in
    ``5,6|7;8|9,10``), ``pairs`` (the distinct linked ids: left id times 2^32 plus right id) and ``times``
    (how often the text links them). Texts that are null, empty or not given back
    exactly by both vocabularies have no tokens. Every input row gives one row. Both files must be
    readable on every executor.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches):
        aligner = TokenAligner(byte_tokenizer, piece_model)
        for batch in slices(batches, text_col, max_bytes=1 << 20):
            columns = aligner.align(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns], [id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<long>")


def rate_links(aligned: DataFrame, id_col: str = "doc_id", common_rows: int = 1 << 20) -> DataFrame:
    """How usual the links of each text are among all texts.

    A linked pair of ids counts as often as there are rows of ``aligned`` (see ``align_tokens``) that
    hold it. Columns: the id, n_a, n_b, n_groups, n_links, ``n_best`` (links whose pair counts as much
    as any pair of the same left id), ``count_sum`` (the counts of all links added up) and
    ``groups_sha256`` (empty without tokens). Every row of ``aligned`` gives one row.

    The counts of the most usual pairs, at most ``common_rows``, go to every task; links of rarer
    pairs, which are few, are shuffled to their counts.
    """
    texts = saved(aligned.select(
        id_col, "n_a", "n_b", "n_groups", "n_links", "pairs", "times", F.monotonically_increasing_id().alias("_row"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")))
    counts = saved(texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    left = F.shiftright("pair", 32)
    most = counts.groupBy(left.alias("_left")).agg(F.max("n").alias("_most"))  # one row per left id
    rated = (counts.join(F.broadcast(most), left == F.col("_left"))
             .select("pair", "n", (F.col("n") == F.col("_most")).cast("long").alias("best")))

    # The smallest power of two from which at most ``common_rows`` pairs count as much.
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())  # at most 64 rows
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= common_rows:
        least -= 1
        held += sizes.get(least, 0)
    usual = F.broadcast(rated.where(F.col("n") >= 1 << least))

    links = texts.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    found = links.join(usual, "pair")
    if least > 0:
        rest = links.join(usual.select("pair"), "pair", "left_anti")
        found = found.unionByName(rest.join(rated.where(F.col("n") < 1 << least).hint("shuffle_hash"), "pair"))
    sums = found.groupBy("_row").agg(F.sum(F.expr("times * best")).alias("n_best"),
                                     F.sum(F.expr("times * n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return texts.join(sums, "_row", "left").select(
        id_col, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
