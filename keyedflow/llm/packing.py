"""Packing of token pieces into as few fixed-capacity sequences as possible.

A packing depends only on how many pieces there are of each length, and there are
at most ``capacity`` lengths. So the plan is made on that histogram, whatever the
number of documents, and each piece then finds its place by its length and its rank
among the pieces of that length:

1. Dominance reduction (Martello and Toth): while some piece has a set of at most two
   partners that is provably at least as good as every other way to fill up its
   sequence, that sequence is fixed and its pieces leave the instance.
2. The remaining pieces are placed best fit, longest first: always into the open
   sequence with the least room that still takes the piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import RecentWords, saved, slices
from keyedflow.llm.encoding import kept_western


@dataclass
class PackingPlan:
    """Places by length: pieces of ``length`` from rank ``rank`` on go ``each`` per
    sequence, from sequence ``sequence`` on, starting at ``offset``."""

    length: list[int] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)
    each: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0
    fixed_sequences: int = 0
    _used: defaultdict = field(default_factory=lambda: defaultdict(int))

    def place(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        self.length.append(length)
        self.rank.append(self._used[length])
        self.each.append(each)
        self.sequence.append(sequence)
        self.offset.append(offset)
        self._used[length] += pieces


def dominant_partners(counts: np.ndarray, longest: int, capacity: int) -> tuple[int, ...] | None:
    """Partners for a piece of length ``longest`` that no other choice can beat.

    ``counts[n]`` is the number of pieces of length n, the piece itself left out.
    Returns None when at most-two-partner sets cannot settle the question.
    """
    room = capacity - longest
    present = np.flatnonzero(counts)
    if not len(present) or present[0] > room:
        return ()
    best = int(present[np.searchsorted(present, room, "right") - 1])
    if best == room:
        return (best,)
    smallest = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return (best,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two partners fit. For each length, the longest second partner beside it.
    inside = present[present <= room]
    at = np.searchsorted(present, room - inside, "right") - 1
    alone = (at >= 0) & (present[at] == inside) & (counts[inside] < 2)
    at = at - alone
    second = np.where(at >= 0, present[np.maximum(at, 0)], -inside)
    if best >= (inside + second).max():
        return (best,)
    partner = int(second[-1])
    if partner <= 0:
        return None
    # Every pair's longer piece is at most ``best``. If no two pieces above ``partner``
    # fit together, its shorter piece is at most ``partner``, so this pair dominates.
    above = present[present > partner]
    above = np.repeat(above[:2], np.minimum(counts[above[:2]], 2))[:2]
    return (best, partner) if len(above) < 2 or above.sum() > room else None


def _fix_dominant(counts: np.ndarray, capacity: int, plan: PackingPlan) -> None:
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            partners = dominant_partners(counts, longest, capacity)
            counts[longest] += 1
            if partners is None:
                break
            members = (longest, *partners)
            times = min(int(counts[n]) // members.count(n) for n in members)
            offset = 0
            for n in members:
                plan.place(n, times, 1, plan.sequences, offset)
                counts[n] -= times
                offset += n
            plan.sequences += times
    plan.fixed_sequences = plan.sequences


def _best_fit(counts: np.ndarray, capacity: int, plan: PackingPlan) -> None:
    rooms: list[int] = []  # distinct free rooms, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # room: runs of (first sequence, sequences)

    def put_back(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            runs[room].append((first, sequences))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, sequences = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, plan.sequences
                sequences = -(-left // (capacity // length))
                plan.sequences += sequences
            each = room // length
            full = min(sequences, left // each)
            if full:
                plan.place(length, full * each, each, first, capacity - room)
                put_back(room - each * length, first, full)
                left -= full * each
            if full < sequences:
                if left:  # fewer than ``each`` pieces: one sequence takes them all
                    plan.place(length, left, left, first + full, capacity - room)
                    put_back(room - left * length, first + full, 1)
                    full, left = full + 1, 0
                put_back(room, first + full, sequences - full)
        counts[length] = 0


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """A plan for ``counts[n]`` pieces of each length n from 1 to ``capacity``."""
    counts, plan = np.array(counts, dtype=np.int64), PackingPlan()
    _fix_dominant(counts, capacity, plan)
    _best_fit(counts, capacity, plan)
    return plan


class WordEncoder:
    """Ids of single words, as the tokenizer gives them in a text.

    Words are normalized and cut together in one call, and the parts, of which there are fewer
    than words, are looked up in a table before the tokenizer's model is asked.
    """

    def __init__(self, tokenizer, table_bytes: int = 16 << 20):
        self.tokenizer, model = tokenizer, tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # The table must not refer back to this encoder: both would outlive their task until a full garbage collection.
        self.parts = RecentWords(lambda part: np.array([t.id for t in model.tokenize(part)], "<u4").tobytes(),
                                 table_bytes)

        # Whether letters stay whole and a comma or full stop after them is a part of its own.
        cut = tokenizer.pre_tokenizer and [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab, ab.")]
        self.plain = cut == ["ab", ",", "ab", "."]

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, words: list[bytes]) -> list[bytes]:
        text = b" ".join(words).decode()
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if (not words or text.count(" ") + 1 != len(words) or not self.tokenizer.pre_tokenizer
                or any(s in text for s in self.special)):
            if len(words) < 2:
                return [self._whole(w.decode()) for w in words]
            half = len(words) // 2  # odd words end up alone
            return self(words[:half]) + self(words[half:])
        ids, odd = [b""] * len(words), []
        for i, word in enumerate(text.split(" ")):
            if self.plain and word.isascii() and word.isalpha():
                ids[i] = self.parts[word]
            elif self.plain and word[-1:] in (",", ".") and word.isascii() and word[:-1].isalpha():
                ids[i] = self.parts[word[:-1]] + self.parts[word[-1]]
            else:
                odd.append((i, word))
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(word for _, word in odd))
        cuts = np.searchsorted([start for _, (start, _) in parts], np.cumsum([len(word) + 1 for _, word in odd])).tolist()
        found = [self.parts[part] for part, _ in parts]
        for (i, _), start, end in zip(odd, [0, *cuts], cuts):
            ids[i] = b"".join(found[start:end])
        return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 48 << 20) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut where longer than ``capacity``.

    Columns: the id, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null text counts
    as empty and gives one piece with the end id alone. ``tokenizer_file`` is a file of
    the tokenizers library that every executor can read; its tokens must not span white space.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def encode(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        @lru_cache(maxsize=1)
        def word_encoder() -> WordEncoder:  # takes much memory, so it is loaded when a word needs it
            tokenizer = Tokenizer.from_file(tokenizer_file)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return WordEncoder(tokenizer)

        def encoder(words: list[bytes]) -> list[bytes]:
            return word_encoder()(words)

        # Western text is encoded as it comes. Of other words, those that keep returning are encoded once per task.
        western = kept_western(tokenizer_file)
        stretches = western.stretches if western else lambda text: [text.encode().split()]
        table = RecentWords(encoder, table_bytes)
        for batch in slices(batches, text_col, max_bytes=1 << 20):
            split = [stretches(text.as_py() or "") for text in batch.column(text_col)]
            table.learn(set().union(*(part for parts in split for part in parts if isinstance(part, list))), encoder)
            keys, piece, start, length, ids = [], [], [], [], []
            for key, parts in zip(batch.column(id_col).to_pylist(), split):
                whole = b"".join(western.encode(part) if isinstance(part, str) else b"".join(map(table.__getitem__, part))
                                 for part in parts) + end
                for n, at in enumerate(range(0, len(whole), width)):
                    part = whole[at:at + width]
                    keys.append(key)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.schema.field(id_col).type), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, id_col: str = "doc_id",
                rows_per_group: int = 20_000) -> DataFrame:
    """``pieces`` (id, piece, length and any more columns) with ``sequence_id`` and ``offset``.

    Every sequence is gapless from offset 0 and holds at most ``capacity`` tokens.
    ``pieces`` must be cheap to read twice (write or checkpoint it first). Lengths must
    be from 1 to ``capacity``. Pieces of one length are ranked in groups of about
    ``rows_per_group``, so a length shared by many copies is spread over tasks. An empty
    input gives an empty result; repeated rows are placed separately.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)
    # Places sorted by (length, rank), to be found by binary search.
    length, rank, each, first, offset = (
        np.array(x, np.int64) for x in (plan.length, plan.rank, plan.each, plan.sequence, plan.offset))
    order = np.lexsort((rank, length))
    length, rank, each, first, offset = (x[order] for x in (length, rank, each, first, offset))
    starts = np.array([int(n) << 48 | int(r) for n, r in zip(length, rank)], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, r = size.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted(starts, (n << 48) | r, "right") - 1
        inside = r - rank[at]
        return pd.DataFrame({"sequence_id": first[at] + inside // each[at],
                             "offset": offset[at] + inside % each[at] * n})

    groups = max(1, int(counts.sum()) // rows_per_group)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(id_col, "piece")) - 1
    ranked = grouped.withColumn("_within", within).join(sizes, ["length", "_group"])
    return (ranked.withColumn("_at", place("length", F.col("_before") + F.col("_within")))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents packed: one row per piece with its ids' CRC-32 and its place.

    Columns: the id, piece, start, length, ids_crc32, sequence_id, offset. Other columns
    of ``docs`` are ignored. Join with ``token_pieces`` for the ids themselves.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
    return pack_pieces(saved(pieces.select(id_col, "piece", "start", "length",
                                           F.crc32("ids").alias("ids_crc32"))), capacity, id_col)
