"""Byte-pair encoding of whole texts with a given vocabulary, and decoding back.

A text is cut into words by the vocabulary's split pattern. The bytes of a word form
a doubly linked list of symbols. A priority queue holds the merges that its neighbours
allow, by merge rank and then from left to right. Each merge joins two symbols and may
queue up to two new merges; entries whose symbols have changed meanwhile are skipped.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyedflow.llm.common import WordTable, slices

# How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Code points that count as white space in that pattern.
SPACE = " \t\n\x0b\x0c\r\x85\xa0  -     　"
POSITION = (1 << 32) - 1


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others are numbered from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        import re

        import regex

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: b for b, letter in letters.items()}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items() if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.first = [vocab[letters[b]] for b in range(256)]
        self.rank, self.joined = {}, []  # pair of symbols -> rank, shifted past the position; rank -> symbol
        for n, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[vocab[left] << 32 | vocab[right]] = n << 32
            self.joined.append(vocab[left + right])
        self.split = regex.compile(SPLIT).findall
        self.chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Chunks are found faster than words, and most are one word: both keep the ids as bytes.
        self.words = WordTable(self.word_ids, 600_000)
        self.table = WordTable(self.chunk_ids, 600_000)

    def merge(self, word: bytes) -> list[int]:
        symbols, rank = [*map(self.first.__getitem__, word), -1], self.rank.get  # -1 merges with none
        end = len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        # The queue entry that holds for each symbol and its right neighbour, if they merge.
        due = [r if r is None else r | i
               for i, r in enumerate(map(rank, [a << 32 | b for a, b in zip(symbols, symbols[1:])]))]
        queue = [entry for entry in due if entry is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at = entry & POSITION
            if due[at] != entry:
                continue  # stale: one of the two symbols has been merged since
            gone = after[at]
            symbols[at] = new = self.joined[entry >> 32]
            symbols[gone] = -1
            after[at] = right = after[gone]
            before[right] = at
            due[at] = due[gone] = None
            if (r := rank(new << 32 | symbols[right])) is not None:
                due[at] = r = r | at
                heappush(queue, r)
            if (left := before[at]) >= 0:
                due[left] = None
                if (r := rank(symbols[left] << 32 | new)) is not None:
                    due[left] = r = r | left
                    heappush(queue, r)
        return [s for s in symbols if s >= 0]

    def word_ids(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return pack(f"<{len(ids)}I", *ids)

    def chunk_ids(self, chunk: str) -> bytes:
        if chunk.isascii() and (chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha()):
            return self.words[chunk]  # letters alone, after at most one space, are one word
        return b"".join(map(self.words.__getitem__, self.split(chunk)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Special tokens in the text get their own id."""
        if self.at_special is None or not any(s in text for s in self.special):
            return b"".join(map(self.table.__getitem__, self.chunks(text)))
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else b"".join(map(self.table.__getitem__, self.chunks(part)))
                        for part in self.at_special.split(text))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined; bytes that are not UTF-8 are replaced."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (binary, 4 bytes per token) of every whole text; null counts as empty.

    Every input row gives one row. ``tokenizer_file`` must be readable on every executor.
    """
    def run(batches):
        codec = BytePairCodec(tokenizer_file)
        for batch in slices(batches, text_col):
            ids = [codec.encode(x.as_py() or "") for x in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(ids, pa.binary())], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids; null ids give an empty text."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        codec = BytePairCodec(tokenizer_file)
        for batch in slices(batches, ids_col):
            text = [codec.decode(x.as_py() or b"") for x in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text, per row."""
    return encoded.select(
        id_col, F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
