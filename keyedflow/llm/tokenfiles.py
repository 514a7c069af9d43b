"""Token ids on disk: one compressed frame per document, readable one document at a time.

Documents are put in id order and cut into files. Short documents compress badly alone, so
all frames share a Zstandard dictionary that is trained on serialized ids. A folder holds

* ``data/``: the files. Each has a header (``HEADER``: a mark, the bytes per id, the SHA-256 of
  the dictionary), then the frames back to back;
* ``dictionary``: a table with the dictionary and its SHA-256;
* ``index``: a table with the place of every document: its file, the frame's offset and size,
  its number of ids, and the number of ids in all documents before it.

The index names the files that count. A task that is run again writes a file of its own, so
what a lost executor left behind is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from keyedflow.llm.common import slices
from keyedflow.llm.encoding import TextEncoder, kept_encoder

MARK = b"ids\x00"
HEADER = "<4sI32s"  # mark, bytes per id, SHA-256 of the dictionary
WIDTHS = {2: "<u2", 4: "<u4"}


def _file_system(folder: str):
    """The file system of a folder that all executors share, and the folder's path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (LocalFileSystem(), folder)


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for data like ``samples``; their bare content if these are too few."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(content: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", sample_docs: int = 2000, level: int = 3) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to ``folder``, which must be new.

    Null counts as empty and gives the end id alone. Rows come in ascending id order, null ids
    first; rows with equal ids are all kept, in an order that their texts decide. The dictionary is
    trained on the beginnings (4,096 characters) of about ``sample_docs`` rows, chosen by a hash.
    ``tokenizer_file`` and ``folder`` must be the same places on every executor.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    count = max(rows.count(), sample_docs)
    begins = (rows.where(F.pmod(F.xxhash64(id_col, "_text"), F.lit(count)) < sample_docs)
              .select(F.substring("_text", 1, 4096).alias("t")).limit(sample_docs))
    encoder = TextEncoder(tokenizer_file)
    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    kind = WIDTHS[width]
    content = train_dictionary([np.frombuffer(encoder.encode(r["t"]), "<u4").astype(kind).tobytes()
                                for r in begins.collect()])
    digest = hashlib.sha256(content).digest()
    spark.createDataFrame([(digest, content)], "sha256 binary, content binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        import zstandard
        from pyspark import TaskContext

        system, base = _file_system(folder)
        system.create_dir(f"{base}/data", recursive=True)
        name, part = f"{uuid.uuid4().hex}.ids", TaskContext.get().partitionId()
        encoder = kept_encoder(tokenizer_file)
        compress = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(content)).compress
        offset, before = struct.calcsize(HEADER), 0
        with system.open_output_stream(f"{base}/data/{name}") as out:
            out.write(struct.pack(HEADER, MARK, width, digest))
            for batch in slices(batches, "_text"):
                sizes, counts = [], []
                for text in batch.column("_text"):
                    ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                    frame = compress(ids.astype(kind).tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(ids))
                sizes, counts = np.array(sizes, np.int64), np.array(counts, np.int64)
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col), pa.array([part] * n, pa.int32()), pa.array([name] * n),
                     pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array(before + np.cumsum(counts) - counts), pa.array(counts)],
                    [id_col, "part", "file", "offset", "size", "before", "n_tokens"])
                offset, before = offset + int(sizes.sum()), before + int(counts.sum())

    id_kind = docs.schema[id_col].dataType.simpleString()
    tie = F.xxhash64("_text")
    ordered = rows.repartitionByRange(F.col(id_col), tie).sortWithinPartitions(F.col(id_col), tie, "_text")
    ordered.mapInArrow(write, f"`{id_col}` {id_kind}, part int, file string, offset long, size long, before long, "
                              "n_tokens long").write.parquet(f"{folder}/index")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the files of ``folder``, with ``start``, the number of ids before it."""
    index = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(  # one row per file
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (index.join(F.broadcast(files), "part").withColumn("start", F.col("_start") + F.col("before"))
            .drop("part", "before", "_start"))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``index`` (any rows of ``token_index``) with ``ids``, little-endian unsigned 32-bit integers.

    Only the frames of these rows are read. A file whose header names another dictionary is an error.
    """
    content = bytes(index.sparkSession.read.parquet(f"{folder}/dictionary").first()["content"])
    digest = hashlib.sha256(content).digest()

    def read(batches):
        import zstandard

        system, base = _file_system(folder)
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(content)).decompress
        name = source = kind = None
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size")))
            held, rows, first = [], 0, 0
            for file, offset, size in places:
                if file != name:
                    if source:
                        source.close()
                    name, source = file, system.open_input_file(f"{base}/data/{file}")
                    mark, width, found = struct.unpack(HEADER, source.read(struct.calcsize(HEADER)))
                    if mark != MARK or found != digest:
                        raise ValueError(f"{file} was not written with the dictionary of {folder}")
                    kind = WIDTHS[width]
                source.seek(offset)
                held.append(np.frombuffer(decompress(source.read(size)), kind).astype("<u4").tobytes())
                rows += len(held[-1])
                if rows > 16 << 20:
                    yield with_ids(batch.slice(first, len(held)), held)
                    first, held, rows = first + len(held), [], 0
            if held:
                yield with_ids(batch.slice(first, len(held)), held)
        if source:
            source.close()

    def with_ids(batch, ids):
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return index.mapInArrow(read, StructType([*index.schema.fields, StructField("ids", BinaryType())]))
