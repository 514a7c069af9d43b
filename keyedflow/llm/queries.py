"""The operators applied to whole tables: each job takes (spark, base_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import (alignment, bpe, hamming, language, lattice, licenses, minhash, packing, shards,
                           tokenfiles, toxicity)
from keyedflow.llm.common import crc_bucket
from keyedflow.session import checkpoint_root


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4,096."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, base_dir, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = crc_bucket("doc_id", 3) == 1
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_toxicity(model).alias("p"))
    return found.select("doc_id", "held_out", "p.score", (F.col("p.score") >= 0.7).cast("int").alias("predicted"),
                        F.col("p.sentences").alias("offending"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again, as digests."""
    file = tokenizer_file("byte_bpe_50k.json")
    return bpe.token_digests(bpe.decode_ids(bpe.encode_texts(table(spark, base_dir, "documents"), file), file))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal bytes."""
    found = shards.shard_by_bytes(table(spark, base_dir, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return minhash.near_duplicates(table(spark, base_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with one label whose cosine is at least 0.98."""
    return lattice.near_vectors(table(spark, base_dir, "embeddings"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth vector, among all vectors."""
    codes = hamming.binary_codes(table(spark, base_dir, "embeddings"))
    return hamming.nearest_codes(codes, codes.where("id % 100 = 0"), 10)


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut by two vocabularies, aligned, and how usual its links are."""
    docs = table(spark, base_dir, "documents")
    return alignment.rate_links(alignment.align_tokens(
        docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files to the shared checkpoint folder, and read back."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    tokenfiles.write_token_files(table(spark, base_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    found = tokenfiles.read_token_files(tokenfiles.token_index(spark, folder), folder)
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
