"""A corpus pipeline: language, toxicity, near-duplicates, packing.

Each stage is a function of (spark, docs, base_dir). All but the last return the columns of
``docs`` for the documents that they keep; the last returns the packed token pieces. A
stage's result is written and read again before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import language, minhash, packing, toxicity
from keyedflow.llm.queries import table, tokenizer_file
from keyedflow.session import checkpoint_root

TOXIC = 0.7
SIMILAR = 80  # percent of shared word shingles from which texts count as near-duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is too uncertain."""
    model = language.train_language_model(docs)
    return docs.where(language.predict_language(model)["accepted"])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, as learned from the table ``labels``."""
    model = toxicity.train_toxicity_model(docs, table(spark, base_dir, "labels"))
    return docs.where(toxicity.score_toxicity(model)["score"] < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    copies = minhash.near_duplicates(docs, SIMILAR).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 4,096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the files lie in the shared checkpoint folder."""
    docs, folder = table(spark, base_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
