"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of all its subwords (letter runs of a word with
its ends marked, hashed into buckets), and a linear softmax over that average gives the
languages' probabilities. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample. A part of the sample that is not trained on sets the
softmax temperature and the confidence below which a prediction is rejected.

Since both layers are linear, a trained model is one score per bucket and language, and
a word's scores are summed once and reused wherever the word occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import WordTable

BUCKETS = 1 << 15
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def subwords(word: str) -> list[int]:
    """Buckets of the word with its ends marked, and of its runs of 2 to 4 letters."""
    marked = f"<{word}>"
    runs = [marked[i:i + n] for n in (2, 3, 4) for i in range(len(marked) - n + 1)]
    return [crc32(run.encode()) % BUCKETS for run in [marked, *runs]]


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0  # predictions less likely than this are rejected

    def probabilities(self, mean_scores: np.ndarray) -> np.ndarray:
        z = (mean_scores + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def sample_rows(rows: DataFrame, label: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_label`` different rows of each label, those whose ids have the smallest hashes.

    Rows whose hash is far too large for that are left out first, so about twice ``per_label``
    rows of a label meet in one task, however many it has. The labels are a model's classes
    and few, so their counts are broadcast.
    """
    place = F.xxhash64(id_col) / F.lit(2.0 ** 64) + 0.5  # even between 0 and 1
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_all"))
    near = rows.join(F.broadcast(counts), label).where(place * F.col("_all") <= 2 * per_label + 50)
    near = near.distinct()
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col)
    return (near.withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= per_label).select(rows.columns))


def one_text(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``chosen`` (the id and ``_label``; a bounded sample) with one text of each id, the first in order."""
    return (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .groupBy(id_col, "_label").agg(F.min(text_col).alias(text_col)))


def train_language_model(docs: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                         per_language: int = 400, dimensions: int = 16, epochs: int = 12, rate: float = 0.5,
                         false_rejects: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language in ``docs``.

    Rows without a label or text are not used. Executors turn texts into bucket counts; the
    driver receives only those. ``false_rejects`` is the share of right predictions on the
    calibration part that the rejection threshold may cost. Without usable rows every text
    is predicted as unknown.
    """
    usable = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = sample_rows(usable.select(id_col, F.col(label_col).alias("_label")), "_label", per_language, id_col)

    @F.pandas_udf("bucket array<int>, weight array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            buckets = [b for w in LETTERS.findall(text.lower()) for b in subwords(w)]
            found, counts = np.unique(np.array(buckets, np.int32), return_counts=True)
            out.append((found, (counts / max(1, len(buckets))).astype(np.float32)))
        return pd.DataFrame(out, columns=["bucket", "weight"])

    # The sample is bounded by per_language rows of each language, also where rows are repeated.
    rows = (one_text(usable, chosen, id_col, text_col)
            .select("_label", F.xxhash64(id_col).alias("_order"), features(text_col).alias("_x"))
            .toArrow().to_pandas().sort_values(["_order", "_label"], ignore_index=True))
    languages = sorted(rows["_label"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))

    target = np.array([languages.index(x) for x in rows["_label"]])

    def dense(at: np.ndarray) -> np.ndarray:
        x = np.zeros((len(at), BUCKETS), np.float32)
        for n, i in enumerate(at):
            x[n, rows["_x"][i]["bucket"]] = rows["_x"][i]["weight"]
        return x

    rng = np.random.default_rng(seed)
    embed = (rng.standard_normal((BUCKETS, dimensions)) * 0.1).astype(np.float32)
    linear = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    held = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~held)
    model = LanguageModel(languages, embed, bias)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = dense(part)
            hidden = x @ embed
            error = model.probabilities(hidden @ linear)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            to_embed = x.T @ (error @ linear.T)
            linear -= step * 20 * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed -= step * 200 * to_embed  # averaged inputs are small, and so are their gradients
    model.scores = embed @ linear

    check = np.flatnonzero(held) if held.any() else train
    means = np.concatenate([dense(part) @ model.scores for part in np.array_split(check, max(1, len(check) // 64))])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(means)[np.arange(len(check)), target[check]] + 1e-9).mean()

    model.temperature = min(np.geomspace(0.25, 8, 21), key=loss)
    p = model.probabilities(means)
    right = p.argmax(axis=1) == target[check]
    if right.any() and len(languages) > 1:
        model.threshold = float(min(0.5, np.quantile(p.max(axis=1)[right], false_rejects)))
    return model


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct per text: ``lang``, ``score`` (its probability) and ``accepted``.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted. Other
    texts always get a learned language; ``accepted`` is false below the model's threshold.
    """
    width = len(model.languages)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        limit = 300_000
        sums = np.zeros((limit + 1, width + 1), np.float32)  # by word: scores and number of subwords

        def add(word: str) -> int:
            row, buckets = len(table), subwords(word)
            sums[row, :width] = model.scores[buckets].sum(axis=0)
            sums[row, width] = len(buckets)
            return row

        table = WordTable(add, limit)
        for texts in batches:
            out = []
            for text in texts:
                words = LETTERS.findall(text.lower()) if text else []
                if not any(c.isalpha() for w in words for c in w):
                    out.append((UNKNOWN, 0.0, False))
                    continue
                total = np.zeros(width + 1)
                for at in range(0, len(words), 50_000):
                    part = words[at:at + 50_000]
                    if len(table) + len(part) > limit:  # rows are read right after, so none may be replaced
                        table.clear()
                    total += sums[np.fromiter(map(table.__getitem__, part), np.int64, len(part))].sum(
                        axis=0, dtype=np.float64)
                p = model.probabilities(total[:width] / total[width])
                best = int(p.argmax())
                out.append((model.languages[best], float(p[best]), bool(p[best] >= model.threshold)))
            yield pd.DataFrame(out, columns=["lang", "score", "accepted"])
        del table  # it and ``add`` refer to each other and would outlive their task until a full garbage collection

    return predict(text)
