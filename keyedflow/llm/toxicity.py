"""Toxicity of texts and of their sentences, learned from labels of whole texts only.

Multiple-instance learning: a sentence is toxic with a probability that comes from its
words, and a text is toxic if at least one of its sentences is (noisy-or, with a small
leak for texts without evidence). Training fits the text probability to the labels, so the
model finds out by itself which sentences make a text toxic, and scoring can point at them.

Each different word of a sentence adds its weight, so several weak signs in one sentence
weigh more than one. Sentences with the same signs count once: a repeated line is no new
evidence, and a long text without signs scores no higher than a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import WordTable
from keyedflow.llm.language import one_text, sample_rows

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word's beginnings of 4 to 6 letters, which inflected forms share; a shorter word itself.

    Longer words are no features of their own: most are too rare to learn from.
    """
    return [word[:n] for n in (4, 5, 6) if len(word) >= n] or [word]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float  # of a sentence, before its words add their weights
    leak: float  # -log(1 - probability) of a text without evidence

    def of_word(self, word: str) -> float:
        get = self.weights.get
        return sum(get(f, 0.0) for f in word_features(word))


def _soft_plus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _lower(text: str) -> str:
    """Lower case, with letters left alone whose lower case is longer, so that places stay the same."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", per_label: int = 1500, least_texts: int = 3,
                         iterations: int = 400, rate: float = 0.05, shrink: float = 2e-4) -> ToxicityModel:
    """Fit on at most ``per_label`` labelled whole texts of each label (0 and 1).

    Only features in at least ``least_texts`` toxic texts of the sample, and in a clearly
    larger share of toxic than of other texts, can count as evidence. Rows without label,
    id or text are not used; without texts of both labels every text scores near 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = sample_rows(known.select(id_col, F.col(label_col).alias("_label")), "_label", per_label, id_col)

    @F.pandas_udf("array<array<string>>")
    def sentences(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [[f for w in sorted(set(WORD.findall(s))) for f in word_features(w)]
                                    for s in SENTENCE.findall(t.lower())])

    rows = (one_text(docs.where(F.col(text_col).isNotNull()), chosen, id_col, text_col)
            .select("_label", F.xxhash64(id_col).alias("_order"), sentences(text_col).alias("_sentences")))
    # Which features can count is found in Spark; the driver gets only those.
    seen = (rows.select("_label", F.explode(F.array_distinct(F.flatten("_sentences"))).alias("feature"))
            .groupBy("feature").agg(F.sum("_label").alias("toxic"), F.count(F.lit(1)).alias("all")))
    sizes = {r["_label"]: r["count"] for r in chosen.groupBy("_label").count().collect()}
    if set(sizes) != {0, 1}:
        return ToxicityModel({}, -12.0, 1e-4)
    other = sizes[1] / sizes[0]
    evidence = seen.where((F.col("toxic") >= least_texts)
                          & (F.col("toxic") > 4 * other * (F.col("all") - F.col("toxic") + 0.25)))
    names = sorted(r["feature"] for r in evidence.select("feature").collect())
    index = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def indexed(texts: pd.Series) -> pd.Series:
        signs = texts.map(lambda t: {tuple(index[f] for f in s if f in index) for s in t})
        return signs.map(lambda t: sorted(t - {()}))

    texts = rows.select("_label", "_order", indexed("_sentences").alias("x")).toArrow().to_pandas()
    texts = texts.sort_values(["_order", "_label"], ignore_index=True)
    label = texts["_label"].to_numpy(np.float64)
    feature, sentence, text = [], [], []
    for t, found in enumerate(texts["x"]):
        for s in found:
            feature.extend(s)
            sentence.extend([len(text)] * len(s))
            text.append(t)
    feature, sentence, text = (np.array(x, np.int64) for x in (feature, sentence, text))

    # Adam on the noisy-or likelihood: P(toxic) = 1 - exp(-leak - sum of softplus(z) over sentences).
    w = np.ones(len(names) + 2)  # features, then the sentence bias and the leak before its softplus
    w[-2:] = -6.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for n in range(1, iterations + 1):
        z = np.bincount(sentence, w[feature], len(text)) + w[-2]
        total = np.bincount(text, _soft_plus(z), len(texts)) + _soft_plus(w[-1])
        by_total = np.where(label == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0) / len(texts)
        by_z = by_total[text] / (1 + np.exp(-z))
        gradient = np.concatenate([np.bincount(feature, by_z[sentence], len(names)),
                                   [by_z.sum(), by_total.sum() / (1 + np.exp(-w[-1]))]])
        gradient[:-2] += shrink / 10
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w -= rate * first / (1 - 0.9 ** n) / (np.sqrt(second / (1 - 0.99 ** n)) + 1e-8)
        w[:-2] = np.maximum(w[:-2], 0)  # words are evidence for toxicity, never against it
    weights = {f: float(x) for f, x in zip(names, w) if x > 0.01}
    return ToxicityModel(weights, float(w[-2]), float(_soft_plus(w[-1])))


def score_toxicity(model: ToxicityModel, text: Column | str = "text", offending: float = 0.5) -> Column:
    """A struct per text: ``score`` (0 to 1) and ``sentences``, those with a probability of
    at least ``offending``, as (start, end, score) in characters of the text.

    A text without evidence, also an empty or null one, has the leak's small score and no sentences.
    """
    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight_of = WordTable(model.of_word)
        for texts in batches:
            out = []
            for text in texts:
                lower, total, found, counted = _lower(text or ""), model.leak, [], set()
                if any(map(weight_of.__getitem__, WORD.findall(lower))):
                    for m in SENTENCE.finditer(lower):
                        signs = frozenset(w for w in WORD.findall(m[0]) if weight_of[w])
                        if not signs:
                            continue
                        z = float(_soft_plus(model.bias + sum(weight_of[w] for w in sorted(signs))))
                        if signs not in counted:
                            counted.add(signs)
                            total += z
                        if (p := -np.expm1(-z)) >= offending:
                            found.append((m.start(), m.end(), float(p)))
                out.append((float(-np.expm1(-total)), found))
            yield pd.DataFrame(out, columns=["score", "sentences"])

    return score(text)
