"""Periodic runs of words against a brute-force search."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from keyedflow.llm import periodic


def brute_force(words, min_length):
    """All (start, length, period) of runs, by comparing every word with the one a period later."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start:
                if end - start >= period and end - start + period >= min_length:
                    found.setdefault((start, end - start + period), period)
                start = end
            else:
                start += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs(words, min_length):
    return sorted(zip(*(x.tolist() for x in periodic.find_runs(np.array(words, np.int64), min_length))))


def test_runs_of_all_short_sequences():
    for n in range(13):
        for words in itertools.product((0, 1), repeat=n):
            assert runs(words, 2) == brute_force(words, 2)


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_repetitive_sequences(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(5, 120):
            if words and rng.random() < 0.6:
                at = rng.randrange(len(words))
                words += words[at:at + rng.randint(1, 12)] * rng.randint(1, 5)
            else:
                words += [rng.randrange(3) for _ in range(rng.randint(1, 4))]
        assert runs(words, 12) == brute_force(words, 12)


# Made-up texts: null, empty, white space only, runs at both ends, two runs that overlap, other white space.
TEXTS = [None, "", " \n\t", "one two three", "a b c " * 6, "x " + "a b " * 7 + "b a " * 7 + "y", "no cut \x1c here",
         "word " * 5000, "word " * 5000, "p q r s t u " * 2 + "p"]


def test_collapsed_texts(spark):
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = periodic.collapse_runs(docs)
    digests = {r["doc_id"]: r for r in periodic.run_digests(found).collect()}
    for row in found.collect():
        words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in TEXTS[row["doc_id"]] or "").split(" ") if w]
        want = brute_force(words, 12) if len(words) < 1000 else [(0, 5000, 1)]
        want.sort(key=lambda r: (r[0], r[2]))
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        digest = digests[row["doc_id"]]
        longest = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (digest["start"], digest["length"], digest["period"]) == longest and digest["n_runs"] == len(want)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        assert digest["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert periodic.run_digests(periodic.collapse_runs(docs.limit(0))).count() == 0
