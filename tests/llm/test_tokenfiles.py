"""Token files: written, read back whole and in part, and after a lost task."""

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyedflow.llm import tokenfiles
from keyedflow.llm.encoding import TextEncoder, kept_encoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: null, empty, a special token, no spaces, repeated rows, a long one.
TEXTS = [None, "", " \n\t ", "a<|endoftext|> b", "don't WE'LL 123 ½ 漢字 🙂", "x" * 5000, "same text", "same text", "word, " * 60_000]


def ids(text):
    return Tokenizer.from_file(BYTES).encode(text or "", add_special_tokens=False).ids + [0]


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/tokens"
    rows = [(7 * i % 9, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id", "x", "y"), (3, "again", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, ids string")
    tokenfiles.write_token_files(docs, folder, BYTES)
    with open(os.path.join(folder, "data", "left-behind.ids"), "wb") as f:
        f.write(b"a task that was run again")
    index = tokenfiles.token_index(spark, folder)
    found = tokenfiles.read_token_files(index, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    want, at = sorted((str(i), ids(t)) for i, t, *_ in rows), 0
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want
    for row in found:
        assert row["start"] == at and row["n_tokens"] == len(row["ids"]) // 4
        at += row["n_tokens"]
    one = tokenfiles.read_token_files(index.where("doc_id = 8"), folder).collect()
    assert [bytes(r["ids"]) for r in one] == [bytes(r["ids"]) for r in found if r["doc_id"] == 8]


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/tokens"
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, BYTES)
    assert tokenfiles.read_token_files(tokenfiles.token_index(spark, folder), folder).count() == 0


@pytest.mark.parametrize("plain", [False, True])
def test_words_on_their_own_encode_like_the_whole_text(plain):
    encoder, whole = TextEncoder(BYTES, plain, table_bytes=20_000), Tokenizer.from_file(BYTES)
    whole.encode_special_tokens = plain
    for text in [t or "" for t in TEXTS] + ["a\n\n b\t\x85c \x1c d'll  ", "é　　x<|endoftext|><|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_later_tasks_of_a_process_know_the_words_of_earlier_ones():
    encoder, whole = kept_encoder(BYTES), Tokenizer.from_file(BYTES)
    encoder.encode("some known, words")
    assert kept_encoder(BYTES) is encoder and " known" in encoder.table
    encoder.table.compute = encoder.parts.compute = None  # a word that is not known would fail now
    assert np.frombuffer(encoder.encode("some words, known"), "<u4").tolist() == whole.encode("some words, known").ids
    encoder.table.compute, encoder.parts.compute = encoder._word, encoder._part


def test_letters_end_where_the_vocabulary_ends_them():
    encoder, whole = TextEncoder(BYTES), Tokenizer.from_file(BYTES)
    for text in ["abce\u0301f", "ab\u0250c, d\u00d7e\u00f7f", "don't, d'll \u00fcber-\u00e9t\u00e9.", "ab\u0436 ab\u4e2d ab\u00aa", "a1b_c"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
