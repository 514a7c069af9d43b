"""Token alignment against a direct walk over both tokenizations."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyedflow.llm import alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: null, empty, spaces at the ends, control strings, no spaces, a piece mark, repeated rows, long ones.
TEXTS = [None, "", " ", "a ", " a", "two  spaces\n\n next", "<s> </s><|endoftext|> x", "x" * 3000, "▁ab", "漢字 🙂 é",
         "same text", "same text", "word, other; " * 9000, "漢字かな" * 300]


def walk(text, aligner, left, right):
    """Groups as lists of left and right ids; none when a side does not give the text back."""
    if not text:
        return []
    whole, sides = (" " + text).encode(), []
    for ids, table in ((left.encode(" " + text, add_special_tokens=False).ids, aligner.left_bytes),
                       (right.encode(text), aligner.right_bytes)):
        if b"".join(table[i] for i in ids) != whole:
            return []
        ends, at = [], 0
        for i in ids:
            at += len(table[i])
            ends.append((at, i))
        sides.append(ends)
    groups, members = [], ([], [])
    cuts = {at for at, _ in sides[0]} & {at for at, _ in sides[1]}
    for at, side, i in sorted([(at, 0, i) for at, i in sides[0]] + [(at, 1, i) for at, i in sides[1]], key=lambda x: x[:2]):
        members[side].append(i)
        if side and at in cuts:
            groups.append(members)
            members = ([], [])
    return groups


def links(groups):
    return Counter((a, b) for left, right in groups for a in left for b in right)


def tools():
    left = Tokenizer.from_file(BYTES)
    left.encode_special_tokens = True
    return alignment.TokenAligner(BYTES, PIECES, crowded=6), left, SentencePieceProcessor(model_file=PIECES)


def as_text(groups):
    return ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)


def test_random_texts():
    aligner, left, right = tools()
    rng, signs = random.Random(2), [*" \n\t\r;a1.,'é漢🙂　\x1c\x85)s{<>|", "  ", "the", "ing", "<s>", "ﬁ", "▁"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    columns = [c.to_pylist() for c in aligner.align(texts)]
    for text, *_, groups, pairs, times in zip(texts, *columns):
        want = walk(text, aligner, left, right)
        assert groups == as_text(want)
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs, times)} == links(want)


def test_counts_over_all_texts(spark):
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int")
    aligned, want = alignment.align_tokens(docs, BYTES, PIECES), {}
    made = tools()
    groups = [walk(t, *made) for t in TEXTS]
    held = Counter(pair for g in groups for pair in links(g))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    for i, g in enumerate(groups):
        found = links(g)
        want[i] = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                   sum(n for pair, n in found.items() if held[pair] == most[pair[0]]),
                   sum(n * held[pair] for pair, n in found.items()),
                   hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")
    for common_rows in (0, 40, 1 << 20):  # all counts shuffled, some of them, none
        got = {r[0]: tuple(r[1:]) for r in alignment.rate_links(aligned, common_rows=common_rows).collect()}
        assert got == want
    assert alignment.rate_links(alignment.align_tokens(docs.limit(0), BYTES, PIECES)).count() == 0
