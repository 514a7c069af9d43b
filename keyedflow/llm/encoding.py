"""Encoding of whole texts with a tokenizer of the tokenizers library, each word once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from struct import pack

import numpy as np
import regex

from keyedflow.llm.bpe import SPACE, SPLIT, byte_letters
from keyedflow.llm.common import RecentWords

# Letters of the Latin blocks, all of them letters in the vocabulary's pattern too.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


class TextEncoder:
    """Token ids of texts, as the library gives them without special tokens added.

    Byte-level vocabularies never join a word with the white space after it, nor letters with the
    signs after them. So the words of a text, each with the white space before it, and the signs
    that follow them are encoded on their own and looked up when they return. A new word of Latin
    letters goes to the library's model; others are cut by the vocabulary's pattern first.
    Other vocabularies encode each text in one call. Special tokens inside a text get their own
    id, or with ``plain_special`` count as ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain_special: bool = False, table_bytes: int = 48 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_special
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        cutter = spec["pre_tokenizer"] or {}
        self.by_word = (spec["normalizer"] is None and cutter.get("type") == "ByteLevel"
                        and cutter.get("use_regex", True) and not cutter["add_prefix_space"])
        added = [] if plain_special else [t["content"] for t in spec["added_tokens"]]
        self.at_special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        # Letters count as a whole word only if no other character outside ASCII follows, which may be a letter.
        self.words = re.compile(f" ?[{LATIN}]++(?![^\\x00-\\x7F])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.plain = re.compile(f" ?[{LATIN}]+").fullmatch
        self.cut = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])").search
        self.split = regex.compile(SPLIT).findall
        self.letters = byte_letters()
        self.parts = RecentWords(self._part, table_bytes // 8)
        self.table = RecentWords(self._word, table_bytes - table_bytes // 8)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        # The model reads a letter for every byte; of printable ASCII only the space has another one.
        letters = (part.replace(" ", self.letters[32]) if part.isascii() and part.isprintable()
                   else part.encode().decode("latin-1").translate(self.letters))
        ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if self.plain(word):
            return self._part(word)
        return b"".join(map(self.parts.__getitem__, self.split(word)))

    def _stretches(self, text: str, size: int = 1 << 20) -> Iterator[str]:
        """The text in stretches of about ``size`` characters that end where a word ends."""
        at = 0
        while len(text) - at > size and (end := self.cut(text, at + size)):
            yield text[at:end.start()]
            at = end.start()
        yield text[at:]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(text)
        parts = self.at_special.split(text) if self.at_special else [text]
        return b"".join(self._whole(part) if odd else b"".join(
            b"".join(map(self.table.__getitem__, self.words(stretch))) for stretch in self._stretches(part))
                        for odd, part in ((n % 2, part) for n, part in enumerate(parts)))


def kept_encoder(tokenizer_file: str, table_bytes: int = 256 << 20) -> TextEncoder:
    """The encoder of this Python process, which its later tasks use again with the words it knows."""
    return _kept(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns, table_bytes)


@lru_cache(maxsize=1)
def _kept(tokenizer_file: str, changed: int, table_bytes: int) -> TextEncoder:
    return TextEncoder(tokenizer_file, table_bytes=table_bytes)


# Letters of Western European languages in lower case. With printable ASCII, they mean the same in every version of Unicode.
WESTERN = "a-zß-öø-ſ"
# Vocabularies of lower-case words: how they normalize and cut a text.
LOWER = ["NFC", "Replace", "Lowercase"]
LOWER_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WesternEncoder:
    """Token ids of Western European text, for a vocabulary of lower-case words with a mark at their end.

    Such text is ready for merging once it is in lower case and cut by one pattern, and tiktoken merges
    faster than the tokenizers library. It knows no mark at the end of a word, so a space stands for it.
    """

    def __init__(self, spec: dict):
        from tiktoken import Encoding
        from tokenizers.models import BPE

        vocab, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        inside, final = BPE(vocab=vocab, merges=merges), BPE(vocab=vocab, merges=merges, end_of_word_suffix=mark)
        letters = byte_letters()
        byte_of = {letter: b for b, letter in letters.items()}
        ranks, ids = {}, []
        for token in [*letters.values(), *(letter + mark for letter in letters.values()), *map("".join, merges)]:
            word = token.removesuffix(mark)
            # tiktoken joins whatever gives a known token. Those that the merges never lead to must stay unknown to it.
            if len((inside if word == token else final).tokenize(word)) == 1:
                ranks[bytes(map(byte_of.__getitem__, word)) + b" " * (word != token)] = len(ids)
                ids.append(vocab[token])
        self.ids = np.array(ids, "<u4")
        self.merge = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.other = re.compile(f"[^\\t\\n\\r -~À-ÖØ-Þ{WESTERN}]").search
        self.blocks = re.compile(r"(?s:.{1,1048576})\S*").findall  # a long text in parts that end where a word ends
        self.parts = re.compile(LOWER_SPLIT.replace(r"\p{L}", WESTERN).replace(r"\p{N}", "0-9")).findall

    def stretches(self, text: str) -> list[str | list[bytes]]:
        """The text in order: Western stretches as they are, and the words that ``encode`` is not made for."""
        if any(s in text for s in self.special):
            return [text.encode().split()]
        if not self.other(text):
            return [text]
        return [" ".join(words).encode().split() if other else " ".join(words)
                for other, words in groupby(text.split(" "), lambda word: self.other(word) is not None)]

    def encode(self, text: str) -> bytes:
        """The ids of Western text as little-endian unsigned 32-bit integers."""
        return b"".join(self.ids[self.merge(" ".join(self.parts(block.lower())) + " ")].tobytes()
                        for block in self.blocks(text))


def kept_western(tokenizer_file: str) -> WesternEncoder | None:
    """This Python process's encoder of Western text, used again by later tasks; None if the vocabulary is of another kind."""
    return _kept_western(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


@lru_cache(maxsize=1)
def _kept_western(tokenizer_file: str, changed: int) -> WesternEncoder | None:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    steps = (spec["normalizer"] or {}).get("normalizers", []), (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    fits = ([step["type"] for step in steps[0]] == LOWER
            and (steps[0][1]["pattern"], steps[0][1]["content"]) == ({"Regex": r"\s+"}, " ")
            and [step["type"] for step in steps[1]] == ["Split", "ByteLevel"]
            and steps[1][0]["pattern"] == {"Regex": LOWER_SPLIT}
            and (steps[1][0]["behavior"], steps[1][0]["invert"]) == ("Removed", True)
            and not (steps[1][1]["add_prefix_space"] or steps[1][1]["use_regex"])
            and model["type"] == "BPE" and model["end_of_word_suffix"]
            and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "ignore_merges")))
    return WesternEncoder(spec) if fits else None
