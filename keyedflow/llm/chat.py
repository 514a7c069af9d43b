"""Conversations as prefix trees: shared initial turns are formatted and emitted once.

Every turn is identified by a digest of all turns up to it. Where conversations branch, most
of them follow the main branch. A conversation is sorted by the turns at which it leaves a
main branch, latest first, which are few however long it is. This puts conversations that
begin alike side by side, in depth-first order, so one pass over a partition emits each tree:
a turn already on the current path is shared, any other is a new node. A node carries its
tokens, the position of its first token on its path, and the intervals of earlier tokens that
it may attend to, its ancestors.
"""

from __future__ import annotations

import re
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import saved, text_or_empty

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Text in which no control string can occur: each ``<|`` gets a backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, rest = formatted.removeprefix(START).split("\n", 1)
    return unescape_role(role), unescape(rest[:rest.index(END)])


def _chained(batches):
    """Number the turns of each conversation and chain their digests; rows come in order."""
    conversation, at, digest = object(), 0, b""
    for batch in batches:
        nodes, numbers, parents = [], [], []
        for c, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
            if c != conversation:
                conversation, at, digest = c, 0, b""
            parents.append(digest)
            digest = blake2b(b"%s%d:%s%s" % (digest, len(role.encode()), role.encode(), text.encode()),
                             digest_size=16).digest()
            nodes.append(digest)
            numbers.append(at)
            at += 1
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("conv_id", "role", "text")), pa.array(numbers, pa.int64()),
             pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
            ["conv_id", "role", "text", "number", "node", "parent"])


def _branch_paths(chained: DataFrame) -> DataFrame:
    """Per conversation its sort key ``path``: where it leaves a main branch, and its end.

    Leaving a main branch at least halves the conversations that go the same way, so a key has
    at most log2(conversations) + 2 entries.
    """
    nodes = chained.groupBy("parent", "node").agg(F.count(F.lit(1)).alias("n"))
    main = nodes.groupBy("parent").agg(F.max(F.struct("n", "node")).alias("most")).select("most.node")
    left = chained.select("conv_id", "number", "node").join(nodes.select("node").join(main, "node", "left_anti"), "node")
    ends = chained.groupBy("conv_id").agg((F.max("number") + 1).alias("number"))
    steps = left.select("conv_id", "number", "node").union(ends.select("conv_id", "number", F.lit(b"")))
    # Numbers are negative in the key, so that conversations that leave a branch later come first.
    path = F.transform("steps", lambda s: F.struct((-s["number"]).alias("number"), s["node"].alias("node")))
    return (steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("number", "node"))).alias("steps"))
            .select("conv_id", path.alias("path")))


def _depth_first(tokenizer_file: str, trained_role: str):
    names = ["conv_id", "number", "tree", "start", "end", "position", "attends", "ids", "loss_start", "loss_end"]

    def run(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True  # control strings of the vocabulary are ordinary text here

        def ids_of(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        tree, length = TaskContext.get().partitionId() << 40, 0
        path: list[tuple] = []  # (node, start, end, position after it, intervals up to and with it)
        for batch in batches:
            rows = []
            columns = ("conv_id", "number", "role", "text", "node")
            for c, number, role, text, node in zip(*(batch.column(n).to_pylist() for n in columns)):
                if number < len(path) and path[number][0] == node:
                    _, start, end, after, _ = path[number]
                    rows.append((c, number, tree, start, end, after - (end - start), None, None, None, None))
                    continue
                del path[number:]
                if not path:
                    tree, length = tree + 1, 0
                position, seen = (path[-1][3], path[-1][4]) if path else (0, ())
                head, body = ids_of(f"{START}{escape_role(role)}\n"), ids_of(escape(text))
                ids = head + body + ids_of(f"{END}\n")
                trained = role == trained_role
                rows.append((c, number, tree, length, length + len(ids), position,
                             [{"start": a, "end": b} for a, b in seen], ids,
                             len(head) if trained else 0, len(head) + len(body) if trained else 0))
                start, length = length, length + len(ids)
                joined = (*seen[:-1], (seen[-1][0], length)) if seen and seen[-1][1] == start else (*seen, (start, length))
                path.append((node, start, length, position + len(ids), joined))
            if rows:
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 5, pa.list_(span),
                         pa.list_(pa.int32()), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return run


def prefix_trees(conversations: DataFrame, tokenizer_file: str, trained_role: str = "assistant") -> DataFrame:
    """One row per turn of every conversation (conv_id, turn, role, text), with its place in a tree.

    ``number`` is the turn's place in its conversation, ``tree`` the token sequence that holds it,
    ``start`` and ``end`` its tokens there, ``position`` the position id of its first token. The
    first conversation with a turn also has the turn's ``ids``, the intervals ``attends`` of
    ancestors' tokens, and ``loss_start`` to ``loss_end``, the part of ``ids`` to train on;
    for others these are null.

    Turns are ordered by turn, role and text; null roles and texts count as empty. Beginnings
    of any length are merged within a partition. A conversation is read as a stream, so it may
    have any number of turns.
    """
    turns = conversations.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    chained = saved(turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                    .mapInArrow(_chained, f"conv_id {kind}, role string, text string, number long, node binary, parent binary"))
    return saved(chained.join(_branch_paths(chained), "conv_id").repartitionByRange("path", "conv_id")
                 .sortWithinPartitions("path", "conv_id", "number").select("conv_id", "number", "role", "text", "node")
                 .mapInArrow(_depth_first(tokenizer_file, trained_role), f"""
                     conv_id {kind}, number long, tree long, start long, end long, position long,
                     attends array<struct<start: long, end: long>>, ids array<int>, loss_start long, loss_end long"""))


def conversation_digests(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each conversation read back from the tokens of its path: what it says and what is trained on."""
    kind = trees.schema["conv_id"].dataType.simpleString()

    def decoded(batches):
        from tokenizers import Tokenizer

        decode = Tokenizer.from_file(tokenizer_file).decode_batch
        for batch in batches:
            ids, a, b = (batch.column(n).to_pylist() for n in ("ids", "loss_start", "loss_end"))
            turns = decode(ids, skip_special_tokens=False)
            trained = decode([x[i:j] for x, i, j in zip(ids, a, b)], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("start"), pa.array(turns, pa.string()),
                 pa.array(map(unescape, trained), pa.string())], ["tree", "start", "turn", "trained"])

    def digests(batches):
        conversation, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def out():
            n, said, chars, loss, formatted = state
            row = (conversation, n, said.hexdigest(), chars, loss.hexdigest(), formatted)
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for c, turn, trained in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "trained"))):
                if state is None or c != conversation:
                    if state is not None:
                        yield out()
                    conversation, state = c, [0, sha256(), 0, sha256(), 0]
                role, text = parse_turn(turn)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(turn)
        if state is not None:
            yield out()

    nodes = (trees.where("ids is not null").select("tree", "start", "ids", "loss_start", "loss_end")
             .mapInArrow(decoded, "tree long, start long, turn string, trained string"))
    return (trees.select("conv_id", "number", "tree", "start").join(nodes, ["tree", "start"])
            .repartition("conv_id").sortWithinPartitions("conv_id", "number")
            .select("conv_id", "turn", "trained").mapInArrow(digests, f"""
                conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
                formatted_chars long"""))
