"""Per-key folds: the streaming forms of the running operators.

A fold keeps one small state tuple per key and turns each input row, in arrival
order, into zero or more output rows. The batch forms of the same operators are
prefix aggregates (``operators.scan``); the folds here define the same results
row by row for ``transformWithState``.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import types as T

L, D, S, B, I = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def _greater(a: float, b: float) -> bool:
    """``a > b`` in Spark's ordering, where NaN is above every number."""
    if _nan(a):
        return not _nan(b)
    if _nan(b):
        return False
    return a > b


@dataclass
class Fold:
    """Base class: ``state_schema``, ``output_schema``, ``initial()`` and ``step()``."""

    state_schema: T.StructType = field(init=False)
    output_schema: T.StructType = field(init=False)

    def initial(self) -> tuple:
        raise NotImplementedError

    def step(self, key, state: tuple, row) -> tuple[tuple, list[tuple]]:
        raise NotImplementedError


class RunningCount(Fold):
    """Running number of rows per key: ``(order..., key, cnt)``."""

    def __init__(self, key: str, order: list[str], key_type=S, order_types=None, out: str = "cnt"):
        self.key, self.order = key, order
        order_types = order_types or [L] * len(order)
        self.state_schema = _schema(("n", L))
        self.output_schema = _schema(*zip(order, order_types), (key, key_type), (out, L))

    def initial(self):
        return (0,)

    def step(self, key, state, row):
        n = state[0] + 1
        return (n,), [tuple(row[c] for c in self.order) + (key, n)]


class RunningWordCount(RunningCount):
    """Running total per word in (line_id, pos) order: ``(line_id, pos, word, running_count)``."""

    def __init__(self):
        super().__init__("word", ["line_id", "pos"], S, [L, I], "running_count")
        self.output_schema = _schema(("line_id", L), ("pos", I), ("word", S), ("running_count", L))

    def step(self, key, state, row):
        n = state[0] + 1
        return (n,), [(row["line_id"], row["pos"], key, n)]


class RunningMaxKeepFirst(Fold):
    """``(seq, id, ts, temp)``: running max temp, ts of the key's first kept row."""

    def __init__(self):
        self.state_schema = _schema(("seen", B), ("first_ts", L), ("mx", D))
        self.output_schema = _schema(("seq", L), ("id", S), ("ts", L), ("temp", D))

    def initial(self):
        return (False, None, None)

    def step(self, key, state, row):
        seen, first_ts, mx = state
        if not seen:
            seen, first_ts, mx = True, row["ts"], row["temp"]
        elif _greater(row["temp"], mx):
            mx = row["temp"]
        return (seen, first_ts, mx), [(row["seq"], key, first_ts, mx)]


class RunningMaxRow(Fold):
    """``(seq, id, max_seq, ts, temp)``: the row holding the max; earliest wins ties."""

    def __init__(self):
        self.state_schema = _schema(("seq", L), ("ts", L), ("temp", D))
        self.output_schema = _schema(("seq", L), ("id", S), ("max_seq", L), ("ts", L), ("temp", D))

    def initial(self):
        return (None, None, None)

    def step(self, key, state, row):
        if state[0] is None or _greater(row["temp"], state[2]):
            state = (row["seq"], row["ts"], row["temp"])
        return state, [(row["seq"], key, state[0], state[1], state[2])]


class RunningReduceMax(Fold):
    """``(seq, id, ts, temp)``: running max temp next to the current row's own ts."""

    def __init__(self):
        self.state_schema = _schema(("mx", D))
        self.output_schema = _schema(("seq", L), ("id", S), ("ts", L), ("temp", D))

    def initial(self):
        return (None,)

    def step(self, key, state, row):
        mx = row["temp"] if state[0] is None or _greater(row["temp"], state[0]) else state[0]
        return (mx,), [(row["seq"], key, row["ts"], mx)]


class JumpAlert(Fold):
    """``(seq, id, prev_temp, temp)`` when consecutive values differ by more than ``limit``."""

    def __init__(self, limit: float = 10.0):
        self.limit = limit
        self.state_schema = _schema(("last", D), ("has", B))
        self.output_schema = _schema(("seq", L), ("id", S), ("prev_temp", D), ("temp", D))

    def initial(self):
        return (None, False)

    def step(self, key, state, row):
        last, has = state
        cur = row["temp"]
        out = []
        if has and not _nan(cur) and not _nan(last) and abs(cur - last) > self.limit:
            out.append((row["seq"], key, last, cur))
        return (cur, True), out


class CountChangelog(Fold):
    """``(seq, is_add, id, cnt)``: retract the previous count, add the new one."""

    def __init__(self):
        self.state_schema = _schema(("n", L))
        self.output_schema = _schema(("seq", L), ("is_add", B), ("id", S), ("cnt", L))

    def initial(self):
        return (0,)

    def step(self, key, state, row):
        n = state[0]
        out = [(row["seq"], False, key, n)] if n else []
        out.append((row["seq"], True, key, n + 1))
        return (n + 1,), out


class MeanChangelog(Fold):
    """``(seq, is_add, id, temp_avg)``: the mean after each row, emitted when it changes.

    The sum of the finite values is kept exactly, as a whole number (in hexadecimal text) times a
    power of two; ``odd`` is the sum of all others: 0, an infinity or NaN.
    """

    def __init__(self, order: str = "seq", key: str = "id", value: str = "temp", out: str = "temp_avg", key_type=S):
        self.order, self.value = order, value
        self.state_schema = _schema(("digits", S), ("power", L), ("n", L), ("odd", D))
        self.output_schema = _schema((order, L), ("is_add", B), (key, key_type), (out, D))

    def initial(self):
        return ("0x0", 0, 0, 0.0)

    def step(self, key, state, row):
        digits, power, n, odd = state
        total, t = Fraction(int(digits, 16)) * Fraction(2) ** power, row[self.value]
        before = odd if odd else total / n if n else None  # NaN and the infinities are true
        if math.isfinite(t):
            total += Fraction(t)
        else:
            odd += t
        after = odd if odd else total / (n + 1)
        power = 1 - total.denominator.bit_length()
        state = hex(total.numerator), power, n + 1, odd
        if before is None:
            return state, [(row[self.order], True, key, float(after))]
        if before == after or (_nan(before) and _nan(after)):
            return state, []
        return state, [(row[self.order], False, key, float(before)), (row[self.order], True, key, float(after))]


class Top2Changelog(Fold):
    """``(seq, id, is_add, rank, temp)``: retract the previous top-2 list, add the new."""

    def __init__(self):
        self.state_schema = _schema(("a", D), ("b", D))
        self.output_schema = _schema(("seq", L), ("id", S), ("is_add", B), ("rank", I), ("temp", D))

    def initial(self):
        return (None, None)

    def step(self, key, state, row):
        old = [v for v in state if v is not None]
        out = [(row["seq"], key, False, i + 1, v) for i, v in enumerate(old)]
        new = sorted(old + [row["temp"]], reverse=True)[:2]
        out += [(row["seq"], key, True, i + 1, v) for i, v in enumerate(new)]
        return (new[0], new[1] if len(new) > 1 else None), out


class CountTumble(Fold):
    """``(id, window_no, first_seq, last_seq, cnt)`` for each full block of ``n`` rows."""

    def __init__(self, n: int = 10):
        self.n = n
        self.state_schema = _schema(("r", L), ("first", L))
        self.output_schema = _schema(("id", S), ("window_no", L), ("first_seq", L), ("last_seq", L),
                                     ("cnt", L))

    def initial(self):
        return (0, None)

    def step(self, key, state, row):
        r, first = state
        r += 1
        if (r - 1) % self.n == 0:
            first = row["seq"]
        out = [(key, r // self.n, first, row["seq"], self.n)] if r % self.n == 0 else []
        return (r, first), out


class CountSlide(Fold):
    """``(id, seq, first_seq, cnt)`` on every ``step``-th row: the last ``n`` rows."""

    def __init__(self, n: int = 10, step: int = 2):
        self.n, self.every = n, step
        self.state_schema = _schema(("r", L), ("recent", T.ArrayType(L)))
        self.output_schema = _schema(("id", S), ("seq", L), ("first_seq", L), ("cnt", L))

    def initial(self):
        return (0, [])

    def step(self, key, state, row):
        r, recent = state[0] + 1, (list(state[1]) + [row["seq"]])[-self.n:]
        out = [(key, row["seq"], recent[0], len(recent))] if r % self.every == 0 else []
        return (r, recent), out


class FirstSeen(Fold):
    """``(word, first_line_id)`` the first time a key appears."""

    def __init__(self, key: str = "word", order: str = "line_id"):
        self.order = order
        self.state_schema = _schema(("seen", B))
        self.output_schema = _schema((key, S), ("first_" + order, L))

    def initial(self):
        return (False,)

    def step(self, key, state, row):
        if state[0]:
            return state, []
        return (True,), [(key, row[self.order])]


class NewOffsets(Fold):
    """Drops replayed queue messages, in whatever order files or batches bring them.

    Keyed by (topic, partition); emits the message rows unchanged. The state lists the
    ranges of offsets seen, first and last of each: gapless offsets need one range.
    """

    def __init__(self, schema: T.StructType, offset: str = "msg_offset"):
        self.offset = offset
        self.names = [f.name for f in schema.fields]
        self.state_schema = _schema(("seen", T.ArrayType(L)))
        self.output_schema = schema

    def initial(self):
        return ([],)

    def step(self, key, state, row):
        seen, off = list(state[0]), row[self.offset]
        at = bisect_left(seen, off)
        if at % 2 or (at < len(seen) and seen[at] == off):
            return state, []
        joins_left, joins_right = at > 0 and seen[at - 1] == off - 1, at < len(seen) and seen[at] == off + 1
        seen[at - joins_left:at + joins_right] = [off] * (2 - joins_left - joins_right)
        return (seen,), [tuple(row[c] for c in self.names)]


class FirstCopy(Fold):
    """The first row of each key, unchanged; later rows of the key are copies."""

    def __init__(self, schema: T.StructType):
        self.names = [f.name for f in schema.fields]
        self.state_schema = _schema(("seen", B))
        self.output_schema = schema

    def initial(self):
        return (False,)

    def step(self, key, state, row):
        return (True,), [] if state[0] else [tuple(row[c] for c in self.names)]
