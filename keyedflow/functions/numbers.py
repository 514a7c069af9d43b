"""Number formatting shared by the keyed stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, e.g. ``36.0``, ``-3.8`` or ``10000000.0``.

    Spark's double-to-string cast prints the shortest round-tripping digits with at
    least one digit after the point, and ``NaN`` for not-a-number, but switches to an exponent from
    ten million on and below a thousandth. Those are written out, unless they have more than 28
    digits before the point or begin more than 20 places after it.
    """
    value = F.col(value) if isinstance(value, str) else value
    text, size = value.cast("string"), F.abs(value)
    kind = F.when((size >= 1e7) & (size < 1e28), text.cast("decimal(38,10)").cast("string")).when(
        (size >= 1e-20) & (size < 1e-3), text.cast("decimal(38,37)").cast("string"))
    return F.coalesce(F.regexp_replace(kind, r"(\.[0-9]+?)0+$", "$1"), text)
