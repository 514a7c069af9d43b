"""Text splitting with the rules of a Java ``String.split`` on a literal separator.

Trailing empty pieces are dropped and every other piece is kept, so a leading or
doubled separator gives an empty piece, an empty string gives one empty piece and
a string made only of separators gives none. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_keep_inner(text: Column | str, sep: str | Column) -> Column:
    """Split ``text`` on the literal ``sep``; see the module docstring for the rules.

    ``sep`` may be a Python string or a string column (one separator per row).
    """
    text = F.col(text) if isinstance(text, str) else text
    if isinstance(sep, str):
        quoted = re.escape(sep)
        stripped = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
        pieces = F.split(stripped, F.lit(quoted), -1)
    else:
        # Per-row separator: quote it inside the regex with \Q...\E.
        pattern = F.concat(F.lit("\\Q"), sep, F.lit("\\E"))
        stripped = F.regexp_replace(text, F.concat(F.lit("(?:"), pattern, F.lit(")+\\z")), F.lit(""))
        pieces = F.split(stripped, pattern, -1)
    return (F.when(text.isNull(), F.lit(None))
            .when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(pieces))


def explode_pieces(df: DataFrame, text_col: str, sep: str | Column, piece_col: str = "word",
                   pos_col: str = "pos", keep: list[str] | None = None) -> DataFrame:
    """One row per piece of ``text_col`` with its 0-based position (an inner lateral join)."""
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    return (df.where(F.col(text_col).isNotNull())
            .select(*keep, F.posexplode(split_keep_inner(text_col, sep)).alias(pos_col, piece_col)))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.char_length(text)
