"""User-defined functions, each with a native default and a Python extension point.

* Scalar and table functions are registered as SQL functions whose bodies are
  Spark expressions, so they stay in the JVM and inside whole-stage codegen.
  Python versions (Arrow-batched) are offered for logic SQL cannot express.
* Aggregates are declared as mergeable accumulators (built-in aggregate columns
  plus a finishing expression), so Spark combines them before the shuffle.
* Table aggregates (several rows per group) are a partial pandas function for slices
  of a group and a merge function for the partial results, which keeps a hot group off
  a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf, udtf

from keyedflow.operators.scan import BUCKET, DEFAULT_BUCKET_ROWS, HOT, plan_buckets

ID_LENGTH_SQL = "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)"

# Java-split rules in SQL: trailing separators removed, an empty text gives one
# empty piece and a text of separators only gives none.
SPLIT_WORDS_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN SELECT pos, col AS word, char_length(col) AS length FROM (
  SELECT posexplode(
    CASE WHEN s IS NULL THEN CAST(array() AS ARRAY<STRING>)
         WHEN s = '' THEN array('')
         WHEN regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), '') = ''
           THEN CAST(array() AS ARRAY<STRING>)
         ELSE split(regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), ''),
                    concat('\\Q', sep, '\\E'), -1)
    END))
"""


def register_id_length(spark: SparkSession, name: str = "id_length") -> str:
    """Register the code-point length of a string as a SQL function; returns its name."""
    spark.sql(ID_LENGTH_SQL.format(name=name))
    return name


@pandas_udf(T.IntegerType())
def id_length_py(s: pd.Series) -> pd.Series:
    """Python form of the id length (code points), Arrow-batched."""
    return s.str.len().astype("Int32")


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    """Register the ``(pos, word, length)`` table function for ``LATERAL`` use in SQL."""
    spark.sql(SPLIT_WORDS_SQL.format(name=name))
    return name


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()),
                                T.StructField("word", T.StringType()),
                                T.StructField("length", T.IntegerType())]), useArrow=True)
class SplitWordsPy:
    """Python form of the split table function, for separators beyond literal text."""

    def eval(self, text: str, sep: str):
        if text is None:
            return
        if text == "":
            yield 0, "", 0
            return
        pieces = text.split(sep)
        while pieces and pieces[-1] == "":
            pieces.pop()
        for i, p in enumerate(pieces):
            yield i, p, len(p)


@dataclass
class UserAggregate:
    """A mergeable aggregate: named accumulator columns and a finishing expression.

    ``accumulate`` maps accumulator names to built-in aggregate columns (their
    partial/merge steps come from Spark); ``finish`` builds the result from the
    accumulator columns.
    """

    accumulate: dict[str, Callable[[Column], Column]]
    finish: Callable[[dict[str, Column]], Column]

    def apply(self, df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
        acc = df.groupBy(*keys).agg(*[fn(F.col(value)).alias("_acc_" + n)
                                       for n, fn in self.accumulate.items()])
        result = self.finish({n: F.col("_acc_" + n) for n in self.accumulate})
        return acc.select(*keys, result.alias(out))


def _mean_finish(acc: dict[str, Column]) -> Column:
    return F.when(acc["count"] > 0, acc["sum"] / acc["count"])


# Mean from a (sum, count) accumulator; nulls are ignored, a NaN makes the sum NaN.
MEAN = UserAggregate({"sum": F.sum, "count": F.count}, _mean_finish)


@arrow_udf(T.DoubleType())
def mean_udaf(v: pa.Array) -> float:
    """Grouped-aggregate Python form of the mean, for SQL registration. Nulls are ignored
    and a NaN makes the mean NaN.

    Grouped Python aggregates see a whole group at once; prefer ``MEAN`` for data
    with large groups.
    """
    n = len(v) - v.null_count
    return pc.sum(v).as_py() / n if n else None


def register_mean(spark: SparkSession, name: str = "mean_udaf") -> str:
    spark.udf.register(name, mean_udaf)
    return name


def table_aggregate(df: DataFrame, keys: list[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                    partial_schema: str, merge: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    order_num: str, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Apply a table aggregate (several result rows per group) in two steps.

    ``partial`` turns the rows of a slice of a group into rows of ``partial_schema``, which
    keep the key columns; ``merge`` turns all partial rows of a group into its result. Both
    always run, so the result does not depend on how many slices a large group is cut into.
    """
    plan = plan_buckets(df, keys, order_num, rows_per_bucket)
    slices = plan.df.drop(HOT).groupBy(*keys, BUCKET).applyInPandas(partial, partial_schema)
    return slices.groupBy(*keys).applyInPandas(merge, schema)


def top2_table_aggregate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example table aggregate: the two largest temperatures of a group with their rank."""
    vals = pdf["temp"].dropna()
    vals = vals[~vals.isna()].sort_values(ascending=False).head(2)
    return pd.DataFrame({"id": [pdf["id"].iloc[0]] * len(vals), "temp": vals.to_numpy(),
                         "rank": list(range(1, len(vals) + 1))})


def map_with_setup(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[object], None], schema: str) -> DataFrame:
    """Run ``fn(resource, batch)`` over Arrow batches with per-task setup and teardown.

    ``setup`` runs once per task before the first batch (open a connection, load a
    model) and ``teardown`` runs once after the last, even when ``fn`` fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)
