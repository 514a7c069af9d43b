"""Table aggregates on streams: several result rows per group, kept up to date.

The functions are those of ``functions.udfs.table_aggregate``, with one more that shortens the
partial rows of a group, so that its state stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

PandasFunction = Callable[[pd.DataFrame], pd.DataFrame]


class TableAggregateProcessor(StatefulProcessor):
    """Keeps a group's partial rows; takes back its old result and gives the new one when it changes."""

    def __init__(self, partial: PandasFunction, partial_schema: str, combine: PandasFunction, merge: PandasFunction):
        self.partial, self.partial_schema, self.combine, self.merge = partial, partial_schema, combine, merge
        self.names = T.StructType.fromDDL(partial_schema).names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState("partials", self.partial_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = pd.DataFrame(list(self.held.get()) if self.held.exists() else [], columns=self.names)
        new = [self.partial(batch) for batch in rows]
        after = self.combine(pd.concat([before, *new] if len(before) else new, ignore_index=True))[self.names]
        self.held.put(list(after.itertuples(index=False, name=None)))
        old = self.merge(before).reset_index(drop=True) if len(before) else None
        result = self.merge(after).reset_index(drop=True)
        if old is None or not old.equals(result.astype(old.dtypes.to_dict()) if len(old) else result):
            if old is not None and len(old):
                yield old.assign(is_add=False)
            if len(result):
                yield result.assign(is_add=True)

    def close(self) -> None:
        pass


def table_aggregate_stream(df: DataFrame, keys: list[str], partial: PandasFunction, partial_schema: str,
                           combine: PandasFunction, merge: PandasFunction, schema: str) -> DataFrame:
    """A table aggregate over a stream, as the columns of ``schema`` and ``is_add``.

    ``partial`` turns rows of a group into rows of ``partial_schema``, ``combine`` turns all partial rows of
    a group into fewer that say the same, and ``merge`` turns them into the result. When a
    micro-batch changes a group's result, its earlier rows come again with ``is_add`` false, then the
    new ones with true: the rows added and not taken back are the result over all rows so far.
    """
    return df.groupBy(*keys).transformWithStateInPandas(
        TableAggregateProcessor(partial, partial_schema, combine, merge),
        T.StructType([*T.StructType.fromDDL(schema).fields, T.StructField("is_add", T.BooleanType())]), "Append", "None")
