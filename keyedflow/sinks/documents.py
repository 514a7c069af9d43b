"""Document-index sinks: each row becomes a JSON document with a stable id.

The index client is injected: ``client_factory()`` is called once per partition on
the executors and must return an object with ``bulk(list_of_(id, json))`` and
``close()``. A stable id (derived from the row's key) makes a retried batch
replace documents instead of duplicating them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents(df: DataFrame, id_expr: Column, as_strings: bool = False,
              fields: list[str] | None = None) -> DataFrame:
    """``(doc_id, doc)`` rows. ``as_strings`` keeps every field as text in a string map."""
    fields = fields or [c for c in df.columns]
    if as_strings:
        body = F.to_json(F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c).cast("string"))]))
    else:
        body = F.to_json(F.struct(*[F.col(c) for c in fields]))
    return df.select(id_expr.cast("string").alias("doc_id"), body.alias("doc"))


def message_doc_id(topic: str = "topic_name", part: str = "part_no", offset: str = "msg_offset") -> Column:
    """Document id of a queue message: topic, partition and offset."""
    return F.concat_ws("/", F.col(topic), F.col(part).cast("string"), F.col(offset).cast("string"))


def bulk_index(docs: DataFrame, client_factory: Callable, batch_size: int = 1000) -> None:
    """Send documents in bulk requests, one client per partition."""

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r["doc_id"], r["doc"]))
                if len(batch) >= batch_size:
                    client.bulk(batch)
                    batch = []
            if batch:
                client.bulk(batch)
        finally:
            client.close()

    docs.foreachPartition(send)


def upsert_stream(df: DataFrame, id_col: str, client_factory: Callable, checkpoint: str,
                  trigger: dict | None = None):
    """Keep one document per key from an updating aggregate (``update`` mode)."""

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        bulk_index(documents(batch, F.col(id_col)), client_factory)

    return (df.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
