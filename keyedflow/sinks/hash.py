"""Key-value hash sink: one hash field per key, written in bulk per partition.

``client_factory()`` is called once per partition on the executors and must return
an object with ``hset(hash_key, mapping)`` and ``close()`` (for example a Redis
client). Rows should already be reduced to one per field (``stores.latest_by_key``),
so each micro-batch does one write per key.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def write_hash(fields: DataFrame, client_factory: Callable, batch_size: int = 1000) -> None:
    """Write ``(hash_key, field, value)`` rows."""

    def send(rows):
        client = client_factory()
        try:
            pending: dict = {}
            for r in rows:
                pending.setdefault(r["hash_key"], {})[r["field"]] = r["value"]
                if sum(len(m) for m in pending.values()) >= batch_size:
                    for h, m in pending.items():
                        client.hset(h, mapping=m)
                    pending = {}
            for h, m in pending.items():
                client.hset(h, mapping=m)
        finally:
            client.close()

    fields.foreachPartition(send)
