"""Relational stores, written through DB-API connections, each micro-batch once.

``connect()`` returns a new connection to a MySQL-compatible database with ``%s`` parameters. It is
called once per partition on the executors and once per batch on the driver. The executors put the
batch's rows (one per key) into a staging table, each partition in a transaction that first removes what
an earlier attempt of the same partition left. Then one transaction notes the batch in the commit table
and merges its rows into the store. A batch that is noted already has been merged, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row


@dataclass(frozen=True)
class Store:
    """A table with a key and a value column. ``add`` adds new values to old ones instead of replacing them."""

    table: str
    key: str
    value: str
    add: bool = False

    @property
    def staging(self) -> str:
        return self.table + "_staging"

    @property
    def commits(self) -> str:
        return self.table + "_commits"


def create_tables(connect: Callable, store: Store, key_type: str = "VARCHAR(255)", value_type: str = "BIGINT") -> None:
    """Create the store, its staging table and its commit table where they are missing."""
    _run(connect, [
        (f"CREATE TABLE IF NOT EXISTS {store.table} ({store.key} {key_type} NOT NULL PRIMARY KEY, "
         f"{store.value} {value_type} NOT NULL)", ()),
        (f"CREATE TABLE IF NOT EXISTS {store.staging} (query_name VARCHAR(255) NOT NULL, batch_id BIGINT NOT NULL, "
         f"part INT NOT NULL, {store.key} {key_type} NOT NULL, {store.value} {value_type} NOT NULL, "
         f"PRIMARY KEY (query_name, batch_id, {store.key}))", ()),
        (f"CREATE TABLE IF NOT EXISTS {store.commits} (query_name VARCHAR(255) NOT NULL, batch_id BIGINT NOT NULL, "
         f"PRIMARY KEY (query_name, batch_id))", ())])


def _run(connect: Callable, statements: list[tuple[str, tuple]]) -> None:
    connection = connect()
    try:
        cursor = connection.cursor()
        for sql, values in statements:
            cursor.execute(sql, values)
        connection.commit()
    finally:
        connection.close()


def _stage(batch: DataFrame, batch_id: int, query_name: str, connect: Callable, store: Store, rows_at_once: int) -> None:
    def write(rows: Iterator[Row]) -> None:
        from pyspark import TaskContext

        place = query_name, batch_id, TaskContext.get().partitionId()
        connection = connect()
        try:
            cursor, held = connection.cursor(), []
            cursor.execute(f"DELETE FROM {store.staging} WHERE query_name = %s AND batch_id = %s AND part = %s", place)
            insert = (f"INSERT INTO {store.staging} (query_name, batch_id, part, {store.key}, {store.value}) "
                      "VALUES (%s, %s, %s, %s, %s)")
            for row in rows:
                held.append((*place, row[0], row[1]))
                if len(held) == rows_at_once:
                    cursor.executemany(insert, held)
                    held = []
            if held:
                cursor.executemany(insert, held)
            connection.commit()
        finally:
            connection.close()

    batch.select(store.key, store.value).foreachPartition(write)


def merge_batch(batch: DataFrame, batch_id: int, query_name: str, connect: Callable, store: Store,
                rows_at_once: int = 1000) -> bool:
    """Merge a micro-batch with one row per key into the store; false if that had been done before."""
    _stage(batch, batch_id, query_name, connect, store, rows_at_once)
    place, connection = (query_name, batch_id), connect()
    try:
        cursor = connection.cursor()
        cursor.execute(f"INSERT IGNORE INTO {store.commits} (query_name, batch_id) VALUES (%s, %s)", place)
        new = cursor.rowcount == 1
        if new:
            value = f"{store.table}.{store.value} + VALUES({store.value})" if store.add else f"VALUES({store.value})"
            cursor.execute(
                f"INSERT INTO {store.table} ({store.key}, {store.value}) SELECT {store.key}, {store.value} "
                f"FROM {store.staging} WHERE query_name = %s AND batch_id = %s "
                f"ON DUPLICATE KEY UPDATE {store.value} = {value}", place)
        cursor.execute(f"DELETE FROM {store.staging} WHERE query_name = %s AND batch_id = %s", place)
        connection.commit()
        return new
    finally:
        connection.close()
