"""Export of warehouse tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Dimensions go first so foreign keys in games always find their rows.
EXPORT_ORDER = ("teams", "seasons", "games")


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                  mode: str = "append", partitions: int = 8, batch_size: int = 10000) -> None:
    """Write teams, seasons and games through a JDBC connection.

    Each table is written by ``partitions`` parallel connections in batches of
    ``batch_size`` rows. JDBC commits per partition, so a failed run may leave a
    partial table; write into empty staging tables and swap them in the database
    when all-or-nothing is needed.
    """
    props = dict(properties or {})
    for name in EXPORT_ORDER:
        if name not in tables:
            continue
        (tables[name].repartition(partitions).write.mode(mode)
         .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
         .jdbc(url, name, properties=props))
