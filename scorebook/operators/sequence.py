"""Dense numbering of rows in a global order, without funnelling rows into one task.

A window ``row_number() OVER (ORDER BY ...)`` moves every row to one partition.
Here rows are range-partitioned on the order (plus a random tie-break, so a key
shared by a third of the rows still spreads over many partitions), sorted within
partitions and written once to the checkpoint folder. Each row's number is then
its place within its partition plus the row count of the partitions before it;
that offset table has one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_PID = "_seq_partition"
_LOCAL = "_seq_local"
_TIE = "_seq_tie"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_by, name: str = "row_number", start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` (rows equal in it in any order)."""
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = _cols(order_by)
    ordered = (df.withColumn(_TIE, F.rand(17))
               .repartitionByRange(n, *order, F.col(_TIE))
               .sortWithinPartitions(*order, F.col(_TIE))
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_LOCAL, F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33))
               .drop(_TIE))
    # Materialise once so the partition layout the offsets describe cannot change.
    ordered = ordered.checkpoint(eager=True)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias(_COUNT))
               .withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
               .drop(_COUNT))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ordered.join(F.broadcast(offsets), _PID)
            .withColumn(name, (start_col + F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
            .drop(_PID, _LOCAL, _OFFSET))


def number_within_groups(df: DataFrame, group_by: list[str], order_by, name: str = "pos") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group following ``order_by``.

    Uses one global numbering and the first number of each group, so a group
    holding most of the rows is still numbered by many tasks.
    """
    numbered = number_rows(df, [*_cols(group_by), *_cols(order_by)], name="_seq_global", start=0)
    keys = [f"_seq_key{i}" for i in range(len(group_by))]
    firsts = (numbered.groupBy(*[F.col(g).alias(k) for g, k in zip(group_by, keys)])
              .agg(F.min("_seq_global").alias("_seq_first")))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group_by, keys)]
    return (numbered.join(firsts, cond)
            .withColumn(name, (F.col("_seq_global") - F.col("_seq_first") + 1).cast("int"))
            .drop("_seq_global", "_seq_first", *keys))
