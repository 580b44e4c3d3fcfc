"""Tables these jobs read, and intermediate results kept on the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.session import shared_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table through the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Store a large intermediate table as compressed Parquet in a folder of its own and read it back.

    The result of a job reads the folder, so it stays until the caller has used
    the result; it lies under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/scorebook/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` if it is a table as read from files, and else a stored copy of it."""
    is_table = df._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation"
    return df if is_table else written(df, "rows")


def with_row_place(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as struct ``row``, with the row's ``file`` (a hash of its path) and ``place`` there.

    Both together name a row however often ``df`` is read, and however its columns
    are called. Anything but a table as read from files is stored first.
    """
    df = _stored(df)
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def with_row_key(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as struct ``row``, with ``_row``, a key of each row's own, so ids may repeat or be null."""
    return with_row_place(df).select("row", F.struct("file", "place").alias("_row"))
