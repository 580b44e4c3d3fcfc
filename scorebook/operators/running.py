"""Aggregates along an order, for groups of any size.

A window partitioned by a group puts the whole group into one task. Here rows get
their place in a global order (see ``sequence``) and are cut into blocks of equal
length. Windows stay within a group's rows of one block, and what they need from
before the block is handed over: the last rows of the block before it for a frame of
fixed length, one row of totals for a frame that starts with the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.operators.sequence import number_rows

BLOCK_ROWS = 1 << 17

_PLACE, _BLOCK = "_run_place", "_run_block"


def _in_blocks(df: DataFrame, group_by: list[str], order_by: list, block_rows: int) -> DataFrame:
    placed = number_rows(df, [*group_by, *order_by], name=_PLACE, start=0)
    return placed.withColumn(_BLOCK, F.floor(F.col(_PLACE) / block_rows))


def over_last_rows(df: DataFrame, group_by: list[str], order_by: list, rows: int, aggregates: dict[str, Column],
                   number: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``aggregates`` over each row and the up to ``rows`` - 1 before it in its group.

    ``number`` gets the row's place in its group, from 1. Groups must not be null.
    """
    if rows > block_rows:
        raise ValueError("a frame must fit into a block")
    placed = _in_blocks(df, group_by, order_by, block_rows)
    edge = F.col(_PLACE) % block_rows > block_rows - rows
    also_next = F.when(edge, F.array(F.col(_BLOCK), F.col(_BLOCK) + 1)).otherwise(F.array(_BLOCK))
    frame = Window.partitionBy("_run_in", *group_by).orderBy(_PLACE).rowsBetween(1 - rows, Window.currentRow)
    framed = (placed.withColumn("_run_in", F.explode(also_next))
              .withColumns({name: value.over(frame) for name, value in aggregates.items()})
              .filter(F.col("_run_in") == F.col(_BLOCK)))
    firsts = placed.groupBy(*group_by).agg(F.min(_PLACE).alias("_run_first"))
    return (framed.join(firsts, group_by).withColumn(number, F.col(_PLACE) - F.col("_run_first") + 1)
            .select(*df.columns, number, *aggregates))


def so_far(df: DataFrame, group_by: list[str], order_by: list, sums: dict[str, str], highest: dict[str, str],
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add running sums and maxima of columns, from the first row of each group to the current one.

    ``sums`` and ``highest`` map new columns to those they run over. Nulls count as
    nothing: a sum without values is 0, a maximum null. Groups must not be null.
    """
    placed = _in_blocks(df, group_by, order_by, block_rows)
    within = Window.partitionBy(_BLOCK, *group_by).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumns({**{name: F.coalesce(F.sum(c).over(within), F.lit(0)) for name, c in sums.items()},
                                **{name: F.max(c).over(within) for name, c in highest.items()}})
    # at most one group goes on from a block to the next, so this table has a row a block
    reaching = (placed.groupBy(_BLOCK, *group_by)
                .agg(F.max(_PLACE).alias("_run_last"), *[F.sum(c).alias(f"_run_{name}") for name, c in sums.items()],
                     *[F.max(c).alias(f"_run_{name}") for name, c in highest.items()])
                .filter((F.col("_run_last") + 1) % block_rows == 0))
    before = Window.partitionBy(*group_by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed_on = reaching.select((F.col(_BLOCK) + 1).alias(_BLOCK), *group_by,
                                *[F.sum(f"_run_{name}").over(before).alias(f"_run_{name}") for name in sums],
                                *[F.max(f"_run_{name}").over(before).alias(f"_run_{name}") for name in highest])
    return (local.join(handed_on, [_BLOCK, *group_by], "left")
            .withColumns({**{name: F.col(name) + F.coalesce(f"_run_{name}", F.lit(0)) for name in sums},
                          **{name: F.greatest(name, f"_run_{name}") for name in highest}})
            .select(*df.columns, *sums, *highest))
