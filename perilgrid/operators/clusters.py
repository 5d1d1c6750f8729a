"""Spatial and spatiotemporal clustering of adjacent grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import (
    FINE,
    FORWARD_STEPS,
    NEIGHBOUR_STEPS,
    column_of,
    row_of,
)
from perilgrid.operators.graphs import with_component

# Edges are grouped into square blocks of 2**6 cells per side, about 150 km.
_BLOCK_BITS = 6

_COLUMN_BITS = FINE.columns.bit_length()
_ROW_BITS = 25


def _node_id(cell: Column, day_number: Column) -> Column:
    """Pack a fine cell and a day number into one bigint."""
    day_and_row = F.shiftleft(day_number.cast("bigint"), _ROW_BITS) + row_of(cell)
    return F.shiftleft(day_and_row, _COLUMN_BITS) + column_of(cell)


def with_cluster(cells_df: DataFrame, date_col: str | None = None) -> DataFrame:
    """Add a ``cluster`` id for each connected component of adjacent cells.

    ``cells_df`` has one row per fine ``cell``, or per cell and ``date_col``, and is read several
    times. Rows are adjacent if their cells are equal or neighbours and their dates are at most one
    day apart.
    """
    offsets = [(dq, dr, 0) for dq, dr in FORWARD_STEPS]
    if date_col:
        offsets += [(dq, dr, 1) for dq, dr in ((0, 0), *NEIGHBOUR_STEPS)]
    cell, offset = F.col("cell"), F.col("step")
    day_number = F.unix_date(date_col) if date_col else F.lit(0)
    block_coordinates = (
        F.shiftright(axis(cell), _BLOCK_BITS) for axis in (column_of, row_of)
    )

    nodes_df = cells_df.withColumn("node", _node_id(cell, day_number))
    edges_df = (
        nodes_df.withColumn(
            "step", F.explode(F.lit([list(offset) for offset in offsets]))
        )
        .select(
            F.col("node").alias("source"),
            _node_id(
                FINE.shifted(cell, offset[0], offset[1]), day_number + offset[2]
            ).alias("target"),
            F.xxhash64(*block_coordinates).alias("block"),
        )
        .join(nodes_df.select(F.col("node").alias("target")), "target", "left_semi")
    )
    return with_component(nodes_df, edges_df).select(
        *cells_df.columns, F.col("component").alias("cluster")
    )
