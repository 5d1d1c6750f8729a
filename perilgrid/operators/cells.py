"""Hexagonal grid indexing and expansion of event disks (k-rings) into cells."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import (
    COARSE,
    FINE,
    Grid,
    column_of,
    round_axial_coordinates,
    row_of,
)

# Kilometres of event radius per ring of fine cells.
KM_PER_RING = 5.2

# A disk with this many rings covers the whole globe, regardless of its centre.
_RINGS_FOR_GLOBE = FINE.columns

_STRIP_BITS = 6
_STRIP_CELLS = 2**_STRIP_BITS
_STRIPS_PER_ROW = math.ceil(FINE.columns / _STRIP_CELLS)
_UNUSED_BITS_PER_ROW = _STRIPS_PER_ROW * _STRIP_CELLS - FINE.columns


@cache
def _cell_expressions(grid: Grid) -> tuple[dict[str, Column], Column]:
    """Return the fractional coordinate and cell id expressions, split so each is evaluated once."""
    q, r = grid.project(F.col("latitude"), F.col("longitude"))
    return {"_q": q, "_r": r}, grid.cell(
        *round_axial_coordinates(F.col("_q"), F.col("_r"))
    )


def with_cell(
    df: DataFrame, grid: Grid, output_col: str = "cell", spark_type: str = "bigint"
) -> DataFrame:
    """Add the cell id for each row's coordinates, cast to ``spark_type``."""
    coordinates, cell = _cell_expressions(grid)
    return (
        df.withColumns(coordinates)
        .withColumn(output_col, cell.cast(spark_type))
        .drop(*coordinates)
    )


def index_cells(df: DataFrame, grids: Sequence[Grid] = (FINE, COARSE)) -> DataFrame:
    """Add a string cell id per grid, computed from the coordinates rather than a finer cell."""
    for grid in grids:
        df = with_cell(df, grid, grid.id_column, "string")
    return df


def with_disk(
    events_df: DataFrame, km_per_ring: float = KM_PER_RING, clip_to_globe: bool = False
) -> DataFrame:
    """Add the centre ``cell`` and ring count ``k`` of each indexed event's disk.

    ``k`` is null (no disk) if the radius is null or yields a negative ring count. A disk larger
    than the globe raises an error unless ``clip_to_globe`` is set. Clipping is safe for callers
    that only need the disk's set of populated cells, which it leaves unchanged.
    """
    rings = F.col("affected_radius_km") / km_per_ring
    error_message = F.format_string(
        "A radius of %s km is beyond the globe.", "affected_radius_km"
    )
    on_overflow = (
        F.lit(_RINGS_FOR_GLOBE) if clip_to_globe else F.raise_error(error_message)
    )
    k = F.when(rings > _RINGS_FOR_GLOBE, on_overflow).when(
        rings > -1, F.ceil(rings).cast("int")
    )
    return events_df.withColumns({"cell": F.col(FINE.id_column).cast("bigint"), "k": k})


def _expand_disk_rows(disks_df: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Explode disks by grid row offset ``_dr`` and return the rows with their ``dq`` bounds."""
    k, dr = F.col("k"), F.col("_dr")
    disk_rows_df = disks_df.withColumn("_dr", F.explode(F.sequence(-k, k)))
    return disk_rows_df, F.greatest(-k, -k - dr), F.least(k, k - dr)


def expand_disks(disks_df: DataFrame) -> DataFrame:
    """Explode each disk into one row per covered cell, overwriting ``cell`` and adding ``ring``."""
    disk_rows_df, min_dq, max_dq = _expand_disk_rows(disks_df)
    dq, dr = F.col("_dq"), F.col("_dr")
    cell_exprs = {
        "cell": FINE.shifted(F.col("cell"), dq, dr),
        "ring": F.greatest(F.abs(dq), F.abs(dr), F.abs(dq + dr)),
    }
    cells_df = disk_rows_df.withColumn("_dq", F.explode(F.sequence(min_dq, max_dq)))
    return cells_df.withColumns(cell_exprs).drop("_dq", "_dr")


def expand_disks_to_strips(disks_df: DataFrame) -> DataFrame:
    """Explode each disk into the strips it overlaps, with a bitmask of covered cells in ``mask``.

    A strip is a run of 64 cells in one grid row. A strong earthquake covers about 1,400 cells but
    only 65 strips, and overlapping disks can be merged with a bitwise OR.
    """
    disk_rows_df, min_dq, max_dq = _expand_disk_rows(disks_df)
    start = F.pmod(column_of(F.col("cell")) + min_dq, F.lit(FINE.columns))
    end = start + F.least(max_dq - min_dq, F.lit(FINE.columns - 1))
    # A row's last strip is partial, so a run crossing the antimeridian skips its unused bits.
    end = end + F.when(end >= FINE.columns, _UNUSED_BITS_PER_ROW).otherwise(0)
    runs_df = disk_rows_df.withColumns({"_start": start, "_end": end})

    strip_indices = F.sequence(
        F.shiftright("_start", _STRIP_BITS), F.shiftright("_end", _STRIP_BITS)
    )
    strip_start = F.col("_index") * _STRIP_CELLS
    index_in_row = F.col("_index") % _STRIPS_PER_ROW
    max_bit = F.lit(_STRIP_CELLS - 1)
    low_bit = F.greatest(F.col("_start") - strip_start, F.lit(0))
    high_bit = F.least(
        F.col("_end") - strip_start,
        max_bit,
        FINE.columns - 1 - index_in_row * _STRIP_CELLS,
    )
    all_bits = F.lit(-1).cast("bigint")
    start_mask = F.call_function("shiftleft", all_bits, low_bit.cast("int"))
    end_mask = F.call_function(
        "shiftrightunsigned", all_bits, (max_bit - high_bit).cast("int")
    )
    return runs_df.withColumn("_index", F.explode(strip_indices)).select(
        *disks_df.columns,
        _strip_id(row_of(F.col("cell")) + F.col("_dr"), index_in_row).alias("strip"),
        start_mask.bitwiseAND(end_mask).alias("mask"),
    )


def join_population(strips_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Join strips to the cells they cover, returning one row per match with its ``population``."""
    cell = F.col("cell")
    population_df = cells_df.select(
        _strip_id(row_of(cell), F.shiftright(column_of(cell), _STRIP_BITS)).alias(
            "_strip"
        ),
        (column_of(cell) % _STRIP_CELLS).cast("int").alias("_bit"),
        "population",
    )
    is_covered = F.col("strip").eqNullSafe(F.col("_strip")) & F.getbit(
        "mask", "_bit"
    ).eqNullSafe(1)
    return strips_df.join(population_df, is_covered).drop("_strip", "_bit")


def _strip_id(row: Column, index_in_row: Column) -> Column:
    return row * _STRIPS_PER_ROW + index_in_row
