"""The equal-area hexagonal grid used to index both events and population.

Hexagons lie on a cylindrical equal-area projection and are addressed by axial coordinates: ``r``
counts rows from the equator, and ``q`` counts cells eastwards and wraps at longitude 180. A cell
id packs resolution, row and column into one integer. These are not H3 ids, although the columns
that store them are named ``h3_index_res7`` and ``h3_index_res5``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_AXIS_BITS = 24
_AXIS_MASK = 2**_AXIS_BITS - 1
_EQUATOR_ROW = 2 ** (_AXIS_BITS - 1)

# Three of the six (dq, dr) neighbour offsets; the others are their negatives.
FORWARD_STEPS = ((1, 0), (0, 1), (1, -1))
NEIGHBOUR_STEPS = (*FORWARD_STEPS, *((-dq, -dr) for dq, dr in FORWARD_STEPS))


def column_of(cell: Column) -> Column:
    """Extract the ``q`` coordinate from a cell id."""
    return cell.bitwiseAND(_AXIS_MASK)


def row_of(cell: Column) -> Column:
    """Extract the ``r`` coordinate from a cell id."""
    return F.shiftright(cell, _AXIS_BITS).bitwiseAND(_AXIS_MASK) - _EQUATOR_ROW


@dataclass(frozen=True)
class Grid:
    """A grid at one resolution, with ``columns`` cells per row and the poles at ``+/-row_scale``."""

    resolution: int
    columns: int
    row_scale: float

    @property
    def id_column(self) -> str:
        """The name of the column that stores this grid's cell ids as decimal strings."""
        return f"h3_index_res{self.resolution}"

    def project(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        """Project a position to fractional axial coordinates ``(q, r)``."""
        r = self.row_scale * F.sin(F.radians(latitude))
        return self.columns * F.pmod(longitude + 180, F.lit(360.0)) / 360 - r / 2, r

    def cell(self, q: Column, r: Column) -> Column:
        """Encode integer axial coordinates as a cell id."""
        row = r.cast("bigint") + ((self.resolution << _AXIS_BITS) + _EQUATOR_ROW)
        return F.shiftleft(row, _AXIS_BITS) + F.pmod(q, F.lit(self.columns))

    def shifted(self, cell: Column, dq: Column | int, dr: Column | int) -> Column:
        """Return the id of the cell at offset ``(dq, dr)`` from ``cell``."""
        return self.cell(column_of(cell) + dq, row_of(cell) + dr)

    def parse(self, text: Column) -> Column:
        """Parse a cell id string, returning null unless it is a canonical id for this grid."""
        cell = F.when(text.rlike(r"\A[1-9]\d{0,17}\z"), text.try_cast("bigint"))
        matches_resolution = F.shiftright(cell, 2 * _AXIS_BITS) == self.resolution
        return F.when(matches_resolution & (column_of(cell) < self.columns), cell)

    def centre(self, cell: Column) -> dict[str, Column]:
        """Return the latitude and longitude of a cell's centre."""
        q, r = column_of(cell), row_of(cell)
        sin_latitude = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r / self.row_scale))
        return {
            "latitude": F.degrees(F.asin(sin_latitude)),
            "longitude": F.pmod(360 * (q + r / 2) / self.columns, F.lit(360.0)) - 180,
        }


# Cell areas are 5.2 km^2 (fine) and 253 km^2 (coarse).
FINE = Grid(resolution=7, columns=14201, row_scale=3479.7429528377193)
COARSE = Grid(resolution=5, columns=2029, row_scale=497.1761461381405)


def round_axial_coordinates(q: Column, r: Column) -> tuple[Column, Column]:
    """Round fractional axial coordinates to those of the containing hexagon.

    Each of the three cube coordinates is rounded to the nearest integer, and the one with the
    largest rounding error is then recomputed from the other two.
    """
    cube_coords = (q, r, -q - r)
    rounded_q, rounded_r, rounded_s = rounded = [
        F.floor(coord + 0.5) for coord in cube_coords
    ]
    err_q, err_r, err_s = (
        F.abs(nearest - coord) for nearest, coord in zip(rounded, cube_coords)
    )
    recompute_q = (err_q > err_r) & (err_q > err_s)
    return (
        F.when(recompute_q, -rounded_r - rounded_s).otherwise(rounded_q),
        F.when(~recompute_q & (err_r > err_s), -rounded_q - rounded_s).otherwise(
            rounded_r
        ),
    )
