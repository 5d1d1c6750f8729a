"""Standard H3 cell ids, computed with native Spark expressions.

External datasets are often keyed by H3, the open hexagonal index. H3 projects a point onto the
nearest face of an icosahedron, finds the containing hexagon, and encodes it as a base cell plus one
digit per resolution. The base cell lookup table is derived below from the icosahedron's geometry.
"""

import cmath
import math
from collections.abc import Sequence
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import round_axial_coordinates

# The 20 H3 faces: latitude and longitude of the centre, and azimuth of the first axis.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# For each face, the base cells on its edges and vertices that use it as their home face.
SHARED_CELLS_OF_FACE = (
    (4, 22, 30),
    (5, 11),
    (1, 19),
    (13, 43),
    (28, 53),
    (67, 83),
    (39, 63),
    (40, 72),
    (69, 97),
    (86, 107),
    (24, 52),
    (14, 35),
    (38, 54),
    (58, 82),
    (49, 81),
    (78, 108),
    (68, 93),
    (91, 99),
    (110, 116),
    (102, 117, 120),
)

# The H3 digit for each direction, indexed by anticlockwise 60-degree rotations from the first axis.
DIGITS = (4, 6, 2, 3, 1, 5)

# The five directions of a pentagon, anticlockwise from the one that points into its home face.
PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

MAX_RESOLUTION = 15

# On a face, the hexagon (q, r) lies at the complex number q + r * _ROTATION_60.
_ROTATION_60 = cmath.exp(1j * math.pi / 3)
_STEPS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))
_CORNERS = [2 * _ROTATION_60**rotation for rotation in (0, 2, 4)]
_BASE_SPACING = (3 - math.sqrt(5)) / 2
_BASE_RANGE = range(-2, 3)


def _refinement(resolution: int) -> tuple[int, int]:
    """Return the parent grid's (1, 0) as (q, r) at this resolution. The rotation alternates."""
    return (3, -1) if resolution % 2 else (2, 1)


@cache
def _face_bases() -> np.ndarray:
    """Return an orthonormal basis per face: its centre, first axis and perpendicular axis."""
    bases = []
    for latitude, longitude, azimuth in FACES:
        east = np.array([-math.sin(longitude), math.cos(longitude), 0])
        centre = np.cross(east, [0, 0, 1]) * math.cos(latitude) + [
            0,
            0,
            math.sin(latitude),
        ]
        axis = np.cross(centre, east) * math.cos(azimuth) + east * math.sin(azimuth)
        bases.append([centre, axis, np.cross(centre, axis)])
    return np.array(bases)


def _project_to_sphere(face: int, face_point: complex) -> np.ndarray:
    point = (
        np.array([1, face_point.real * _BASE_SPACING, face_point.imag * _BASE_SPACING])
        @ _face_bases()[face]
    )
    return point / np.linalg.norm(point)


def _project_to_face(face: int, point: np.ndarray) -> complex:
    height, x, y = _face_bases()[face] @ point
    return complex(x, y) / height / _BASE_SPACING


def _rotation_steps(angle: float, steps_per_circle: int = 6) -> int:
    return math.floor(angle / math.tau * steps_per_circle + 0.5) % steps_per_circle


def _rotations_to_home_face(
    face: int, home_face: int, face_point: complex
) -> list[int]:
    """Return the rotations that align a face's digits with the home face, per leading direction."""
    face_centre = _face_bases()[face, 0]
    home_centre = _face_bases()[home_face, 0]
    if not any(cmath.isclose(face_point, corner) for corner in _CORNERS):
        edge = sorted(
            (_project_to_sphere(face, corner) for corner in _CORNERS),
            key=home_centre.dot,
        )[1:]
        face_edge, home_edge = (
            _project_to_face(f, edge[1]) - _project_to_face(f, edge[0])
            for f in (face, home_face)
        )
        return [_rotation_steps(cmath.phase(home_edge / face_edge))] * 6

    # Five faces meet at a pentagon, so rotations around it are counted in fifths of a circle.
    vertex = _project_to_sphere(face, face_point)
    cosine = home_centre @ face_centre - (home_centre @ vertex) * (face_centre @ vertex)
    face_offset = _rotation_steps(
        math.atan2(vertex @ np.cross(home_centre, face_centre), cosine), 5
    )
    inward_direction = _rotation_steps(cmath.phase(-face_point))
    offsets = [(direction - inward_direction + 3) % 6 - 3 for direction in range(6)]
    return [
        (PENTAGON_DIRECTIONS[(face_offset + offsets[direction]) % 5] - direction) % 6
        for direction in range(6)
    ]


@cache
def _base_cells() -> tuple[list[int], list[list[int]]]:
    """Build the base cell and digit rotation lookup tables, flattened in (face, q, r) order."""
    face_points = [0, *(_ROTATION_60**rotation for rotation in range(6)), *_CORNERS]
    centres: list[tuple[np.ndarray, int]] = []
    for face, face_point in product(range(len(FACES)), face_points):
        point = _project_to_sphere(face, face_point)
        if all(point @ known_point < 0.999 for known_point, _ in centres):
            centres.append((point, face))
    # H3 numbers base cells from north to south.
    points, home_faces = map(
        list, zip(*sorted(centres, key=lambda centre: -centre[0][2]))
    )
    for face, cells in enumerate(SHARED_CELLS_OF_FACE):
        for cell in cells:
            home_faces[cell] = face

    base_cell_ids, rotations = [], []
    for face, q, r in product(range(len(FACES)), _BASE_RANGE, _BASE_RANGE):
        face_point = q + r * _ROTATION_60
        base_cell_ids.append(
            int(np.argmax(np.array(points) @ _project_to_sphere(face, face_point)))
        )
        rotations.append(
            _rotations_to_home_face(face, home_faces[base_cell_ids[-1]], face_point)
        )
    return base_cell_ids, rotations


def _to_sql_array(values: Sequence) -> str:
    """Format a possibly nested list of values as a SQL array expression."""
    items = (
        (
            _to_sql_array(v)
            if isinstance(v, list)
            else f"{v!r}D" if isinstance(v, float) else str(v)
        )
        for v in values
    )
    return f"array({', '.join(items)})"


def _with_exprs(df: DataFrame, **expressions: str) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _with_face_position(df: DataFrame) -> DataFrame:
    """Add the nearest ``_face`` and the projected coordinates ``_along`` and ``_across``."""

    def dot(vector: str) -> str:
        return f"(_x * {vector}[0] + _y * {vector}[1] + _z * {vector}[2])"

    df = _with_exprs(
        df,
        _x="cos(radians(latitude)) * cos(radians(longitude))",
        _y="cos(radians(latitude)) * sin(radians(longitude))",
        _z="sin(radians(latitude))",
    )
    heights = _to_sql_array(
        [dot(_to_sql_array(centre)) for centre in _face_bases()[:, 0].tolist()]
    )
    df = _with_exprs(df, _heights=heights)
    df = _with_exprs(df, _face="int(array_position(_heights, array_max(_heights))) - 1")
    face_x, face_y = (
        dot(f"{_to_sql_array(_face_bases()[:, axis].tolist())}[_face]")
        for axis in (1, 2)
    )
    return _with_exprs(
        df,
        _along=f"{face_x} / array_max(_heights)",
        _across=f"{face_y} / array_max(_heights)",
    )


def _with_h3_id(df: DataFrame, resolution: int, output_col: str) -> DataFrame:
    """Add the H3 id by traversing from the hexagon to its base cell, encoding each direction."""
    levels = range(1, resolution + 1)
    scale = (
        math.prod(a + b * _ROTATION_60 for a, b in map(_refinement, levels))
        / _BASE_SPACING
    )
    x = f"(_along * {scale.real!r}D - _across * {scale.imag!r}D)"
    r = f"(_along * {scale.imag!r}D + _across * {scale.real!r}D) / {_ROTATION_60.imag!r}D"
    df = _with_exprs(df, _q=f"{x} - {r} / 2", _r=r)
    df = df.withColumns(
        dict(zip(("_q", "_r"), round_axial_coordinates(F.col("_q"), F.col("_r"))))
    )

    for level in reversed(levels):
        # Dividing by the refinement gives the parent; the remainder gives the direction from it.
        a, b = _refinement(level)
        direction_by_remainder = {
            ((a + b) * dq + b * dr) % 7: direction
            for direction, (dq, dr) in enumerate(_STEPS)
        }
        directions = _to_sql_array(
            [direction_by_remainder.get(remainder, "NULL") for remainder in range(7)]
        )
        q_numerator = f"({a + b} * _q + {b} * _r)"
        step_exprs = {
            f"_step{level}": f"get({directions}, int(pmod({q_numerator}, 7)))"
        }
        parent_exprs = {"_q": q_numerator, "_r": f"({a} * _r - {b} * _q)"}
        parent_exprs = {
            axis: f"floor({value} / 7D + 0.5D)" for axis, value in parent_exprs.items()
        }
        df = _with_exprs(df, **step_exprs, **parent_exprs)

    base_cell_ids, rotations = _base_cells()
    width = len(_BASE_RANGE)
    min_coord = _BASE_RANGE[0]
    lookup_index = (
        f"int((_face * {width} + _q - {min_coord}) * {width} + _r - {min_coord})"
    )
    leading_direction = (
        f"coalesce({', '.join([*(f'_step{level}' for level in levels), '0'])})"
    )
    df = _with_exprs(
        df,
        _base=f"{_to_sql_array(base_cell_ids)}[{lookup_index}]",
        _turn=f"{_to_sql_array(rotations)}[{lookup_index}][{leading_direction}]",
    )

    # Bit layout, most significant first: mode, resolution, base cell, then three bits per digit.
    bit_offsets = {
        level: 3 * (MAX_RESOLUTION - level) for level in range(MAX_RESOLUTION + 1)
    }
    bit_fields = [
        f"{1 << 59 | resolution << 52 | (1 << bit_offsets[resolution]) - 1}L",
        f"_base * {1 << bit_offsets[0]}L",
    ]
    for level in levels:
        digit = f"coalesce(get({_to_sql_array(DIGITS)}, (_step{level} + _turn) % 6), 0)"
        bit_fields.append(f"{digit} * {1 << bit_offsets[level]}L")
    return _with_exprs(df, **{output_col: f"lower(hex({' + '.join(bit_fields)}))"})


def with_h3_cells(df: DataFrame, resolutions: Sequence[int] = (7, 5)) -> DataFrame:
    """Add ``h3_res<N>`` per resolution: the H3 id of the row's position as a hexadecimal string."""
    if not all(0 <= resolution <= MAX_RESOLUTION for resolution in resolutions):
        raise ValueError(f"H3 has the resolutions 0 to {MAX_RESOLUTION}.")
    resolution_by_column = {
        f"h3_res{resolution}": resolution for resolution in resolutions
    }
    indexed_df = _with_face_position(df)
    for output_col, resolution in resolution_by_column.items():
        indexed_df = _with_h3_id(indexed_df, resolution, output_col)
    return indexed_df.select(*df.columns, *resolution_by_column)
