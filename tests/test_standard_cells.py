"""Tests for H3 cell IDs, using reference examples and the grid's structural invariants.

The examples were recalled from the H3 documentation and have not been verified with an H3 library.
"""

import numpy as np
import pandas as pd
import pytest

from perilgrid.jobs import spatial
from perilgrid.jobs.sql import statement
from perilgrid.operators.standard_cells import FACES, with_h3_cells
from tests.compare import run_sql
from tests.rows import create_df, values

PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}

REFERENCE_CELLS = [
    (37.3615593, -122.0553238, "87283472bffffff"),
    (37.3615593, -122.0553238, "85283473fffffff"),
    (37.775938728915946, -122.41795063018799, "8928308280fffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (52.516262, 13.377704, "881f1d4887fffff"),
    (45.0, 40.0, "822d57fffffffff"),
    (20.0, 123.0, "824b9ffffffffff"),
    (0.0, 0.0, "8075fffffffffff"),
    (0.0, 0.0, "87754e64dffffff"),
    (90.0, 0.0, "8001fffffffffff"),
    (-90.0, 0.0, "80f3fffffffffff"),
]


def to_unit_vectors(latitude, longitude):
    cos_lat = np.cos(latitude)
    return np.stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)], 1
    )


@pytest.mark.parametrize(("latitude", "longitude", "cell"), REFERENCE_CELLS)
def test_cell_ids_match_reference_examples(spark, latitude, longitude, cell):
    resolution = int(cell[1], 16)
    point_df = create_df(
        spark, "latitude double, longitude double", [(latitude, longitude)]
    )
    assert values(with_h3_cells(point_df, [resolution]), f"h3_res{resolution}") == [
        cell
    ]


def test_faces_form_regular_icosahedron_with_axes_towards_vertices():
    latitude, longitude, azimuth = np.array(FACES).T
    centres = to_unit_vectors(latitude, longitude)
    neighbour_cosines = np.sort(centres @ centres.T)[:, -4:-1]
    assert neighbour_cosines == pytest.approx(np.sqrt(5) / 3, abs=1e-13)

    north = to_unit_vectors(latitude + np.pi / 2, longitude)
    axes = (
        north * np.cos(azimuth)[:, None]
        + np.cross(north, centres) * np.sin(azimuth)[:, None]
    )
    # The adjacent face opposite a vertex is centred 41.8° away, in the negative axis direction.
    assert np.abs(axes @ centres.T + 2 / 3).min(axis=1) == pytest.approx(0, abs=1e-13)


def test_cells_tile_globe_without_discontinuities_at_faces_or_pentagons(spark):
    index = np.arange(200_000)
    latitude = np.arcsin(2 * (index + 0.5) / len(index) - 1)
    longitude = (index * np.pi * (3 - np.sqrt(5))) % (2 * np.pi) - np.pi
    fibonacci_lattice = pd.DataFrame(
        {"latitude": np.degrees(latitude), "longitude": np.degrees(longitude)}
    )
    points_pdf = (
        with_h3_cells(
            spark.createDataFrame(fibonacci_lattice).repartition(8), [0, 1, 2, 3]
        )
        .toArrow()
        .to_pandas()
    )
    vectors = pd.DataFrame(
        to_unit_vectors(
            np.radians(points_pdf.latitude), np.radians(points_pdf.longitude)
        )
    )

    for resolution in range(4):
        cells = points_pdf[f"h3_res{resolution}"]
        expected_count = 2 + 120 * 7**resolution
        assert cells.nunique() == expected_count
        centroid_distances = np.linalg.norm(
            vectors - vectors.groupby(cells).transform("mean"), axis=1
        )
        assert centroid_distances.max() < 1.8 * np.sqrt(4 / expected_count)

    base_cells = pd.Series(
        [int(cell, 16) >> 45 & 127 for cell in points_pdf.h3_res1.unique()]
    )
    assert {
        base
        for base, child_count in base_cells.value_counts().items()
        if child_count == 6
    } == PENTAGON_BASE_CELLS


def test_rejects_unsupported_resolution(spark):
    with pytest.raises(ValueError):
        with_h3_cells(create_df(spark, "latitude double, longitude double", []), [16])


def test_h3_aggregation_preserves_population_totals(spark, data_dir, duck):
    h3_pdf = spatial.standard_hexagon_population(spark, data_dir).toArrow().to_pandas()
    custom_grid_pdf = run_sql(duck, statement("grid_population")).to_pandas()
    metric_columns = ["population", "pixel_count"]
    totals = [
        pdf.groupby("year", dropna=False)[metric_columns].sum()
        for pdf in (h3_pdf, custom_grid_pdf)
    ]
    pd.testing.assert_frame_equal(*totals)
