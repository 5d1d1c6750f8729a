"""Tests for the hex grid and distance joins against brute-force reference results."""

import math
import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import COARSE, FINE, column_of, row_of
from perilgrid.operators import cells, proximity
from tests.rows import create_df, values

POINTS_SCHEMA = "id int, latitude double, longitude double"


def cell_id(q: int, r: int) -> int:
    return 7 * 2**48 + (r + 2**23) * 2**24 + q % FINE.columns


def great_circle_km(point_a: tuple, point_b: tuple) -> float:
    """Return the great-circle distance in km, computed from the chord length."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371.0072
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def generate_clustered_points(seed: int, count: int) -> list[tuple]:
    """Generate points clustered at the antimeridian, the poles, a high latitude and a small area."""
    rng = random.Random(seed)
    regions = [
        (-1, 1, 179, 181),
        (89, 90, 0, 360),
        (-90, -89, 0, 360),
        (74, 76, -5, 5),
        (9, 9.1, 9, 9.1),
    ]
    boxes = (rng.choice(regions) for _ in range(count))
    coords = [
        (rng.uniform(s, n), (rng.uniform(w, e) + 180) % 360 - 180)
        for s, n, w, e in boxes
    ]
    coords += [(90.0, 0.0), (-90.0, 45.0), (0.0, 180.0), (0.0, -180.0)]
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


@pytest.mark.parametrize("grid", [FINE, COARSE])
def test_point_is_assigned_to_cell_with_nearest_centre(spark, grid):
    indexed_df = cells.with_cell(
        create_df(spark, POINTS_SCHEMA, generate_clustered_points(1, 600)), grid
    )
    cell = F.col("cell")
    for latitude, longitude, q, r in values(
        indexed_df, "latitude", "longitude", column_of(cell), row_of(cell)
    ):
        x, y = grid.columns * (longitude + 180) / 360, grid.row_scale * math.sin(
            math.radians(latitude)
        )
        distances = {
            (dq, dr): math.hypot(
                math.remainder(x - (q + dq) - (r + dr) / 2, grid.columns),
                (y - r - dr) * math.sqrt(0.75),
            )
            for dq, dr in product((-1, 0, 1), repeat=2)
        }
        assert distances[0, 0] <= min(distances.values()) + 1e-9


def test_ring_count_is_derived_from_radius(spark):
    rings_by_radius = {
        1.0: 1,
        5.2: 1,
        10.0: 2,
        105.0: 21,
        0.0: 0,
        -15.0: None,
        math.inf: FINE.columns,
        None: None,
    }
    events_df = create_df(
        spark,
        "affected_radius_km double, h3_index_res7 string",
        [(km, "1") for km in rings_by_radius],
    )
    clipped_df = cells.with_disk(events_df, clip_to_globe=True)
    assert dict(values(clipped_df, "affected_radius_km", "k")) == rings_by_radius
    with pytest.raises(PySparkException, match="beyond the globe"):
        cells.with_disk(events_df).collect()


def test_cell_and_strip_expansions_cover_same_cells(spark):
    disks = list(product((0, 63, 64, 7000, 14143, 14200), (0, 1, 2, 40)))
    expected = sorted(
        (disk_id, cell_id(q + dq, 5 + dr))
        for disk_id, (q, k) in enumerate(disks)
        for dq, dr in product(range(-k, k + 1), repeat=2)
        if abs(dq + dr) <= k
    )
    disks_df = create_df(
        spark,
        "id int, cell bigint, k int",
        [(n, cell_id(q, 5), k) for n, (q, k) in enumerate(disks)],
    )
    assert values(cells.expand_disks(disks_df), "id", "cell") == expected

    superset_df = (
        cells.expand_disks(disks_df.withColumn("k", F.lit(42)))
        .select("cell")
        .distinct()
    )
    strips_df = cells.expand_disks_to_strips(disks_df)
    covered_df = cells.join_population(
        strips_df, superset_df.withColumn("population", F.col("cell"))
    )
    assert values(covered_df, "id", "population") == expected
    assert values(strips_df, F.sum(F.bit_count("mask"))) == [len(expected)]


def test_disk_wrapping_the_globe_does_not_double_count_cells(spark):
    strips_df = cells.expand_disks_to_strips(
        create_df(spark, "cell bigint, k int", [(cell_id(100, 0), 7200)])
    )
    equator_df = create_df(
        spark,
        "cell bigint, population double",
        [(cell_id(q, 0), 1.0) for q in range(FINE.columns)],
    )
    assert cells.join_population(strips_df, equator_df).count() == FINE.columns


@pytest.mark.parametrize(
    ("radius_km", "tile_km"),
    [(50.0, 50.0), (120.0, 10.0), (10.0, 400.0), (25e3, 900.0)],
)
def test_distance_join_finds_each_pair_once(spark, radius_km, tile_km):
    left = generate_clustered_points(2, 150)
    right = generate_clustered_points(3, 150)
    pairs_df = proximity.join_within_distance(
        create_df(spark, POINTS_SCHEMA, left),
        create_df(spark, POINTS_SCHEMA, right),
        radius_km,
        tile_km,
    )
    expected = [
        (a[0], b[0])
        for a, b in product(left, right)
        if great_circle_km(a[1:], b[1:]) <= radius_km
    ]
    assert values(pairs_df, "id", "other.id") == expected


def test_nearest_site_matches_brute_force(spark):
    points, sites = (
        generate_clustered_points(4, 600),
        generate_clustered_points(5, 150)[:-4],
    )
    sites += [(-1 - site_id, *coord) for site_id, *coord in sites[:10]]
    result_df = proximity.join_nearest_site(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, POINTS_SCHEMA, sites).withColumnRenamed("id", "site"),
        "site",
        25.0,
    )
    nearest = [
        min((great_circle_km(point[1:], site[1:]), site[0]) for site in sites)
        for point in points
    ]
    assert values(result_df, "id", "site") == [
        (n, site if km <= 25 else None) for n, (km, site) in enumerate(nearest)
    ]
