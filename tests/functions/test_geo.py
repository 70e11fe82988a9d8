import math
import random
from collections import Counter

import pytest

from tests.support.compare import collect_values
from tests.support.rows import make_df
from tidegauge.functions import geo


def make_coordinates_df(spark, points):
    return make_df(
        spark,
        "lat double, lon double",
        [{"lat": lat, "lon": lon} for lat, lon in points],
    )


def reference_geohash(lat, lon, precision):
    axes, code = [[-180.0, 180.0, lon], [-90.0, 90.0, lat]], 0
    for bit in range(5 * precision):
        low, high, value = axis = axes[bit % 2]
        is_upper = value >= (low + high) / 2
        axis[0 if is_upper else 1] = (low + high) / 2
        code = 2 * code + is_upper
    return "".join(
        geo.GEOHASH_DIGITS[code >> 5 * i & 31] for i in reversed(range(precision))
    )


@pytest.mark.parametrize("precision", [1, 6, 7, 12])
def test_geohash_matches_bisection_reference(spark, precision):
    rng = random.Random(precision)
    edge_cases = [
        (90, 180),
        (-90, -180),
        (0, 0),
        (45, 90),
        (math.nextafter(45, 0), -1e-300),
    ]
    points = edge_cases + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)
    ]
    hashes = collect_values(
        make_coordinates_df(spark, points), geo.geohash("lat", "lon", precision)
    )
    assert hashes == [reference_geohash(*point, precision) for point in points]


def test_geohash_matches_known_value(spark):
    jutland_df = make_coordinates_df(spark, [(57.64911, 10.40744)])
    assert collect_values(jutland_df, geo.geohash("lat", "lon")) == ["u4pruyd"]


def test_invalid_coordinates_return_null(spark):
    invalid_df = make_coordinates_df(
        spark, [(90.1, 0), (0, -180.1), (None, 0), (0, None), (1e300, 1e300)]
    )
    assert collect_values(invalid_df, geo.geohash("lat", "lon")) == [None] * 5
    assert collect_values(invalid_df, geo.hex_cell_id("lat", "lon", 7)) == [None] * 5


@pytest.mark.parametrize("latitude", [0, 37.5, -69.6])
def test_hex_cells_are_compact_and_have_expected_area(spark, latitude):
    step_km, grid_size = 0.25, 160
    lat_step = step_km / 111.195
    lon_step = step_km / 111.195 / math.cos(math.radians(latitude))
    grid = [(row, col) for row in range(grid_size) for col in range(grid_size)]
    points = [
        (latitude + (row - grid_size / 2) * lat_step, 8 + col * lon_step)
        for row, col in grid
    ]
    cells = collect_values(
        make_coordinates_df(spark, points), geo.hex_cell_id("lat", "lon", 7)
    )
    boundary_cells = {
        cell
        for cell, pos in zip(cells, grid, strict=True)
        if {0, grid_size - 1} & set(pos)
    }
    interior_counts = [
        count for cell, count in Counter(cells).items() if cell not in boundary_cells
    ]
    assert sum(interior_counts) / len(interior_counts) * step_km**2 == pytest.approx(
        5.2, rel=0.03
    )
    first_seen = {}
    for cell, pos in zip(cells, grid, strict=True):
        assert math.dist(first_seen.setdefault(cell, pos), pos) * step_km < 7


@pytest.mark.parametrize("resolution", [0, 7, 15])
def test_hex_grid_wraps_at_antimeridian(spark, resolution):
    points = [(lat, lon) for lat in range(-90, 91, 5) for lon in (-180, 180)]
    cells = collect_values(
        make_coordinates_df(spark, points), geo.hex_cell_id("lat", "lon", resolution)
    )
    assert cells[::2] == cells[1::2]
    assert {cell >> 56 for cell in cells} == {resolution}


@pytest.mark.parametrize("resolution", [-1, 16, 2.5])
def test_invalid_resolution_raises(resolution):
    with pytest.raises(ValueError, match="resolution"):
        geo.hex_cell_id("lat", "lon", resolution)
