"""Spatial indexing with geohashes and an equal-area hexagonal grid."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, column

# The geohash alphabet and the base-32 alphabet used by ``conv``.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

MAX_RESOLUTION = 15
EARTH_RADIUS_KM = 6371.0072
_CELLS_AT_RESOLUTION_0 = 120

# Standard parallel: cells are regular hexagons at this latitude (N and S) and distorted elsewhere.
_TRUE_SHAPE_LATITUDE = 37.5


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def geohash(
    latitude: ColumnOrName, longitude: ColumnOrName, precision: int = 7
) -> Column:
    """Return the standard base-32 geohash (1 to 12 characters), or null for invalid coordinates."""
    if not 1 <= precision <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {precision}")
    lat, lon = column(latitude), column(longitude)
    num_bits = 5 * precision
    lat_bits = _spread_bits(_quantize_coordinate(lat, 90, num_bits // 2))
    lon_bits = _spread_bits(_quantize_coordinate(lon, 180, num_bits - num_bits // 2))
    interleaved = lon_bits + lat_bits * 2 if num_bits % 2 else lon_bits * 2 + lat_bits
    digits = F.lpad(F.conv(interleaved.cast("string"), 10, 32), precision, "0")
    return F.when(
        is_valid_coordinate(lat, lon),
        F.translate(digits, BASE32_DIGITS, GEOHASH_DIGITS),
    )


def _quantize_coordinate(degrees: Column, max_degrees: int, num_bits: int) -> Column:
    """Map a coordinate to one of ``2 ** num_bits`` equal bins; boundaries go to the upper bin."""
    width = 2 * max_degrees / 2**num_bits
    approx_index = F.floor(degrees / width)
    # Division can round a value just below a boundary up to it; the multiplication is exact.
    index = approx_index - (approx_index * width > degrees).cast("int")
    return F.least(index + 2 ** (num_bits - 1), F.lit(2**num_bits - 1))


def _spread_bits(number: Column) -> Column:
    """Insert a zero bit before every bit by interpreting the binary digits in base 4."""
    return F.conv(F.bin(number), 4, 10).cast("long")


def hex_cell_area_km2(resolution: int) -> float:
    """Return the hex cell area: about 5.2 km^2 at resolution 7, divided by 7 per finer level."""
    if not isinstance(resolution, int) or not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"the resolution must be 0 to {MAX_RESOLUTION}, not {resolution!r}"
        )
    return 4 * math.pi * EARTH_RADIUS_KM**2 / (_CELLS_AT_RESOLUTION_0 * 7**resolution)


def hex_cell_id(
    latitude: ColumnOrName, longitude: ColumnOrName, resolution: int
) -> Column:
    """Return the bigint ID of the hex cell containing a point, or null for invalid coordinates.

    The grid uses a cylindrical equal-area projection and wraps at the antimeridian. Cell centres
    form two rectangular lattices (even and odd rows), and a point is assigned to the nearest
    centre in either. The ID packs resolution, row and column; it is not an H3 index.
    """
    area = hex_cell_area_km2(resolution)
    equator_km = (
        2 * math.pi * EARTH_RADIUS_KM * math.cos(math.radians(_TRUE_SHAPE_LATITUDE))
    )
    num_cols = round(equator_km / math.sqrt(2 * area / math.sqrt(3)))
    num_rows = _CELLS_AT_RESOLUTION_0 * 7**resolution / num_cols

    lat, lon = column(latitude), column(longitude)
    x = (lon + 180) / 360 * num_cols
    y = (F.sin(F.radians(lat)) + 1) / 2 * num_rows
    even_col = F.floor(x + 0.5)
    even_row = F.floor(y / 2 + 0.5) * 2
    dx, dy = F.abs(x - even_col), F.abs(y - even_row)
    # The odd centre is offset by half a column and one row, and rows are sqrt(3)/2 apart.
    is_even_closer = dx + 1.5 * dy <= 1

    def pack_cell_id(row_index: Column, col_index: Column) -> Column:
        return (
            F.shiftleft(row_index, 28)
            + F.pmod(col_index, F.lit(num_cols))
            + (resolution << 56)
        )

    cell_id = F.when(is_even_closer, pack_cell_id(even_row, even_col)).otherwise(
        pack_cell_id(F.floor(y / 2) * 2 + 1, F.floor(x))
    )
    return F.when(is_valid_coordinate(lat, lon), cell_id)
