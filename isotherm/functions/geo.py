"""Geospatial expressions for a spherical Earth model.

Spatial operators convert stations to 3D Cartesian points and compare straight-line (chord)
distances. These rank pairs the same way as great-circle distances, and have no discontinuity at
the antimeridian or the poles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    call_function,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Shifts and masks that spread the bits of a 21-bit integer to every third position.
_BIT_SPREAD_STEPS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def to_point(lat: Column, lon: Column) -> Column:
    """Convert degrees to a struct of ``x``, ``y`` and ``z``, in kilometres from the Earth's centre.

    Equivalent coordinates at a pole or on the antimeridian map to exactly the same point.
    """
    lat_rad = radians(lat)
    lon_rad = radians(
        when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    )
    return struct(
        (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def norm(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the straight-line distance between two points."""
    return norm([point_a[axis] - point_b[axis] for axis in AXES])


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def arc_to_chord(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cube_index(point: Column, side_km: Column | float) -> Column:
    """Return the per-axis index of the grid cube that contains ``point``."""
    return struct(*[floor(point[axis] / side_km).alias(axis) for axis in AXES])


def cell_edge(degrees: Column | str, cell_size: float) -> Column:
    """Return the southern or western edge of the grid cell that contains a coordinate."""
    return (
        floor((col(degrees) if isinstance(degrees, str) else degrees) / cell_size)
        * cell_size
    )


def z_order(point: Column) -> Column:
    """Return the Z-order (Morton) code of a point, at a resolution of about six metres."""
    steps = array(*[array(lit(shift), lit(mask)) for shift, mask in _BIT_SPREAD_STEPS])

    def shift_and_mask(bits: Column, step: Column) -> Column:
        shifted = call_function("shiftleft", bits, step[0].cast("int"))
        return bits.bitwiseOR(shifted).bitwiseAND(step[1])

    def spread_bits(axis: str) -> Column:
        scaled = floor((point[axis] / EARTH_RADIUS_KM + 1) / 2 * ((1 << 21) - 1))
        return aggregate(steps, scaled, shift_and_mask)

    return sum(
        shiftleft(spread_bits(axis), bit_offset) for bit_offset, axis in enumerate(AXES)
    )
