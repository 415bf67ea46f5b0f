"""Great-circle geometry on a spherical earth, as native column expressions.

A point at fraction ``f`` of the way from origin to destination is found by
spherical linear interpolation between the two unit vectors (Shoemake,
SIGGRAPH 1985). Per-route terms are computed once per route so that the
per-minute expression after an explode is a handful of multiplications and
two ``atan2`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Central angles below this are treated as identical endpoints, and angles
# within it of pi as antipodal ones.
_ANGLE_EPS = 1e-9


def central_angle(p: tuple[Column, Column, Column], q: tuple[Column, Column, Column]) -> Column:
    """Angle in radians between two unit vectors, exact for near and for opposite points alike."""
    (x1, y1, z1), (x2, y2, z2) = p, q
    cross = (y1 * z2 - z1 * y2, z1 * x2 - x1 * z2, x1 * y2 - y1 * x2)
    return F.atan2(F.sqrt(sum(c * c for c in cross)), x1 * x2 + y1 * y2 + z1 * z2)


def with_arc_terms(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    prefix: str = "_gc_",
) -> DataFrame:
    """Add the per-route unit vectors and central angle used by :func:`with_arc_point`."""
    p1, l1 = F.radians(F.col(lat1)), F.radians(F.col(lon1))
    p2, l2 = F.radians(F.col(lat2)), F.radians(F.col(lon2))
    vectors = df.withColumns(
        {
            f"{prefix}x1": F.cos(p1) * F.cos(l1),
            f"{prefix}y1": F.cos(p1) * F.sin(l1),
            f"{prefix}z1": F.sin(p1),
            f"{prefix}x2": F.cos(p2) * F.cos(l2),
            f"{prefix}y2": F.cos(p2) * F.sin(l2),
            f"{prefix}z2": F.sin(p2),
        }
    )
    start, end = ([F.col(f"{prefix}{axis}{k}") for axis in "xyz"] for k in (1, 2))
    return vectors.withColumn(f"{prefix}d", central_angle(start, end))


def with_arc_point(
    df: DataFrame,
    fraction: Column,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    lat_out: str = "latitude",
    lon_out: str = "longitude",
    prefix: str = "_gc_",
) -> DataFrame:
    """Add the point at ``fraction`` along the arc as two columns, in stages.

    Needs the columns added by :func:`with_arc_terms`. Fraction 0 and 1 return
    the endpoints exactly, identical endpoints give the origin at every
    fraction, and antipodal endpoints, which have no unique arc, give null. If
    one endpoint is unknown, the other is still returned at its own fraction.

    The interpolation weights and the Cartesian point are separate projections,
    so each sine is evaluated once per row rather than once per use.
    """
    d = F.col(f"{prefix}d")
    sd = F.nullif(F.sin(d), F.lit(0.0))
    staged = df.withColumn(f"{prefix}f", fraction)
    f = F.col(f"{prefix}f")
    staged = staged.withColumns({f"{prefix}a": F.sin((1 - f) * d) / sd, f"{prefix}b": F.sin(f * d) / sd})
    a, b = F.col(f"{prefix}a"), F.col(f"{prefix}b")
    staged = staged.withColumns(
        {
            f"{prefix}x": a * F.col(f"{prefix}x1") + b * F.col(f"{prefix}x2"),
            f"{prefix}y": a * F.col(f"{prefix}y1") + b * F.col(f"{prefix}y2"),
            f"{prefix}z": a * F.col(f"{prefix}z1") + b * F.col(f"{prefix}z2"),
        }
    )
    x, y, z = F.col(f"{prefix}x"), F.col(f"{prefix}y"), F.col(f"{prefix}z")
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    same = d < _ANGLE_EPS
    antipodal = d > F.lit(3.141592653589793 - _ANGLE_EPS)
    at_origin = same | (f == 0)
    at_dest = f == 1

    def pick(origin: Column, dest: Column, mid: Column) -> Column:
        return (
            F.when(at_origin, origin)
            .when(at_dest, dest)
            .when(antipodal, F.lit(None).cast("double"))
            .otherwise(mid)
        )

    return staged.withColumns({lat_out: pick(F.col(lat1), F.col(lat2), lat), lon_out: pick(F.col(lon1), F.col(lon2), lon)})


def arc_vector(df: DataFrame, fraction: Column, names: tuple[str, str, str], suffix: str = "", prefix: str = "_gc_") -> DataFrame:
    """Add the unit vector at ``fraction`` along the arc as three columns.

    It is the point of :func:`with_arc_point` without its way through latitude
    and longitude. ``suffix`` stands behind the names of the arc terms.
    """
    f, d = F.col("_flown"), F.col(f"{prefix}d{suffix}")
    turn = F.nullif(F.sin(d), F.lit(0.0))
    staged = df.withColumn("_flown", fraction)
    staged = staged.withColumns({"_from": F.sin((1 - f) * d) / turn, "_to": F.sin(f * d) / turn})

    def along(axis: str) -> Column:
        start, end = (F.col(f"{prefix}{axis}{k}{suffix}") for k in (1, 2))
        between = F.when(d <= F.lit(3.141592653589793 - _ANGLE_EPS), F.col("_from") * start + F.col("_to") * end)
        return F.when((d < _ANGLE_EPS) | (f == 0), start).when(f == 1, end).otherwise(between)

    return staged.withColumns({name: along(axis) for name, axis in zip(names, "xyz")}).drop("_flown", "_from", "_to")


def in_box(lat: Column, lon: Column, north, south, east, west) -> Column:
    """Point in a latitude/longitude box, edges included; west > east matches nothing."""

    def c(v):
        return v if isinstance(v, Column) else F.lit(float(v))

    return lat.between(c(south), c(north)) & lon.between(c(west), c(east))
