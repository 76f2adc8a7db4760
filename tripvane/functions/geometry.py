"""Array expressions over polygon records (bounding box, ring offsets, points).

Rings are split, measured and parsed with Spark's higher-order array
functions, so shapes never leave the JVM and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SQFT_PER_SQMI = 5280.0 * 5280.0

# A decimal number in well-known text: sign, digits, optional fraction and exponent.
WKT_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# A MULTIPOLYGON without numbers and blanks shrinks to one of the forms below:
# a ring becomes #, a list of rings one ring, a polygon %, a list of polygons one polygon.
WKT_SHRINKING = [(r"\(,*\)", "#"), (",#", ""), (r"\(#\)", "%"), (",%", "")]
WKT_SHRUNK = ["MULTIPOLYGON(%)", "MULTIPOLYGONEMPTY"]


def bbox_centre_x(bbox: str = "bbox") -> Column:
    """Midpoint of the box's x range (not the polygon centroid)."""
    return (F.col(f"{bbox}.xmin") + F.col(f"{bbox}.xmax")) / 2


def bbox_centre_y(bbox: str = "bbox") -> Column:
    """Midpoint of the box's y range."""
    return (F.col(f"{bbox}.ymin") + F.col(f"{bbox}.ymax")) / 2


def split_rings(parts: Column, points: Column) -> Column:
    """Array of rings: ring i runs from ``parts[i]`` up to ``parts[i + 1]`` (or the end)."""
    return F.transform(parts, lambda start, i: F.slice(
        points, start + 1, F.coalesce(F.get(parts, i + 1), F.size(points)) - start))


def ring_signed_area(ring: Column) -> Column:
    """Half the sum of x_k * y_(k+1) - x_(k+1) * y_k over consecutive points."""
    n = F.size(ring)
    terms = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
        lambda acc, k: acc + F.when(
            k + 1 < n,
            F.get(ring, k)["x"] * F.get(ring, k + 1)["y"] - F.get(ring, k + 1)["x"] * F.get(ring, k)["y"],
        ).otherwise(F.lit(0.0)))
    return terms / 2


def ring_length(ring: Column) -> Column:
    """Sum of the distances between consecutive points of a ring."""
    n = F.size(ring)
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
        lambda acc, k: acc + F.when(k + 1 < n, F.sqrt(
            F.pow(F.get(ring, k + 1)["x"] - F.get(ring, k)["x"], 2)
            + F.pow(F.get(ring, k + 1)["y"] - F.get(ring, k)["y"], 2))).otherwise(F.lit(0.0)))


def shape_area(parts: Column, points: Column) -> Column:
    """Minus the sum of ring signed areas: clockwise outer rings add, holes subtract."""
    return -F.aggregate(F.transform(split_rings(parts, points), ring_signed_area),
                        F.lit(0.0), lambda acc, a: acc + a)


def shape_perimeter(parts: Column, points: Column) -> Column:
    """Sum of all ring lengths."""
    return F.aggregate(F.transform(split_rings(parts, points), ring_length),
                       F.lit(0.0), lambda acc, a: acc + a)


def wkt_ring_texts(wkt: Column) -> Column:
    """The innermost parenthesised coordinate lists of a WKT polygon text, in order."""
    return F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), 1)


def wkt_ring_points(ring_text: Column) -> Column:
    """Points of one ring text ``x y, x y, ...``, each coordinate the nearest double."""
    return F.transform(
        F.split(F.trim(ring_text), r"\s*,\s*"),
        lambda p: F.struct(
            F.split(F.trim(p), r"\s+").getItem(0).cast("double").alias("x"),
            F.split(F.trim(p), r"\s+").getItem(1).cast("double").alias("y")))


def wkt_is_multipolygon(wkt: Column) -> Column:
    """True when the text is a MULTIPOLYGON whose points are all pairs of numbers."""
    skeleton = F.regexp_replace(F.regexp_replace(F.translate(wkt, "#%", "??"), WKT_NUMBER, ""), r"\s+", "")
    for pattern, shorter in WKT_SHRINKING:
        skeleton = F.regexp_replace(skeleton, pattern, shorter)
    numbers_ok = F.forall(
        F.flatten(F.transform(wkt_ring_texts(wkt), lambda r: F.split(F.trim(r), r"\s*,\s*"))),
        lambda p: F.split(F.trim(p), r"\s+").getItem(0).rlike("^" + WKT_NUMBER + "$")
        & F.split(F.trim(p), r"\s+").getItem(1).rlike("^" + WKT_NUMBER + "$")
        & (F.size(F.split(F.trim(p), r"\s+")) == 2))
    return F.coalesce(skeleton.isin(WKT_SHRUNK) & numbers_ok, F.lit(False))
