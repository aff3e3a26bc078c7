"""Geometry-versus-box tests as column expressions.

A geometry shares a point with a closed box when one of its edges (or lone
vertices) meets the box, or, for polygons, when the box lies inside it, which
is tested with the even-odd count of a box corner over the part's rings. An
edge meets a box when their bounding boxes overlap and the four box corners
are not all strictly on one side of the edge's line. Only products and
comparisons are used, so contact on the boundary is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cross(a, b, cx, cy):
    return (b["x"] - a["x"]) * (cy - a["y"]) - (b["y"] - a["y"]) * (cx - a["x"])


def segment_meets_box(a, b, minx, miny, maxx, maxy) -> Column:
    overlap = (F.least(a["x"], b["x"]) <= maxx) & (F.greatest(a["x"], b["x"]) >= minx) & \
              (F.least(a["y"], b["y"]) <= maxy) & (F.greatest(a["y"], b["y"]) >= miny)
    c = [_cross(a, b, x, y) for x, y in ((minx, miny), (minx, maxy), (maxx, miny), (maxx, maxy))]
    all_pos = (c[0] > 0) & (c[1] > 0) & (c[2] > 0) & (c[3] > 0)
    all_neg = (c[0] < 0) & (c[1] < 0) & (c[2] < 0) & (c[3] < 0)
    return overlap & ~all_pos & ~all_neg


def _next_index(i, n, closed: bool):
    if closed:
        return F.when(i == n, F.lit(1)).otherwise(i + 1)
    return F.least(i + 1, n)


def ring_meets_box(ring, minx, miny, maxx, maxy, closed: bool) -> Column:
    n = F.size(ring)
    last = n if closed else F.greatest(n - 1, F.lit(1))
    return F.when(n > 0, F.exists(F.sequence(F.lit(1), last), lambda i: segment_meets_box(
        F.element_at(ring, i), F.element_at(ring, _next_index(i, n, closed)), minx, miny, maxx, maxy))) \
        .otherwise(F.lit(False))


def ring_crossings(ring, px, py) -> Column:
    """Edges of a (closed or unclosed) ring crossed by the ray right of (px, py)."""
    n = F.size(ring)

    def crosses(i):
        a, b = F.element_at(ring, i), F.element_at(ring, F.when(i == n, F.lit(1)).otherwise(i + 1))
        straddles = (a["y"] > py) != (b["y"] > py)
        t = (px - a["x"]) * (b["y"] - a["y"]) - (b["x"] - a["x"]) * (py - a["y"])
        return straddles & ((t < 0) == (b["y"] > a["y"])) & (t != 0)
    return F.when(n > 0, F.size(F.filter(F.sequence(F.lit(1), n), crosses))).otherwise(F.lit(0))


def geometry_meets_box(geom: Column, minx, miny, maxx, maxy) -> Column:
    """True when the geometry shares at least one point with the closed box."""
    minx, miny, maxx, maxy = [F.lit(v) if not isinstance(v, Column) else v for v in (minx, miny, maxx, maxy)]
    polygonal = geom["type"].isin("Polygon", "MultiPolygon")
    def ring_hit(ring):
        polygon_ring = ring_meets_box(ring, minx, miny, maxx, maxy, True)
        open_line = ring_meets_box(ring, minx, miny, maxx, maxy, False)
        return (F.size(ring) > 0) & F.when(polygonal, polygon_ring).otherwise(open_line)

    edges_hit = F.exists(geom["coords"], lambda part: F.exists(part, ring_hit))
    corner_inside = polygonal & F.exists(geom["coords"], lambda part: F.aggregate(
        part, F.lit(0), lambda acc, ring: acc + ring_crossings(ring, minx, miny)) % 2 == 1)
    return F.coalesce(edges_hit | corner_inside, F.lit(False))
