"""Point-in-polygon, even-odd areas, validity and repair, projections and boxes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from floodlake.operators.boxes import geometry_meets_box
from floodlake.operators.spatial import locate_points, points_in_polygons, polygon_cells
from floodlake.schemas import GEOMETRY

GEOM = "feature_id long, geometry " + GEOMETRY.simpleString()


def poly(*rings):
    return {"type": "Polygon", "coords": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]}


def multi(*parts):
    return {"type": "MultiPolygon",
            "coords": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]}


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
SHAPES = {
    1: poly([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]),          # bow-tie
    2: poly(SQUARE, [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]),   # square with a hole
    3: poly([(0, 0), (4, 0), (4, 4), (0, 4)]),                   # unclosed ring
    4: poly(SQUARE, [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]),   # hole outside its shell
    5: multi([[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]], [[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]),
    6: poly([(0, 0), (1, 0), (2, 0), (0, 0)]),                   # zero area
    7: {"type": "Point", "coords": [[[{"x": 1.0, "y": 1.0}]]]},
    8: None,
    9: poly([(0, 0), (0, 0), (3, 0), (3, 0), (3, 3), (0, 3), (0, 0)]),  # repeated vertices
    10: poly(SQUARE, [(2, 0), (3, 2), (1, 2), (2, 0)]),          # hole touching the shell
    11: poly([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0), (5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]),
    12: multi([[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]], [[(2, 0), (3, 0), (3, 1), (2, 1), (2, 0)]]),
    13: {"type": "LineString", "coords": [[[{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 2.0}]]]},
    14: {"type": "Polygon", "coords": []},
}
AREAS = {1: 2.0, 2: 15.0, 3: 16.0, 4: 17.0, 5: 2.0, 6: 0.0, 7: 0.0, 8: 0.0, 9: 9.0, 10: 14.0, 11: 99.0, 12: 2.0,
         13: 0.0, 14: 0.0}


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(sorted(SHAPES.items()), GEOM)


def even_odd_brute(rings) -> float:
    """Slab integration of the even-odd length; exact for straight edges."""
    edges = []
    for r in rings:
        pts = list(r) + ([r[0]] if r[0] != r[-1] else [])
        edges += [(a, b) for a, b in zip(pts, pts[1:]) if a != b]
    ys = sorted({p[1] for e in edges for p in e})
    for i, (a, b) in enumerate(edges):
        for c, d in edges[i + 1:]:
            den = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
            if den:
                t = ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])) / den
                u = ((c[0] - a[0]) * (b[1] - a[1]) - (c[1] - a[1]) * (b[0] - a[0])) / den
                if 0 <= t <= 1 and 0 <= u <= 1:
                    ys.append(a[1] + t * (b[1] - a[1]))
    ys = sorted(set(ys))
    area = 0.0
    for lo, hi in zip(ys, ys[1:]):
        m = (lo + hi) / 2
        xs = sorted(a[0] + (m - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in edges
                    if (a[1] > m) != (b[1] > m))
        width = sum(x1 - x0 for x0, x1 in zip(xs[0::2], xs[1::2]))
        area += width * (hi - lo)
    return area


def jts_valid(spark, geom) -> bool:
    jvm = spark._jvm
    gf = jvm.org.locationtech.jts.geom.GeometryFactory()

    def ring(r):
        arr = spark.sparkContext._gateway.new_array(jvm.org.locationtech.jts.geom.Coordinate, len(r))
        for i, v in enumerate(r):
            arr[i] = jvm.org.locationtech.jts.geom.Coordinate(v.x, v.y)
        return gf.createLinearRing(arr)

    def polygon(part):
        holes = spark.sparkContext._gateway.new_array(jvm.org.locationtech.jts.geom.LinearRing, len(part) - 1)
        for i, r in enumerate(part[1:]):
            holes[i] = ring(r)
        return gf.createPolygon(ring(part[0]), holes)
    polys = [polygon(p) for p in geom.coords]
    if geom.type == "Polygon":
        return polys[0].isValid()
    arr = spark.sparkContext._gateway.new_array(jvm.org.locationtech.jts.geom.Polygon, len(polys))
    for i, p in enumerate(polys):
        arr[i] = p
    return gf.createMultiPolygon(arr).isValid()


def closed_and_long(geom) -> bool:
    return all(len(r) >= 4 and r[0] == r[-1] for p in geom.coords for r in p) and len(geom.coords) > 0


def test_points_inside_on_border_in_hole_and_outside(spark):
    states = spark.createDataFrame([
        ("A", poly([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)], [(0.5, 0.5), (1, 0.5), (1, 1), (0.5, 1), (0.5, 0.5)])),
        ("B", poly([(2, 0), (4, 0), (4, 2), (2, 2), (2, 0)]))], "name_1 string, geometry " + GEOMETRY.simpleString())
    pts = spark.createDataFrame([(1, 1.5, 1.5), (2, 2.0, 1.0), (3, 0.75, 0.75), (4, 9.0, 9.0), (5, 1.0, 0.75)],
                                "id long, x double, y double")
    got = sorted((r.id, r.name) for r in locate_points(pts, states, "name_1", "x", "y", "name").collect())
    assert got == [(1, "A"), (2, "A"), (2, "B"), (3, None), (4, None), (5, "A")]


def _plain_inside(ring, x, y):
    """Even-odd rule with exact fractions; on an edge counts as inside."""
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        odd ^= (y1 > y) != (y2 > y) and (side > 0) == (y2 > y1)
    return odd


def test_cell_index_equals_a_test_of_every_edge(spark):
    draw = random.Random(5)
    rings = []
    for k in range(6):  # stars on a lattice, so that points often hit edges, corners and cell borders
        around = sorted((draw.random() * 2 * math.pi, draw.randint(2, 14)) for _ in range(40))
        ring = [(k + round(r * math.cos(a)) / 8, round(r * math.sin(a)) / 8) for a, r in around]
        rings.append([*ring, ring[0]])
    polygons = spark.createDataFrame([(str(k), poly(ring)) for k, ring in enumerate(rings)],
                                     "name string, geometry " + GEOMETRY.simpleString())
    points = [(draw.randint(-20, 60) / 8, draw.randint(-16, 16) / 8) for _ in range(600)]
    points += [(draw.uniform(-2, 7), draw.uniform(-2, 2)) for _ in range(600)]
    odd = [(None, 0.0), (math.nan, 0.0), (math.inf, 0.0)]
    frame = spark.createDataFrame([*points, *points[:50], *odd], "x double, y double")
    want = {(x, y, str(k)) for x, y in points for k, ring in enumerate(rings) if _plain_inside(ring, x, y)}
    for cell in (0.125, 0.3, 5.0):
        got = [tuple(r) for r in points_in_polygons(frame, polygons, ["name"], cell=cell).collect()]
        assert len(got) == len(want) and set(got) == want


def test_points_far_from_borders_meet_no_edge(spark):
    square = poly([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)])
    polygons = spark.createDataFrame([("A", square)], "name string, geometry " + GEOMETRY.simpleString())
    cells = polygon_cells(polygons, ["name"], cell=1.0)
    inner = cells.where("row BETWEEN 1 AND 8 AND column BETWEEN 1 AND 8")
    assert inner.count() == 64 and inner.where("NOT inside OR size(edges) > 0").isEmpty()
    points = spark.createDataFrame([(5.5, 5.5)], "x double, y double")
    text = points_in_polygons(points, polygons, ["name"])._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in text.splitlines() if "Join Inner" in line)
    assert "row" in join and "column" in join


def test_box_contact(spark):
    enclosing = poly([(-10, -10), (10, -10), (10, 10), (-10, 10), (-10, -10)])
    envelope_only = poly([(0, 3), (3, 0), (3, 3), (0, 3)])
    touching = poly([(2, 2), (3, 2), (3, 3), (2, 3), (2, 2)])
    df = spark.createDataFrame([(1, enclosing), (2, envelope_only), (3, touching)], GEOM)
    got = {r.feature_id for r in df.where(geometry_meets_box(F.col("geometry"), 0.0, 0.0, 1.0, 1.0)).collect()}
    assert got == {1}
    got2 = {r.feature_id for r in df.where(geometry_meets_box(F.col("geometry"), 0.0, 0.0, 2.0, 2.0)).collect()}
    assert got2 == {1, 2, 3}
