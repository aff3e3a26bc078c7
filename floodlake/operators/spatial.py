"""Point and polygon joins over geometry structs, as plain Spark joins.

Geometries are ``struct<type, coords: array<array<array<struct<x, y>>>>>``
(parts, rings, vertices; ring 0 of a part is its shell). Polygons are turned into
an index of square cells. Each cell knows whether its reference point is inside
(the even-odd count of edges to the right of it) and which edges touch the cell.
Points join the index on their cell. Without edges the cell decides for all its
points; in border cells a point is inside like the reference point, unless an odd
number of the cell's own edges lies between the two. A point on any edge counts
as inside. Tests on points compare cross products and never divide, so points
exactly on borders are classified exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlake.schemas import GEOMETRY

#: Side of an index cell, in the unit of the coordinates.
DEFAULT_CELL = 0.125
#: Where in its cell a reference point lies; odd shares keep it off edges and out of line with vertices.
REFERENCE_X, REFERENCE_Y = 0.3819660112501051, 0.7236067977499789


def point_geometry(x: Column | str, y: Column | str) -> Column:
    """A Point geometry struct, longitude (x) first; null unless both are present."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    vertex = F.struct(x.alias("x"), y.alias("y"))
    geom = F.struct(F.lit("Point").alias("type"), F.array(F.array(F.array(vertex))).alias("coords"))
    return F.when(x.isNotNull() & y.isNotNull(), geom).cast(GEOMETRY)


def ring_edges(layer: DataFrame, keys: Sequence[str], geometry: str = "geometry",
               close_rings: bool = True) -> DataFrame:
    """One row per ring edge: keys, part, ring, x1, y1, x2, y2.

    An unclosed ring gets its closing edge; zero-length edges are kept (they
    never cross a ray and only matter for on-edge tests, where they are
    harmless).
    """
    parts = layer.select(*keys, F.posexplode(F.col(f"{geometry}.coords")).alias("part", "rings"))
    rings = parts.select(*keys, "part", F.posexplode("rings").alias("ring", "verts"))
    first, last = F.element_at("verts", 1), F.element_at("verts", -1)
    is_open = (F.size("verts") > 1) & ((first["x"] != last["x"]) | (first["y"] != last["y"]))
    closed = F.when(F.lit(close_rings) & is_open, F.concat("verts", F.array(first))).otherwise(F.col("verts"))
    rings = rings.withColumn("verts", closed)
    pairs = F.transform(F.sequence(F.lit(1), F.size("verts") - 1),
                        lambda i: F.struct(F.element_at("verts", i).alias("a"), F.element_at("verts", i + 1).alias("b")))
    edges = rings.where(F.size("verts") > 1).select(*keys, "part", "ring", F.explode(pairs).alias("e"))
    return edges.select(*keys, "part", "ring", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def on_edge(edge: Column, px: Column, py: Column) -> Column:
    return (_side(edge, px, py) == 0) & px.between(F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])) & \
        py.between(F.least(edge["y1"], edge["y2"]), F.greatest(edge["y1"], edge["y2"]))


def _side(edge: Column, px: Column, py: Column) -> Column:
    """Above zero on the left of the edge, below on its right, zero in line with it."""
    return (edge["x2"] - edge["x1"]) * (py - edge["y1"]) - (edge["y2"] - edge["y1"]) * (px - edge["x1"])


def crosses_ray(edge: Column, px: Column, py: Column) -> Column:
    """The edge crosses the horizontal ray going right from (px, py); y half-open."""
    straddles = (edge["y1"] > py) != (edge["y2"] > py)
    return straddles & ((_side(edge, px, py) > 0) == (edge["y2"] > edge["y1"]))


def separates(edge: Column, px: Column, py: Column, rx: Column, ry: Column) -> Column:
    """The edge crosses the line between (px, py), which is not on the edge, and (rx, ry)."""
    beside = lambda x, y: (rx - px) * (y - py) - (ry - py) * (x - px) > 0
    return (beside(edge["x1"], edge["y1"]) != beside(edge["x2"], edge["y2"])) & \
        ((_side(edge, px, py) > 0) != (_side(edge, rx, ry) > 0))


def _is_odd(edges: Column, test) -> Column:
    return F.size(F.filter(edges, test)) % 2 == 1


def polygon_cells(polygons: DataFrame, keys: Sequence[str], geometry: str = "geometry",
                  cell: float = DEFAULT_CELL) -> DataFrame:
    """The cells that polygon parts fill or touch: keys, part, row, column, inside, edges.

    ``inside`` is about the cell's reference point; ``edges`` are those that touch the cell, none in
    cells wholly inside. Edges are gathered by part and row of cells, so a task holds the edges of one
    part in one row at most.
    """
    y_low, y_high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = ring_edges(polygons.where(F.col(geometry).isNotNull()), keys, geometry).withColumn(
        "row", F.explode(F.sequence(F.floor(y_low / cell), F.floor(y_high / cell))))
    # where the edge enters and leaves the row; a little more, so that rounding loses no cell
    at = lambda y: F.when(F.col("y1") == F.col("y2"), F.col("x1")).otherwise(
        F.col("x1") + (y - F.col("y1")) * F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    ends = [at(F.greatest(y_low, F.col("row") * cell)), at(F.least(y_high, (F.col("row") + 1) * cell))]
    flat = F.col("y1") == F.col("y2")
    left = F.when(flat, F.least("x1", "x2")).otherwise(F.least(*ends)) / cell
    right = F.when(flat, F.greatest("x1", "x2")).otherwise(F.greatest(*ends)) / cell
    edge = F.struct("x1", "y1", "x2", "y2", F.floor(left - 1e-6).alias("first"), F.floor(right + 1e-6).alias("last"))
    strips = rows.select(*keys, "part", "row", edge.alias("edge")).groupBy(*keys, "part", "row").agg(
        F.collect_list("edge").alias("edges"), F.min("edge.first").alias("first"), F.max("edge.last").alias("last"))

    def one_cell(column: Column) -> Column:
        x, y = (column + REFERENCE_X) * cell, (F.col("row") + REFERENCE_Y) * cell
        own = F.filter("edges", lambda e: column.between(e["first"], e["last"]))
        return F.struct(column.alias("column"), _is_odd(F.col("edges"), lambda e: crosses_ray(e, x, y)).alias("inside"),
                        own.alias("edges"))

    cells = strips.select(*keys, "part", "row", F.explode(F.transform(F.sequence("first", "last"), one_cell)).alias("cell"))
    return cells.select(*keys, "part", "row", "cell.*").where(F.col("inside") | (F.size("edges") > 0))


def points_in_polygons(points: DataFrame, polygons: DataFrame, keys: Sequence[str],
                       geometry: str = "geometry", x: str = "x", y: str = "y",
                       cell: float = DEFAULT_CELL) -> DataFrame:
    """Every (distinct point, polygon) pair where the point is inside or on the polygon.

    ``points`` holds columns ``x`` and ``y``; repeated coordinates are tested once, and those with a null
    or NaN are in no polygon. Returns x, y and the polygon ``keys``. A polygon matches when any of its
    parts holds the point: inside by the even-odd rule over the part's rings (shell and holes), or on one
    of its edges.
    """
    px, py = F.col("px"), F.col("py")
    pts = points.select(F.col(x).alias("px"), F.col(y).alias("py")).where(~F.isnan(px) & ~F.isnan(py)) \
        .where(px.isNotNull() & py.isNotNull()).distinct() \
        .withColumns({"row": F.floor(py / cell), "column": F.floor(px / cell)})
    rx, ry = (F.col("column") + REFERENCE_X) * cell, (F.col("row") + REFERENCE_Y) * cell
    touches = F.exists("edges", lambda e: on_edge(e, px, py))
    other_side = _is_odd(F.col("edges"), lambda e: separates(e, px, py, rx, ry))
    found = pts.join(polygon_cells(polygons, keys, geometry, cell), ["row", "column"]) \
        .where(touches | (F.col("inside") != other_side))
    return found.select(px.alias(x), py.alias(y), *keys).distinct()


def locate_points(rows: DataFrame, polygons: DataFrame, name: str, x: str, y: str, out: str,
                  cell: float = DEFAULT_CELL, lowest_only: bool = False) -> DataFrame:
    """Left-join each row to the polygons holding its point, as column ``out``.

    Each row gets one output row per containing polygon, or one row with
    ``out`` null; with ``lowest_only`` it gets just the alphabetically lowest name.
    Rows are joined back on their exact coordinates, so a hot coordinate is
    tested once however many rows carry it.
    """
    hits = points_in_polygons(rows.select(x, y), polygons, [name], x=x, y=y, cell=cell) \
        .withColumnRenamed(name, out)
    if lowest_only:
        hits = hits.groupBy(x, y).agg(F.min(out).alias(out))
    h = hits.select(F.col(x).alias("_hx"), F.col(y).alias("_hy"), out)
    joined = rows.join(h, (rows[x] == h["_hx"]) & (rows[y] == h["_hy"]), "left")
    return joined.drop("_hx", "_hy")
