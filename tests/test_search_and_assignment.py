"""Scene search and station assignment on the stored tables against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from floodlake.plans import scenes, stations
from floodlake.sources.tables import read_table


def jts_polygon(spark, coords):
    jvm = spark._jvm
    gf = jvm.org.locationtech.jts.geom.GeometryFactory()
    pts = list(coords)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    arr = spark.sparkContext._gateway.new_array(jvm.org.locationtech.jts.geom.Coordinate, len(pts))
    for i, (x, y) in enumerate(pts):
        arr[i] = jvm.org.locationtech.jts.geom.Coordinate(float(x), float(y))
    return gf.createPolygon(arr)


def test_scene_search_matches_a_brute_force_with_jts(spark, sf001):
    run = dt.datetime(2024, 9, 30, tzinfo=dt.timezone.utc)
    hi = int(run.timestamp() * 1000)
    lo = hi - 7 * 86_400_000
    cat = read_table(spark, sf001, "scene_catalog").where(
        (F.col("instrument_mode") == "IW") & F.col("time_start").between(lo, hi - 1) & F.col("footprint").isNotNull()
    ).collect()
    sites = read_table(spark, sf001, "gazetteer").where(F.col("feature_code").isin("PPLA", "PPLC")
                                                        & F.col("latitude").isNotNull()).collect()
    want = {}
    for s in sites:
        box = jts_polygon(spark, [(s.longitude - 0.125, s.latitude - 0.125), (s.longitude + 0.125, s.latitude - 0.125),
                                  (s.longitude + 0.125, s.latitude + 0.125), (s.longitude - 0.125, s.latitude + 0.125)])
        hits = [(c.time_start, c.image_id) for c in cat
                if jts_polygon(spark, [(v.x, v.y) for v in c.footprint.coords[0][0]]).intersects(box)]
        if hits:
            want[s.name] = min(hits)[1]
    got = {r.region: r.image_id for r in scenes.scene_search(spark, sf001).collect()}
    assert got == want


def test_station_assignment_matches_the_sequential_rule(spark, sf001):
    cand = stations.candidate_stations(stations.sites(spark, sf001), read_table(spark, sf001, "stations"))
    with_data = {r.station_id for r in stations.stations_with_data(read_table(spark, sf001, "station_days")).collect()}
    by_site = {}
    for r in cand.orderBy("geonameid", "rank").collect():
        by_site.setdefault((r.geonameid, r.site), []).append(r.station_id)
    taken, want = set(), {}
    for (gid, site) in sorted(by_site):
        choice = next((s for s in by_site[(gid, site)] if s in with_data and s not in taken), None)
        want[site] = choice
        taken.add(choice)
    got = {r.site: r.station_id for r in stations.assign_stations(spark, sf001).collect()}
    assert {k: v for k, v in got.items() if k in want} == want
    assert all(v is None for k, v in got.items() if k not in want)
