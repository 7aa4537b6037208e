"""Point-in-polygon on hand-made zones: edges, vertices, holes, overlaps, multipolygons, repeated names."""

import json

from meridian.operators.polygons import locate_points

# Made-up zones on a plane. Feature order decides overlaps.
SQUARE = lambda x0, y0, x1, y1: [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
ZONES = [
    (0, "A", "Polygon", json.dumps([SQUARE(0, 0, 4, 4), SQUARE(1, 1, 2, 2)])),
    (1, "B", "Polygon", json.dumps([SQUARE(4, 0, 8, 4)])),
    (2, "C", "Polygon", json.dumps([SQUARE(1.2, 1.2, 1.8, 1.8)])),
    (3, "D", "Polygon", json.dumps([SQUARE(3, 3, 5, 5)])),
    (4, "M", "MultiPolygon", json.dumps([[SQUARE(10, 0, 11, 1)], [SQUARE(12, 0, 13, 1)]])),
    (5, "A", "Polygon", json.dumps([SQUARE(20, 0, 21, 1)])),
    (6, None, None, None),
]
CASES = [
    ((0.5, 0.5), 0), ((4.0, 2.0), None), ((0.0, 0.0), None), ((1.5, 1.5), 2), ((1.1, 1.1), None),
    ((1.0, 1.5), None), ((3.5, 3.5), 0), ((4.5, 4.5), 3), ((4.0, 3.5), 3), ((10.5, 0.5), 4), ((12.5, 0.5), 4),
    ((11.5, 0.5), None), ((20.5, 0.5), 5), ((2.0, 0.0), None), ((100.0, 100.0), None), ((0.5, 2.0), 0),
    ((2.0, 1.0), None), ((None, 1.0), None),
]


def test_first_strictly_containing_zone(spark):
    zones = spark.createDataFrame(ZONES, "feature_index int, zone string, geometry_type string, coordinates string")
    points = spark.createDataFrame([(i, x, y) for i, ((x, y), _) in enumerate(CASES)], "pid int, x double, y double")
    got = {r["pid"]: (r["feature_index"], r["zone"]) for r in locate_points(points, zones, "x", "y").collect()}
    names = {z[0]: z[1] for z in ZONES}
    for i, (_, expected) in enumerate(CASES):
        assert got[i][0] == expected, (CASES[i], got[i])
        assert got[i][1] == (names[expected] if expected is not None else None)


def test_last_geometry_per_name_keeps_first_position(spark):
    from meridian.operators.polygons import last_geometry_per_name

    zones = spark.createDataFrame(ZONES, "feature_index int, zone string, geometry_type string, coordinates string")
    merged = {r["zone"]: r for r in last_geometry_per_name(zones).collect()}
    # Name A: geometry of feature 5 at the position of feature 0.
    assert merged["A"]["feature_index"] == 0 and merged["A"]["coordinates"] == ZONES[5][3]
    points = spark.createDataFrame([(1, 20.5, 0.5), (2, 0.5, 0.5)], "pid int, x double, y double")
    got = {r["pid"]: r["zone"] for r in locate_points(points, last_geometry_per_name(zones), "x", "y").collect()}
    assert got == {1: "A", 2: None}
