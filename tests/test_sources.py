"""CSV, JSON and GeoJSON readers and the CSV writer."""

import json
import os

from meridian.sources import (latest_version, read_csv_strings, read_csv_typed, read_json_typed, read_zones_geojson,
                              write_csv)

TITLES = [(1.0, 'Платье "Лето", синее'), (2.0, "plain"), (2.0, None), (1.5, 'a,b "c" d'), (3.0, "  edge blanks ")]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TITLES, "rating double, title string")
    path = os.path.join(scratch, "out")
    first = write_csv(df.limit(1), path)
    second = write_csv(df, path)  # the newer version replaces the earlier one as current output
    assert latest_version(spark, path) == second != first
    back = read_csv_typed(spark, second, "rating double, title string", header=True).collect()
    assert sorted(back, key=str) == sorted([tuple(r) for r in df.collect()], key=str)
    with open([os.path.join(second, f) for f in os.listdir(second) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "rating,title"


def test_csv_unparseable_fields_become_null(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1,"Кафе ""Ромашка"", центр",NULL\n2,plain,12\n')
    rows = read_csv_typed(spark, path, "id int, name string, seats int").collect()
    assert rows[0]["name"] == 'Кафе "Ромашка", центр' and rows[0]["seats"] is None and rows[1]["seats"] == 12


def test_csv_header_strings_with_casts(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("movieId,title,genres\n1,Toy Story (1995),Animation|Comedy\nx,Bad,Drama\n")
    rows = read_csv_strings(spark, path, {"movieId": "int"}).collect()
    assert rows[0]["movieId"] == 1 and rows[1]["movieId"] is None and rows[0]["genres"] == "Animation|Comedy"


def test_json_lines_keep_nested_text(spark, scratch):
    path = os.path.join(scratch, "meta.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"asin": "B1", "title": "x", "also_buy": ["B2"], "salesRank": {"Shoes": 5}}) + "\n")
        fh.write(json.dumps({"asin": "B2"}) + "\n")
    rows = read_json_typed(spark, path, "asin string, title string, also_buy array<string>, salesRank string").collect()
    assert rows[0]["also_buy"] == ["B2"] and json.loads(rows[0]["salesRank"]) == {"Shoes": 5}
    assert rows[1]["title"] is None


def test_geojson_zones(spark, scratch):
    path = os.path.join(scratch, "zones.geojson")
    features = [
        {"type": "Feature", "properties": {"location_id": 1, "zone": "A", "borough": "X", "shape_area": 1.0},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"location_id": 2, "zone": "B", "borough": None, "shape_area": 2.0},
         "geometry": None},
    ]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=2)
    rows = read_zones_geojson(spark, path).orderBy("feature_index").collect()
    assert [r["feature_index"] for r in rows] == [0, 1]
    assert rows[0]["properties"]["zone"] == "A" and json.loads(rows[0]["geometry"]["coordinates"])[0][1] == [1, 0]
    assert rows[1]["geometry"] is None
