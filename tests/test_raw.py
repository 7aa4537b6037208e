"""Raw files load exactly as they are, and column profiles count exactly."""

import datetime as dt
import json

from meridian.operators.profile import column_profile
from meridian.sources.raw import RAW_TABLES, import_raw_tables, raw_path, read_raw

# Made-up texts that are easy to spoil on the way through a file.
TEXTS = [None, "", " ", " both ends ", "a,b", 'say "hi"', '"', '""', "back\\slash\\", "\\N", "null", "NULL", "line\nbreak", "\r\n", "tab\t",
         "é 漢 \U0001f6b2", " ", "#x", "'"]


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_every_table_loads_exactly(spark, scratch):
    files = {name: "" for name in RAW_TABLES}
    files["eateries"] = "".join(f"{i},{field(t)},,,,,,,,,{i},,1.5,-0.1,{field(t)}\n" for i, t in enumerate(TEXTS))
    files["product_ratings"] = 'B1,"A,1",5.0,10\n"",,,\n'
    files["product_meta"] = "".join(json.dumps({"asin": str(i), "title": t, "also_buy": [t, "x"]}) + "\n" for i, t in enumerate(TEXTS))
    files["movies"] = "movie_id,title,genres\n" + "".join(f"{i},{field(t)},Drama\n" for i, t in enumerate(TEXTS))
    files["movie_ratings"] = "user_id,movie_id,rating,unix_time\n1,2,0.5,3\n1,2,0.5,3\n"
    files["bike_trips"] = ("trip_duration,start_time,stop_time\n" + "5,2024-03-31T02:30:00.123456,2024-03-31 02:30:05.000001" + "," * 12 + "\n")
    files["taxi_zones"] = json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"zone": "A", "location_id": 7}, "geometry": {"type": "Polygon", "coordinates": [[[1.50, 2]]]}},
        {"type": "Feature", "properties": {"zone": ""}, "geometry": None}]})
    for name, text in files.items():
        with open(raw_path(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    assert [r.name for r in read_raw(spark, scratch, "eateries").orderBy("place_id").collect()] == TEXTS
    import_raw_tables(spark, scratch, f"{scratch}/tables")

    def loaded(name, order):
        return spark.read.parquet(f"{scratch}/tables/{name}.parquet").orderBy(order).collect()

    assert [r.geo_data for r in loaded("eateries", "place_id")] == TEXTS and loaded("eateries", "place_id")[3].seats_count == 3
    assert [tuple(r) for r in loaded("product_ratings", "unix_time")] == [("", None, None, None), ("B1", "A,1", 5.0, 10)]
    assert {r.asin: (r.title, r.also_buy[0]) for r in loaded("product_meta", "asin")} == {str(i): (t, t) for i, t in enumerate(TEXTS)}
    assert [r.title for r in loaded("movies", "movie_id")] == TEXTS
    assert len(loaded("movie_ratings", "user_id")) == 2
    assert loaded("bike_trips", "start_time")[0].start_time == dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    zones = loaded("taxi_zones", "feature_index")
    assert zones[0].properties.location_id == 7 and json.loads(zones[0].geometry.coordinates) == [[[1.5, 2]]]
    assert zones[1].geometry is None and zones[1].properties.zone == ""


def test_profile(spark):
    long = "x" * 100
    rows = [(1, "", 0.0, ["a", None], (1, None)), (1, long, -0.0, ["a"], (1, "b")), (None, long, None, None, None), (2, None, 1.5, ["a", None], (1, None))]
    table = spark.createDataFrame(rows, "`a.b` long, t string, d double, l array<string>, s struct<x: int, y: string>")
    found = {r.column_name: tuple(r)[1:] for r in column_profile(table).collect()}
    assert found == {"a.b": (4, 1, 2, None), "t": (4, 1, 2, 200), "d": (4, 1, 2, None), "l": (4, 1, 2, None), "s": (4, 1, 2, None)}
    empty = {r.column_name: tuple(r)[1:] for r in column_profile(table.limit(0)).collect()}
    assert empty["t"] == (0, 0, 0, 0) and empty["d"] == (0, 0, 0, None)
