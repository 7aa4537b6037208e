"""The lowest-rated export writes a CSV that reads back unchanged."""

import os

from meridian.plans.products import fashion_lowest_rated_export
from meridian.sources.files import latest_version, read_csv_typed
from tests.conftest import data_dir


def test_export_csv_reads_back(spark, scratch):
    out = os.path.join(scratch, "lowest")
    rows = fashion_lowest_rated_export(spark, data_dir("odd"), output_path=out).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10
    back = read_csv_typed(spark, latest_version(spark, out), "rating double, title string", header=True).collect()
    assert sorted((r["rating"], r["title"] or "") for r in back) == sorted((r["rating"], r["title"] or "") for r in rows)
    assert len({r["mean_rating"] for r in rows}) == 1
