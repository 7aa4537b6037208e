"""The command line lists analyses and writes a result to a new path."""

import os

from meridian.__main__ import main
from tests.conftest import data_dir


def test_run_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "mean")
    assert main(["run", "product_mean_rating", data_dir("sf0.001"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["n_ratings"] > 0 and 1.0 <= row["mean_rating"] <= 5.0
