"""Distance clusters against brute force."""

import random
from math import asin, cos, radians, sin, sqrt

from meridian.operators import clusters
from meridian.operators.clusters import distance_clusters


def km(a, b):
    (p, q), (r, s) = [tuple(map(radians, x)) for x in (a, b)]
    return 2 * 6371.0 * asin(sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2))


def brute_force(places, step):
    labels = {i: i for i, _ in places}
    for _ in places:
        before = dict(labels)
        for i, a in places:
            labels[i] = min(labels[j] for j, b in places if km(a, b) <= step)
        if labels == before:
            break
    return {i: (c, list(labels.values()).count(c)) for i, c in labels.items()}


def test_clusters_equal_brute_force(spark):
    chance = random.Random(5)
    places = [(i, (55.75 + chance.gauss(0, 0.004), 37.6 + chance.gauss(0, 0.006))) for i in range(160)]
    places += [(200 + i, (55.75 + i * 0.0008, 37.7)) for i in range(30)]                          # A chain.
    places += [(300 + i, (10.0, 20.0)) for i in range(40)] + [(400, (89.9999, 0.0)), (401, (89.9999, 180.0))]
    places += [(500 + i, (-33.0 + chance.random() * 0.002, 180 - chance.random() * 0.002)) for i in range(40)]
    places += [(600, (-33.001, -179.9999)), (601, (125.0, 10.0)), (602, (55.0, -170.0))]          # Latitude 125 is another point's name.
    table = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in places], "id long, lat double, lon double")
    found = {r.id: (r.cluster_id, r.cluster_size) for r in distance_clusters(table, "id", "lat", "lon", 0.1).collect()}
    assert found == brute_force(places, 0.1)
    assert distance_clusters(table.limit(0), "id", "lat", "lon", 0.1).collect() == []


def test_no_table_is_collected_for_a_broadcast(spark, monkeypatch, capsys):
    """The neighbour table has up to 62 rows per cube, more than one machine can hold, though Spark takes it for small."""
    keep = clusters.materialize
    monkeypatch.setattr(clusters, "materialize", lambda table: table.explain() or keep(table))
    table = spark.createDataFrame([(i, 55.7 + i * 0.0005, 37.6) for i in range(30)], "id long, lat double, lon double")
    found = distance_clusters(table, "id", "lat", "lon", 0.1)
    found.explain()
    assert found.where("cluster_id = 0 and cluster_size = 30").count() == 30
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
