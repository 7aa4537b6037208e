"""Property checks: kernels against brute force, polygons against exact geometry, partition independence."""

import json
import random
from fractions import Fraction

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

import meridian.operators.cooccurrence as co
from meridian.operators.polygons import locate_points

ROWS = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 9), st.floats(0.5, 5.0), st.floats(0.1, 2.0)),
                min_size=1, max_size=60)


def _brute(rows, split):
    by_coord = {}
    for e, c, x, w in rows:
        by_coord.setdefault(c, {})[e] = (x, w)
    sums = {}
    for c, entities in by_coord.items():
        for a, (xa, wa) in entities.items():
            for b, (xb, _) in entities.items():
                if a < b and (split(a) != split(b) or split(a) == 0):
                    s = sums.setdefault((a, b), [0.0, 0.0, 0.0, 0])
                    s[0] += wa * xa * xb
                    s[1] += wa * xa
                    s[2] += wa * xb
                    s[3] += 1
    return sums


@settings(max_examples=60, deadline=None)
@given(ROWS, st.booleans())
def test_pair_sums_match_brute_force(rows, dense):
    # One weight per coordinate, as the operator assumes.
    weights = {}
    rows = [(e, c, x, weights.setdefault(c, w)) for e, c, x, w in rows]
    rows = list({(e, c): (e, c, x, w) for e, c, x, w in rows}.values())
    split = (lambda e: 0 if e < 6 else 1)
    pdf = pd.DataFrame(rows, columns=["entity", "coord", "x", "w"])
    pdf["attr"] = 1.0
    cross = pdf.assign(p=0, q=1, c=0, role=np.where(pdf["entity"] < 6, 0, 1))
    same = pdf[pdf["entity"] < 6].assign(p=0, q=0, c=0, role=0)
    old = co.DENSE_CELLS
    co.DENSE_CELLS = 10 ** 9 if dense else 0
    try:
        got = pd.concat([co._pair_sums(cross), co._pair_sums(same)])
    finally:
        co.DENSE_CELLS = old
    got = {(int(r.entity_a), int(r.entity_b)): (r.sxx, r.sxa, r.sxb, int(r.n)) for r in got.itertuples()}
    expected = _brute(rows, split)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert np.allclose(got[k][:3], v[:3]) and got[k][3] == v[3]


def _inside_exact(px, py, rings):
    """Strict containment with exact rational arithmetic: odd crossings and not on any edge."""
    x, y = Fraction(px), Fraction(py)
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) \
                    and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_random_polygons_against_exact_geometry(spark):
    rng = random.Random(7)
    zones, shapes = [], []
    for f in range(12):
        cx, cy = rng.uniform(0, 10), rng.uniform(0, 10)
        n = rng.randint(3, 9)
        angles = sorted(rng.uniform(0, 6.283) for _ in range(n))
        outer = [[round(cx + rng.uniform(0.5, 2) * np.cos(a), 3), round(cy + rng.uniform(0.5, 2) * np.sin(a), 3)]
                 for a in angles]
        outer.append(outer[0])
        rings = [outer]
        if f % 3 == 0:
            hole = [[cx - 0.2, cy - 0.2], [cx + 0.2, cy - 0.2], [cx + 0.2, cy + 0.2], [cx - 0.2, cy + 0.2],
                    [cx - 0.2, cy - 0.2]]
            rings.append(hole)
        zones.append((f, f"z{f}", "Polygon", json.dumps(rings)))
        shapes.append(rings)
    points = [(i, round(rng.uniform(-1, 11), 2), round(rng.uniform(-1, 11), 2)) for i in range(1500)]
    # Vertices and edge midpoints of axis-aligned hole edges lie exactly on boundaries.
    points += [(5000 + i, float(v[0]), float(v[1])) for i, v in enumerate(shapes[0][0][:-1])]
    points += [(6000 + i, shapes[k][1][0][0] + 0.2, shapes[k][1][0][1]) for i, k in enumerate((0, 3, 6, 9))]
    zdf = spark.createDataFrame(zones, "feature_index int, zone string, geometry_type string, coordinates string")
    pdf = spark.createDataFrame(points, "pid int, x double, y double")
    got = {r["pid"]: r["feature_index"] for r in locate_points(pdf, zdf, "x", "y").collect()}
    for pid, x, y in points:
        holders = [f for f, rings in enumerate(shapes) if _inside_exact(x, y, rings)]
        assert got[pid] == (min(holders) if holders else None), (pid, x, y)


def test_cooccurrence_plan_stays_bounded():
    """Fifty million ratings of 200,000 films, one film with a tenth of them, on 2,000 cores: under 17,000 tasks."""
    from meridian.operators.cooccurrence import DEFAULT_CELL_ROWS, plan_blocks, plan_groups

    blocks = plan_blocks(200_000, 50_000_000, parallel=2000)
    rows = [45_000_000 // blocks] * blocks
    rows[3] += 5_000_000
    chunks, partitions = plan_groups(rows, parallel=2000)
    assert partitions < 17_000
    assert all(2 * n / c <= DEFAULT_CELL_ROWS for n, c in zip(rows, chunks))
    assert sum(c > 1 for c in chunks) == 1
