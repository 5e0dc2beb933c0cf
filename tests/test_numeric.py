"""Matrix products, curves and moments against NumPy and the worked examples."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from samovar.operators import numeric as N
from samovar.plans import numerics

SHAPES = "matrix_id long, pair_id long, side string, n_rows long, n_cols long"
ENTRIES = "matrix_id long, row_idx long, col_idx long, value long"


def as_tables(spark, pairs):
    shapes, entries, mid = [], [], 0
    for pid, (a, b) in enumerate(pairs, start=1):
        for side, m in (("A", a), ("B", b)):
            mid += 1
            m = np.asarray(m, dtype=np.int64).reshape(len(m), -1) if len(m) else np.zeros((0, 0), np.int64)
            shapes.append((mid, pid, side, m.shape[0], m.shape[1]))
            entries += [(mid, i, j, int(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])]
    return spark.createDataFrame(shapes, SHAPES), spark.createDataFrame(entries, ENTRIES)


def random_pairs():
    """Seeded pairs of varied shape with negative values: mismatched, empty, and wider than one tile."""
    rng = np.random.default_rng(11)
    shapes = [((4, 7), (7, 3)), ((3, 5), (4, 2)), ((1, 9), (9, 1)), ((6, 6), (6, 6)), ((0, 0), (0, 0)), ((2, 13), (13, 5))]
    return [(rng.integers(-50, 50, a), rng.integers(-50, 50, b)) for a, b in shapes]


@pytest.mark.parametrize("block", [2, 4, 256])
def test_random_products_match_numpy(spark, block):
    pairs = random_pairs()
    shapes, entries = as_tables(spark, pairs)
    checks = N.pair_checks(shapes, entries)
    status = {r.pair_id: r.status for r in checks.collect()}
    want = {(i, *at, int(v)) for i, (a, b) in enumerate(pairs, 1) if a.shape[1] == b.shape[0]
            for at, v in np.ndenumerate(a @ b)}
    assert [i for i in status if status[i] == "inner_mismatch"] == [2]
    dense = N.dense_products(checks, shapes, entries, block=block).collect()
    sparse = N.sparse_products(checks, shapes, entries, block=block).collect()
    assert {(r.pair_id, r.row_idx, r.col_idx, r.value) for r in dense} == want
    assert {(r.pair_id, r.row_idx, r.col_idx, r.value) for r in sparse} == {w for w in want if w[3]}


def test_blocks_shared_by_tasks_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(N, "TILES_PER_TASK", 2)
    a, b = np.arange(26).reshape(2, 13) - 9, np.arange(65).reshape(13, 5) % 7 - 3
    shapes, entries = as_tables(spark, [(a, b), (b[:2], b[:5].T[:, :2])])
    for products, zeros in ((N.dense_products, True), (N.sparse_products, False)):
        got = products(N.pair_checks(shapes, entries), shapes, entries, block=4).where("pair_id = 1").collect()
        assert sorted(r[1:] for r in got) == [(*at, v) for at, v in np.ndenumerate(a @ b) if v or zeros]


def test_finished_cells_are_not_shuffled(spark, capsys):
    shapes, entries = as_tables(spark, random_pairs())
    N.dense_products(N.pair_checks(shapes, entries), shapes, entries).explain()
    plan = capsys.readouterr().out
    assert plan.index("MapInArrow") < plan.index("Exchange")


def test_constant_series_has_no_moments_however_partitioned(spark):
    rows = spark.range(3_000).select(F.lit("k").alias("k"), F.lit(0.1).alias("x")).repartition(40)
    assert N.moments(rows, "k", "x").collect() == [("k", 3_000, None, None)]


def test_products_on_tables_match_numpy(spark, data_dir):
    shapes = pq.read_table(f"{data_dir}/matrix_shapes.parquet").to_pylist()
    entries = pq.read_table(f"{data_dir}/matrix_entries.parquet").to_pylist()
    checks = {r.pair_id: r for r in numerics.matrix_pair_checks(spark, data_dir).collect()}
    got = {}
    for r in numerics.matrix_products(spark, data_dir).collect():
        got.setdefault(r.pair_id, {})[(r.row_idx, r.col_idx)] = r.value
    mats = {s["matrix_id"]: (s, np.zeros((s["n_rows"], s["n_cols"]), dtype=np.int64)) for s in shapes}
    bad = set()
    for e in entries:
        s, m = mats[e["matrix_id"]]
        if not (0 <= e["row_idx"] < s["n_rows"] and 0 <= e["col_idx"] < s["n_cols"]):
            bad.add(s["pair_id"])
        elif e["value"] is not None:
            m[e["row_idx"], e["col_idx"]] = e["value"]
    by_pair = {}
    for s, m in mats.values():
        by_pair.setdefault(s["pair_id"], {})[s["side"]] = m
    for pid, sides in by_pair.items():
        a, b = sides["A"], sides["B"]
        if a.shape[1] != b.shape[0]:
            assert checks[pid].status == "inner_mismatch"
        elif pid in bad:
            assert checks[pid].status == "bad_index"
        else:
            assert checks[pid].status == "ok"
            prod = a @ b
            i, j = np.nonzero(prod)
            assert got.get(pid, {}) == {(int(x), int(y)): int(prod[x, y]) for x, y in zip(i, j)}
    n_cells = numerics.dense_matrix_products(spark, data_dir).count()
    assert n_cells == sum(r.n_rows * r.n_cols for r in checks.values() if r.status == "ok")


CURVES = [
    (1, "0 1 -1", "0 0 0", "ok", [(1.0, 0.0)]),
    (2, "0 0 1", "0 0 0", "ok", []),
    (3, "1 0 1", "0 0 0", "ok", []),
    (4, "1 -1 3", "1 -1 3", "identical", None),
    (5, "1 0 -1", "0 0 0", "ok", [(-1.0, 0.0), (1.0, 0.0)]),
    (6, "1 -2 1", "0 0 0", "ok", [(1.0, 0.0)]),
    (7, " +1\t0  -4 ", "0 0 0", "ok", [(-2.0, 0.0), (2.0, 0.0)]),
    (8, "1,0,1", "0 0 0", "invalid", None),
    (9, None, "1 2 3", "invalid", None),
    (10, "1 2", "1 2 3", "invalid", None),
    (11, "0.5 0 -2", "0 0 0", "ok", [(-2.0, 0.0), (2.0, 0.0)]),
]


def test_curve_intersections(spark):
    df = spark.createDataFrame([(p, f, g) for p, f, g, _, _ in CURVES], "pair_id long, f string, g string")
    got = {r.pair_id: r for r in N.intersections(df).collect()}
    for pid, _, _, status, pts in CURVES:
        r = got[pid]
        assert r.status == status, pid
        if pts is None:
            assert r.points is None and r.n_points is None
        else:
            assert [(round(p.x, 9), round(p.y, 9)) for p in r.points] == pts
            assert r.n_points == len(pts)


def test_curve_vertices(spark):
    df = spark.createDataFrame([(1, "2 -4 1", "0 3 1"), (2, "x", "1 0 0")], "pair_id long, f string, g string")
    got = {(r.pair_id, r.curve): (r.vertex_x, r.vertex_y) for r in N.vertices(df).collect()}
    assert got == {(1, "f"): (1.0, -1.0), (1, "g"): (None, None), (2, "g"): (0.0, 0.0)}


def population_moments(xs):
    x = np.asarray(xs, dtype=np.float64)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    if m2 == 0:
        return None, None
    return m3 / m2 ** 1.5, m4 / m2 ** 2 - 3


def test_moments_worked_and_seeded(spark):
    rng = np.random.default_rng(100)
    samples = {
        "fixed1": [1, 2, 3, 4, 5, 100],
        "fixed2": [2, 8, 0, 4, 1, 9, 9, 0],
        "normal": rng.normal(size=10000).tolist(),
        "exp": rng.exponential(size=10000).tolist(),
        "const": [3.0, 3.0, 3.0],
        "one": [7.0],
    }
    rows = [(k, float(v)) for k, vs in samples.items() for v in vs] + [("fixed1", None)]
    df = spark.createDataFrame(rows, "series_id string, x double")
    got = {r.series_id: r for r in N.moments(df, "series_id", "x").collect()}
    for k, vs in samples.items():
        s, kurt = population_moments(vs)
        assert got[k].n == len(vs)
        if s is None:
            assert got[k].skewness is None and got[k].kurtosis is None
        else:
            assert math.isclose(got[k].skewness, round(s, 2), abs_tol=0.0100001)
            assert math.isclose(got[k].kurtosis, round(kurt, 2), abs_tol=0.0100001)
            assert got[k].skewness == round(got[k].skewness, 2)


def test_session_length_moments(spark, data_dir):
    got = numerics.session_length_moments(spark, data_dir)
    assert got.where("author is null").count() == 0
    assert got.where("n = 1 and skewness is not null").count() == 0
    assert str(got.schema["n"].dataType) == "LongType()"
    assert got.agg(F.sum("n")).first()[0] == numerics.kept_sessions(spark, data_dir).where("author is not null").count()


def test_intersections_match_numpy_roots(spark):
    rng = np.random.default_rng(7)
    rows = []
    for pid in range(300):
        f = rng.integers(-5, 6, size=3)
        g = rng.integers(-5, 6, size=3)
        rows.append((pid, " ".join(map(str, f)), " ".join(map(str, g))))
    got = {r.pair_id: r for r in N.intersections(spark.createDataFrame(rows, "pair_id long, f string, g string")).collect()}
    for pid, fs, gs in rows:
        f = np.array(fs.split(), dtype=float)
        g = np.array(gs.split(), dtype=float)
        d = f - g
        r = got[pid]
        if not d.any():
            assert r.status == "identical" and r.points is None
            continue
        coeffs = np.trim_zeros(d, "f")
        if len(coeffs) == 1:
            want = []
        elif len(coeffs) == 3 and coeffs[1] ** 2 - 4 * coeffs[0] * coeffs[2] == 0:
            want = [-coeffs[1] / (2 * coeffs[0])]
        else:
            roots = np.roots(coeffs)
            want = sorted(x.real for x in roots if abs(x.imag) < 1e-9)
        assert r.status == "ok" and [round(p.x, 6) for p in r.points] == [round(x, 6) for x in want], (fs, gs)
        for p in r.points:
            assert math.isclose(p.y, np.polyval(f, p.x), rel_tol=1e-9, abs_tol=1e-9)


def test_curves_of_long_numbers_are_exact(spark):
    tiny, huge = "0." + "0" * 40 + "1", "9" * 30
    rows = [
        (1, "0.001 0.0015 0.0005", "0 0 0"), (2, f"1 0 {tiny}", "1 0 0"), (3, f"0 1 -{huge}", "0 0 0"),
        (4, f"{huge} 0 -{huge}", "0 0 0"), (5, f"1 {tiny} 0", "1.0 0 0"), (6, f"1 0 {tiny}", f"1 0 {tiny}0"),
        (7, "1 0 " + "1" * 5000, "1 0 0"), (8, f"{tiny} 0 0", "0 0 0"),
    ]
    df = spark.createDataFrame(rows, "pair_id long, f string, g string")
    got = {r.pair_id: (r.status, r.points and [p.x for p in r.points], r.n_points) for r in N.intersections(df).collect()}
    assert got == {
        1: ("ok", [-1.0, -0.5], 2), 2: ("ok", [], 0), 3: ("ok", [1e30], 1), 4: ("ok", [-1.0, 1.0], 2),
        5: ("ok", [0.0], 1), 6: ("identical", None, None), 7: ("ok", [], 0), 8: ("ok", [0.0], 1),
    }
    tops = {(r.pair_id, r.curve): r.vertex_x for r in N.vertices(df).collect()}
    assert tops[8, "f"] == 0.0 and tops[3, "f"] is None and len(tops) == 2 * len(rows)
