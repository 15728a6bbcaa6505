import math

import numpy as np

from quarry.queries import clustering as C


def test_hand_written_libsvm_lines(spark):
    from quarry.sources.records import parse_libsvm_lines
    rows = ["1.5 1:2 3:4", "# comment", "", "  -2\t2:1.5\t4:-3  ", "1 0:1", "1 3:1 2:1", "1 1:n/a", "3", "x 1:1"]
    parsed = parse_libsvm_lines(spark.createDataFrame([(r,) for r in rows], "value string"))
    got = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in parsed.valid.collect())
    assert got == [(-2.0, (1, 3), (1.5, -3.0)), (1.5, (0, 2), (2.0, 4.0)), (3.0, (), ())]
    assert sorted(r.value for r in parsed.invalid.collect()) == sorted(["1 0:1", "1 3:1 2:1", "1 1:n/a", "x 1:1"])


def _objective(X, y, w, b, reg=0.3, mix=0.8):
    sy, sx = y.std(), X.std(axis=0)
    r = (y - b - X @ w) / sy
    scaled = w * sx / sy
    return 0.5 * np.mean(r ** 2) + reg * (mix * np.abs(scaled).sum() + (1 - mix) / 2 * (scaled ** 2).sum())


def test_kmeans_laws(spark, mid_dir):
    assign = {r.point_id: r.prediction for r in C.kmeans_three_clusters(spark, mid_dir).collect()}
    pts = {r.point_id: r.features for r in C.valid_points(
        spark.read.parquet(f"{mid_dir}/cluster_points.parquet")).valid.collect()}
    assert set(assign) == set(pts) and set(assign.values()) <= {0, 1, 2}
    summary = {r.cluster: r for r in C.kmeans_cluster_summary(spark, mid_dir).collect()}
    assert sum(r.points for r in summary.values()) == len(pts)
    centres = {c: np.array(r.centre) for c, r in summary.items()}
    for pid, f in pts.items():
        d = {c: ((np.array(f) - m) ** 2).sum() for c, m in centres.items()}
        assert d[assign[pid]] <= min(d.values()) * (1 + 1e-4) + 1e-9
    for c, r in summary.items():
        members = np.array([pts[p] for p, a in assign.items() if a == c])
        assert np.allclose(members.mean(axis=0), r.centre)
        assert math.isclose(((members - members.mean(axis=0)) ** 2).sum(), r.cost, rel_tol=1e-9)


def test_invalid_points_set_aside(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, None), (3, [1.0, 2.0]), (4, [1.0, float("nan"), 2.0]),
                                (5, [1.0, None, 2.0])], "point_id bigint, features array<double>")
    parsed = C.valid_points(df)
    assert [r.point_id for r in parsed.valid.collect()] == [1]
    assert sorted(r.point_id for r in parsed.invalid.collect()) == [2, 3, 4, 5]
