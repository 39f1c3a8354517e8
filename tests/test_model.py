"""The least-squares fit, VIF and tests against NumPy on small generated data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import regression as M
from shelfwise.operators import stats
from shelfwise.operators.features import Feature
from shelfwise.operators.stats import exact_quantiles, f_upper_p, factors, t_two_sided_p
from shelfwise.plans import model


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 2, size=n).astype(float)
    x3 = 0.9 * x1 + 0.1 * rng.normal(size=n)
    dup = 2.0 * x1 - x2               # aliased: a combination of earlier predictors
    const = np.ones(n)                # aliased: constant
    y = 1.5 + 2.0 * x1 - 0.5 * x2 + 0.3 * x3 + rng.normal(scale=0.7, size=n)
    cols = {"x1": x1, "x2": x2, "const": const, "x3": x3, "dup": dup, "y": y}
    return cols


@pytest.fixture(scope="module")
def fitted(spark, data):
    names = list(data)
    rows = list(zip(*[data[c].tolist() for c in names]))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(3)
    m = factors(df, names).of(0)
    predictors = ["x1", "x2", "const", "x3", "dup"]
    positions = {p: i + 1 for i, p in enumerate(predictors)}
    return df, m, M.fit_ols(m, "y", predictors, positions)


def test_aliased_terms_are_null(fitted):
    _, _, fit = fitted
    assert fit.aliased == ["const", "dup"]
    est = {t.term: t for t in fit.terms}
    assert est["dup"].estimate is None and est["const"].std_error is None


def test_coefficients_match_numpy(fitted, data):
    _, _, fit = fitted
    X = np.column_stack([np.ones(len(data["y"])), data["x1"], data["x2"], data["x3"]])
    beta, *_ = np.linalg.lstsq(X, data["y"], rcond=None)
    resid = data["y"] - X @ beta
    n, p = X.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    est = {t.term: t for t in fit.terms}
    for name, b, s in zip([M.INTERCEPT, "x1", "x2", "x3"], beta, se):
        assert est[name].estimate == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert est[name].std_error == pytest.approx(s, rel=1e-9)
    assert fit.p == 4 and fit.n == n
    sst = ((data["y"] - data["y"].mean()) ** 2).sum()
    assert fit.r2 == pytest.approx(1 - resid @ resid / sst, rel=1e-12)


def test_vif_equals_auxiliary_regressions(fitted, data):
    _, m, fit = fitted
    vifs = M.vif(m, fit.kept)
    for target in fit.kept:
        others = [c for c in fit.kept if c != target]
        X = np.column_stack([np.ones(len(data["y"]))] + [data[c] for c in others])
        y = data[target]
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        r2 = 1 - ((y - X @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert vifs[target] == pytest.approx(1 / (1 - r2), rel=1e-8)
        assert vifs[target] >= 1


def test_correlations_and_pruning(fitted):
    _, m, _ = fitted
    corr = M.correlations(m, ["x1", "x3", "const"])
    by_pair = {(a, b): r for a, b, r in corr}
    assert by_pair[("x1", "x1")] == 1.0
    assert by_pair[("x1", "const")] is None
    pairs = M.correlated_pairs(corr)
    assert [(a, b) for _, a, b, _ in pairs] == [("x1", "x3")]
    assert M.pruned(pairs) == ["x3"]


def test_tail_probabilities():
    # Student t with 10 df at 2.0: 0.0733880347707 (two-sided).
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    # F(2, d2) has the closed-form upper tail (1 + 2F/d2)^(-d2/2).
    assert f_upper_p(3.0, 2, 10) == pytest.approx((1 + 0.6) ** -5, rel=1e-10)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_exact_quantiles_interpolate(spark):
    values = [float(v) for v in [5, 1, 4, 2, 3, 3, 10, 7]]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0])
    want = np.quantile(values, [0.0, 0.25, 0.5, 0.75, 1.0])
    assert got == pytest.approx(list(want))
    assert math.isclose(got[2], 3.5)


def test_exact_quantiles_with_heavy_ties(spark):
    df = spark.range(20_000, numPartitions=7).selectExpr("cast(if(id % 3 = 0, 1, id % 97) as double) as x")
    values = [r["x"] for r in df.collect()]
    probs = [0.0, 0.1, 0.333, 0.5, 0.9, 1.0]
    assert exact_quantiles(df, "x", probs) == pytest.approx(list(np.quantile(values, probs)))
    assert exact_quantiles(df.limit(0), "x", probs) == [None] * len(probs)


def test_absolute_correlation_option():
    corr = [("a", "b", -0.9), ("a", "c", 0.8), ("b", "c", 0.1)]
    assert [(a, b) for _, a, b, _ in M.correlated_pairs(corr)] == [("a", "c")]
    assert [(a, b) for _, a, b, _ in M.correlated_pairs(corr, absolute=True)] == [
        ("a", "b"), ("a", "c")]


def frame(spark, columns: dict[str, np.ndarray]):
    rows = list(zip(*[c.tolist() for c in columns.values()]))
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


def test_nearly_collinear_predictors_match_numpy(spark):
    # The second predictor differs from the first in the seventh digit: squares of both
    # agree in all digits that a cross product holds.
    rng = np.random.default_rng(3)
    x = 1000 + rng.normal(size=500)
    near = x + 1e-6 * rng.normal(size=500)
    y = 2 * x + 1e6 * (near - x) + rng.normal(size=500)
    f = factors(frame(spark, {"x": x, "near": near, "y": y}).repartition(5), ["x", "near", "y"]).of(0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "ALIAS_TOLERANCE", 1e-12)
        fit = M.fit_ols(f, "y", ["x", "near"], {"x": 1, "near": 2})
    beta, *_ = np.linalg.lstsq(np.column_stack([x - x.mean(), near - near.mean()]), y - y.mean(), rcond=None)
    assert [t.estimate for t in fit.terms[1:]] == pytest.approx(list(beta), rel=1e-6)


def test_factors_merge_in_a_tree(spark, data, monkeypatch):
    monkeypatch.setattr(stats, "FAN_IN", 3)
    df = frame(spark, data).withColumn("k", F.expr("cast(x2 as int)")).repartition(20)
    found = factors(df, list(data), F.col("k"))
    assert max(len(parts) for parts in found.parts.values()) <= 3
    for groups, rows in [((0, 1), data["x2"] >= 0), ((0,), data["x2"] == 0)]:
        f = found.of(*groups)
        x = np.column_stack(list(data.values()))[rows]
        assert f.n == len(x) and f.mean == pytest.approx(x.mean(0))
        assert f.r.T @ f.r == pytest.approx((x - x.mean(0)).T @ (x - x.mean(0)), abs=1e-9)


@pytest.mark.parametrize("label, r2", [([1.0, 3.0, 5.0, 7.0, 9.0], 1.0), ([4.0] * 5, None)])
def test_figures_that_divide_by_zero_are_null(spark, label, r2):
    columns = {"f0": np.arange(5.0), "label": np.array(label)}
    rows = frame(spark, columns).withColumn("app_id", F.lit(1))
    design = model.Design(spark, rows, [Feature("f", "f0", "block")])
    row = model.fit_statistics(design, design.whole.full).first()
    assert (row["n"], row["p"], row["r2"], row["f_stat"], row["f_p_value"]) == (5, 2, r2, None, None)
    saturated = model.Design(spark, rows.limit(2), design.predictors)
    row = model.fit_statistics(saturated, saturated.whole.full).first()
    assert (row["df_residual"], row["sigma"], row["adj_r2"], row["f_stat"]) == (0, None, None, None)


def cross_validation_by_hand(x: np.ndarray, y: np.ndarray, fold: np.ndarray, drop: dict[int, list[int]]):
    for k in sorted(set(fold)):
        train, test = fold != k, fold == k
        kept = [j for j in range(x.shape[1]) if j not in drop[k]]
        with_one = np.column_stack([np.ones(len(x)), x[:, kept]])
        beta, *_ = np.linalg.lstsq(with_one[train], y[train], rcond=None)
        error = y[test] - with_one[test] @ beta
        sst = ((y[test] - y[test].mean()) ** 2).sum()
        yield (k, train.sum(), test.sum(), np.sqrt((error ** 2).mean()), np.abs(error).mean(),
               1 - (error ** 2).sum() / sst, np.sqrt(((y[test] - y[train].mean()) ** 2).mean()))


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n = 600
    app = np.arange(n, dtype=float)
    fold = (app // 10 % 4).astype(int)
    x = rng.normal(size=(n, 4))
    # Follows the first predictor in all folds but the last, so only a fit that leaves
    # the last fold out finds the pair correlated enough to prune.
    x[:, 1] = np.where(fold == 3, rng.normal(size=n) * 3, x[:, 0] + 0.1 * rng.normal(size=n))
    # Constant wherever the first fold is left out: aliased there.
    x[:, 3] = np.where(fold == 0, x[:, 3], 1.0)
    y = x @ [1.0, 0.5, -1.0, 0.2] + rng.normal(size=n)
    rows = frame(spark, {"app_id": app} | {f"f{j}": x[:, j] for j in range(4)} | {"label": y}).repartition(5)
    design = model.Design(spark, rows, [Feature(f"p{j}", f"f{j}", "block") for j in range(4)])
    got = model.cross_validate(design, F.pmod(F.floor(F.col("app_id") / 10), F.lit(4)), 4).orderBy("fold").collect()
    want = cross_validation_by_hand(x, y, fold, {0: [3], 1: [], 2: [], 3: [1]})
    for have, expected in zip(got, want, strict=True):
        assert tuple(have) == pytest.approx(expected)


def test_cross_validation_without_enough_rows(spark):
    rows = frame(spark, {"app_id": np.array([1.0, 2.0]), "f0": np.array([1.0, 5.0]), "label": np.array([1.0, 2.0])})
    design = model.Design(spark, rows, [Feature("f", "f0", "block")])
    got = model.cross_validate(design, F.col("app_id") - 1, 3).orderBy("fold").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, None, None, None, 1.0), (1, 1, 1, None, None, None, 1.0)]
    alone = model.cross_validate(design, F.lit(2), 3).collect()
    assert [tuple(r) for r in alone] == [(2, 0, 2, None, None, None, None)]
