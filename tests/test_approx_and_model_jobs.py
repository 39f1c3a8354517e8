"""Approximate jobs within their stated error, and the model jobs' laws on real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfwise.plans import catalogue as C
from shelfwise.plans import model as M


def test_approx_label_app_counts_within_error(spark, small):
    exact = C.label_app_counts(spark, small).select("source", "label", "apps")
    approx = C.approx_label_app_counts(spark, small)
    both = exact.join(approx, ["source", "label"], "full")
    assert both.where(F.col("apps").isNull() | F.col("apps_approx").isNull()).count() == 0
    assert both.where(F.abs(F.col("apps_approx") - F.col("apps"))
                      > 0.15 * F.col("apps")).count() == 0


def test_approx_review_quantiles_are_data_values(spark, small):
    out = C.approx_review_quantiles(spark, small).collect()
    totals = {r["total_reviews"] for r in C.max_review_totals(spark, small).collect()}
    assert out
    for r in out:
        assert r["games"] >= 1
        assert r["q1"] <= r["median"] <= r["q3"]
        assert {r["q1"], r["median"], r["q3"]} <= totals


def test_model_jobs_laws(spark, small):
    coefs = M.log_ols_coefficients(spark, small).collect()
    assert coefs[0]["term"] == "(Intercept)" and coefs[0]["position"] == 0
    vifs = M.predictor_vif(spark, small).collect()
    assert all(r["vif"] >= 1 - 1e-9 for r in vifs)
    kept = {r["term"] for r in coefs if r["estimate"] is not None} - {"(Intercept)"}
    assert {r["predictor"] for r in vifs} == kept
    top = M.top_vif_predictors(spark, small).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 15
    assert all(a["vif"] >= b["vif"] - 1e-6 for a, b in zip(top, top[1:]))
    stats = M.log_ols_fit_statistics(spark, small).collect()[0]
    assert stats["df_residual"] == stats["n"] - stats["p"]
    assert stats["resid_min"] <= stats["resid_q1"] <= stats["resid_median"] <= stats["resid_q3"]
    if stats["df_residual"] > 0:
        assert math.isclose(stats["adj_r2"], 1 - (1 - stats["r2"]) * (stats["n"] - 1)
                            / stats["df_residual"], rel_tol=1e-9)
    refit = M.refit_fit_statistics(spark, small).collect()[0]
    assert refit["n"] == stats["n"] and refit["r2"] <= stats["r2"] + 1e-9
    pred = M.predict_units(spark, small).collect()
    assert all(r["units_sold_lowerbound"] <= r["units_sold"] <= r["units_sold_upperbound"]
               and r["predicted_reviews"] >= 0 for r in pred)


def test_refit_report_and_cross_validation(spark, small, tmp_path):
    out = str(tmp_path / "refit")
    terms = M.refit_coefficients(spark, small, out).collect()
    written = spark.read.parquet(f"{out}/coefficients")
    assert written.columns == ["term", "estimate"]
    assert {(r["term"], r["estimate"]) for r in terms} == {tuple(r) for r in written.collect()}
    stats = spark.read.parquet(f"{out}/statistics").first()
    kept = {r["term"] for r in terms if r["estimate"] is not None} - {"(Intercept)"}
    assert stats["p"] == len(kept) + 1
    assert {r["predictor"] for r in spark.read.parquet(f"{out}/vif").collect()} == kept
    folds = M.model_cross_validation(spark, small).collect()
    assert sum(r["test_rows"] for r in folds) == stats["n"]
    assert all(r["train_rows"] + r["test_rows"] == stats["n"] for r in folds)
