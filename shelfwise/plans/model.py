"""The demand model: log-linear least squares of review counts on game features.

The label is ``ln(total_reviews + 1)``; every master feature but ``is_free`` and
``total_reviews`` is a predictor. The job fits all predictors, reports VIFs,
correlates the 15 highest-VIF predictors, drops the second member of every pair
correlated above 0.75 and fits again. The design matrix is checkpointed once and
reduced to triangular factors in one distributed pass, from which every fit derives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import regression as M
from shelfwise.operators.features import Feature, master_table
from shelfwise.operators.stats import Factor, Factors, exact_quantiles, factors
from shelfwise.plans.common import catalogue, publish
from shelfwise.session import ensure_checkpoint_dir, scratch_dir

LABEL = "label"

COEFFICIENT_SCHEMA = ("term string, position int, estimate double, std_error double, "
                      "t_value double, p_value double")
VIF_SCHEMA = "predictor string, position int, vif double"
FIT_SCHEMA = ("n bigint, p int, resid_min double, resid_q1 double, resid_median double, "
              "resid_q3 double, resid_max double, sigma double, df_residual bigint, r2 double, "
              "adj_r2 double, f_stat double, f_p_value double")


@dataclass
class Fits:
    """The full fit on some rows and, after pruning, the refit; each computed when asked for."""

    factor: Factor
    predictors: list[str]
    positions: dict[str, int]

    @cached_property
    def full(self) -> M.OlsFit:
        return M.fit_ols(self.factor, LABEL, self.predictors, self.positions)

    @cached_property
    def full_vif(self) -> dict[str, float]:
        return M.vif(self.factor, self.full.kept)

    def top_vif(self) -> list[tuple[int, str, float]]:
        return M.top_vif(self.full_vif, self.positions)

    def top_correlations(self) -> list[tuple[str, str, float | None]]:
        return M.correlations(self.factor, [n for _, n, _ in self.top_vif()])

    def correlated(self) -> list[tuple[int, str, str, float]]:
        return M.correlated_pairs(self.top_correlations())

    @cached_property
    def pruned(self) -> list[str]:
        return M.pruned(self.correlated())

    @cached_property
    def refit(self) -> M.OlsFit:
        left = [n for n in self.predictors if n not in set(self.pruned)]
        return M.fit_ols(self.factor, LABEL, left, self.positions)

    def refit_vif(self) -> dict[str, float]:
        return M.vif(self.factor, self.refit.kept)


@dataclass
class Design:
    """The checkpointed design matrix: ``app_id``, the label and one column per predictor."""

    spark: SparkSession
    rows: DataFrame
    predictors: list[Feature]

    @property
    def positions(self) -> dict[str, int]:
        return {p.name: i + 1 for i, p in enumerate(self.predictors)}

    def factors(self, group: Column | None = None) -> Factors:
        """The factors of label and predictors by name, per group of rows."""
        found = factors(self.rows, [p.column for p in self.predictors] + [LABEL], group)
        return Factors([p.name for p in self.predictors] + [LABEL], found.parts)

    def fits(self, factor: Factor) -> Fits:
        return Fits(factor, [p.name for p in self.predictors], self.positions)

    @cached_property
    def whole(self) -> Fits:
        """The fits on all rows."""
        return self.fits(self.factors().of(0))

    def prediction(self, fit: M.OlsFit) -> Column:
        """The fitted log value as a JVM-side Column expression; aliased terms add nothing."""
        estimates = fit.estimates()
        expr = F.lit(estimates[M.INTERCEPT])
        for p in self.predictors:
            if p.name in estimates:
                expr = expr + F.lit(estimates[p.name]) * F.col(p.column)
        return expr


def build_design(spark: SparkSession, root: str) -> Design:
    """Build the master table and checkpoint the design matrix made from it."""
    master = master_table(catalogue(spark, root))
    predictors = master.predictors()
    total = next(f.column for f in master.features if f.name == "total_reviews")
    design = master.frame.select(
        "app_id", F.log1p(F.col(total).cast("double")).alias(LABEL),
        *[F.col(p.column).cast("double").alias(p.column) for p in predictors])
    ensure_checkpoint_dir(spark)
    return Design(spark, design.checkpoint(eager=True), predictors)


def _coefficients(spark: SparkSession, fit: M.OlsFit) -> DataFrame:
    rows = [(t.term, t.position, t.estimate, t.std_error, t.t_value, t.p_value)
            for t in fit.terms]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def _vif_frame(spark: SparkSession, vifs: dict[str, float], positions: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(n, positions[n], v) for n, v in vifs.items()], VIF_SCHEMA)


# --------------------------------------------------------------------------- jobs

def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per master row and predictor: the label, the predictor's position and value."""
    design = build_design(spark, root)
    entries = F.array(*[F.struct(F.lit(p.name).alias("predictor"),
                                 F.lit(design.positions[p.name]).alias("position"),
                                 F.col(p.column).alias("value"))
                        for p in design.predictors])
    return design.rows.select("app_id", LABEL, F.inline(entries))


def log_ols_coefficients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coefficients of the full fit with standard errors and two-sided t tests."""
    coefs = _coefficients(spark, build_design(spark, root).whole.full)
    publish(spark, coefs.select("term", "estimate").orderBy("position"), "coefficients", out)
    return coefs


def fit_statistics(design: Design, fit: M.OlsFit) -> DataFrame:
    """Residual quartiles (exact), sigma, R-squared and the F test of one fit."""
    resid = design.rows.select((F.col(LABEL) - design.prediction(fit)).alias("resid"))
    quartiles = exact_quantiles(resid, "resid", [0.0, 0.25, 0.5, 0.75, 1.0])
    row = (fit.n, fit.p, *quartiles, fit.sigma, fit.df_residual, fit.r2, fit.adj_r2, fit.f_stat, fit.f_p_value)
    return design.spark.createDataFrame([row], FIT_SCHEMA)


def log_ols_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the full log-linear fit."""
    design = build_design(spark, root)
    return fit_statistics(design, design.whole.full)


def predictor_vif(spark: SparkSession, root: str) -> DataFrame:
    """VIF of every non-aliased predictor of the full fit."""
    fits = build_design(spark, root).whole
    return _vif_frame(spark, fits.full_vif, fits.positions)


def top_vif_predictors(spark: SparkSession, root: str) -> DataFrame:
    """The 15 predictors with the highest VIF."""
    return spark.createDataFrame(build_design(spark, root).whole.top_vif(),
                                 "rank int, predictor string, vif double")


def top_vif_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the top-VIF predictors, in long form."""
    return spark.createDataFrame(build_design(spark, root).whole.top_correlations(),
                                 "variable_1 string, variable_2 string, correlation double")


def correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Top-VIF predictor pairs with rounded correlation above 0.75."""
    return spark.createDataFrame(build_design(spark, root).whole.correlated(), (
        "rank int, variable_1 string, variable_2 string, correlation double"))


def pruned_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Predictors dropped before the refit."""
    return spark.createDataFrame([(n,) for n in build_design(spark, root).whole.pruned], "predictor string")


def refit_report(design: Design, out: str | None = None) -> dict[str, DataFrame]:
    """Write what there is to know of the refit: coefficients, fit statistics and VIFs.

    The three tables lie under ``out`` by these names: ``coefficients`` with the columns
    term and estimate, intercept first, ``statistics`` and ``vif``.
    """
    spark, fits = design.spark, design.whole
    folder = out or scratch_dir(spark, "refit")
    coefs = _coefficients(spark, fits.refit)
    return {"terms": coefs} | {name: publish(spark, df, name, f"{folder}/{name}") for name, df in {
        "coefficients": coefs.select("term", "estimate").orderBy("position"),
        "statistics": fit_statistics(design, fits.refit),
        "vif": _vif_frame(spark, fits.refit_vif(), fits.positions)}.items()}


def refit_coefficients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coefficients of the refit without pruned predictors; writes the refit's whole report."""
    return refit_report(build_design(spark, root), out)["terms"]


def refit_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the refit without pruned predictors."""
    design = build_design(spark, root)
    return fit_statistics(design, design.whole.refit)


def refit_vif(spark: SparkSession, root: str) -> DataFrame:
    """VIF of the predictors kept after pruning."""
    fits = build_design(spark, root).whole
    return _vif_frame(spark, fits.refit_vif(), fits.positions)


def predict_units(spark: SparkSession, root: str, multiplier: int = 30,
                  tolerance: int = 15) -> DataFrame:
    """Predicted unit-sales bands per design row from the refit model."""
    design = build_design(spark, root)
    reviews = F.greatest(F.lit(0.0), F.expm1(F.col("predicted_log")))
    return (design.rows.select("app_id", design.prediction(design.whole.refit).alias("predicted_log"))
            .withColumn("predicted_reviews", reviews)
            .select("app_id", "predicted_log", "predicted_reviews",
                    (F.col("predicted_reviews") * (multiplier - tolerance)).alias("units_sold_lowerbound"),
                    (F.col("predicted_reviews") * multiplier).alias("units_sold"),
                    (F.col("predicted_reviews") * (multiplier + tolerance)).alias("units_sold_upperbound")))


def units_model_refit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole model job: fit, diagnose, prune, refit and save the coefficients.

    Returns one row per fit with its size and quality.
    """
    fits = build_design(spark, root).whole
    coefs = _coefficients(spark, fits.refit)
    publish(spark, coefs.select("term", "estimate").orderBy("position"), "model_coefficients", out)
    return spark.createDataFrame(
        [(name, fit.n, fit.p, fit.r2, fit.adj_r2, fit.sigma, len(fits.pruned))
         for name, fit in [("full", fits.full), ("refit", fits.refit)]],
        "model string, n bigint, p int, r2 double, adj_r2 double, sigma double, pruned int")


def cross_validate(design: Design, fold: Column, folds: int) -> DataFrame:
    """How well the refit predicts the label of games it has not seen.

    For every fold from 0 to ``folds - 1`` that holds rows, the whole job (fit, pruning,
    refit) runs on the rows of the other folds and predicts the fold's own. Rows are read
    twice, whatever the number of folds: once for the factors of all folds, which combine
    to those of any training set, and once to measure the errors of all folds together.
    rmse, mae and r2 are null if a fit has no residual degrees of freedom left.
    """
    found = design.factors(fold)
    train = {k: found.of(*[other for other in found.parts if other != k]) for k in range(folds)}
    fits = {k: design.fits(factor) for k, factor in train.items()}
    solid = {k: fit.full.df_residual > 0 and fit.refit.df_residual > 0 for k, fit in fits.items()}

    def of_fold(values: dict[int, float | int | bool | None], kind: str) -> Column:
        """The value of the row's fold."""
        return F.get(F.array(*[F.lit(values[k]).cast(kind) for k in range(folds)]), F.col("fold"))

    estimates = {k: fit.refit.estimates() if solid[k] else {} for k, fit in fits.items()}
    error = F.col(LABEL)
    for name, value in [(M.INTERCEPT, F.lit(1.0))] + [(p.name, F.col(p.column)) for p in design.predictors]:
        error = error - of_fold({k: estimates[k].get(name, 0.0) for k in range(folds)}, "double") * value
    usual = of_fold({k: float(factor.mean[-1]) if factor.n else None for k, factor in train.items()}, "double")
    measured = (design.rows.withColumn("fold", fold.cast("int"))
                .select("fold", LABEL, error.alias("error"), (F.col(LABEL) - usual).alias("from_usual"))
                .groupBy("fold").agg(
                    F.count("*").alias("test_rows"), F.avg(F.col("error") ** 2).alias("mse"),
                    F.avg(F.abs("error")).alias("mae"), F.var_pop(LABEL).alias("variance"),
                    F.sqrt(F.avg(F.col("from_usual") ** 2)).alias("baseline_rmse")))
    known = of_fold(solid, "boolean")
    return measured.select(
        "fold", of_fold({k: factor.n for k, factor in train.items()}, "long").alias("train_rows"), "test_rows",
        F.when(known, F.sqrt("mse")).alias("rmse"), F.when(known, F.col("mae")).alias("mae"),
        F.when(known & (F.col("variance") > 0), 1 - F.col("mse") / F.col("variance")).alias("r2"),
        "baseline_rmse")


def model_cross_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Train and test the demand model on separate games.

    Ten neighbouring ids share a fold, since add-ons and editions of a game tend to have
    neighbouring ids and would otherwise tell the model about each other.
    """
    fold = F.pmod(F.floor(F.col("app_id") / 10), F.lit(folds))
    return cross_validate(build_design(spark, root), fold, folds)
