"""Distributed triangular factors, exact quantiles, and Student t / F tail probabilities.

Passes over rows run on executors; only summaries whose size depends on the
number of columns (never on the number of rows) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ranks import running_total


# Factors one task merges at a time; bounds its memory, and what reaches the driver.
FAN_IN = 32


@dataclass
class Factor:
    """What a least-squares fit needs to know of its rows, in the space of one small matrix.

    ``r`` is the triangular factor of the centred columns: ``r' r`` are their cross
    products. Working on ``r`` itself keeps the digits that cross products lose when
    columns are nearly collinear.
    """

    n: int
    names: list[str]
    mean: np.ndarray
    r: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def columns(self, names: list[str]) -> np.ndarray:
        return self.r[:, [self.index(n) for n in names]]


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """The triangular factor of rows given in parts, each of them rows or a factor of rows."""
    return np.linalg.qr(np.concatenate(parts), mode="r")


def _factor(names: list[str], parts: list[tuple[int, np.ndarray]]) -> Factor:
    """The factor of the rows behind ``parts``: row counts and factors with a leading 1."""
    k = len(names)
    n = sum(rows for rows, _ in parts)
    if not n:
        return Factor(0, list(names), np.zeros(k), np.zeros((k, k)))
    whole = np.zeros((k + 1, k + 1))
    merged = _merged([r for _, r in parts])
    whole[:len(merged)] = merged
    return Factor(n, list(names), whole[0, 1:] / whole[0, 0], whole[1:, 1:])


@dataclass
class Factors:
    """The factors of several groups of rows, which combine without rereading any row."""

    names: list[str]
    parts: dict[int, list[tuple[int, np.ndarray]]]

    def of(self, *groups: int) -> Factor:
        """The factor of all rows of the given groups."""
        return _factor(self.names, [part for g in groups for part in self.parts.get(g, [])])


def factors(df: DataFrame, columns: list[str], group: Column | None = None) -> Factors:
    """Triangular factors of ``columns`` per value of the integer ``group``, in one pass.

    Every task reduces its rows to one factor per group. Factors are merged in a tree, so
    that no task and not the driver either holds more than ``FAN_IN`` of them per group.
    """
    k = len(columns) + 1
    data = df.select((F.lit(0) if group is None else group).cast("int").alias("grp"),
                     *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    schema = "grp int, part int, n long, factor array<double>"

    def row(grp: int, part: int, n: int, factor: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"grp": [grp], "part": [part], "n": [n], "factor": [factor.ravel()]})

    def of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for grp, rows in batch.groupby("grp"):
                values = rows.to_numpy(float)
                values[:, 0] = 1.0
                n, factor = held.get(grp, (0, np.zeros((0, k))))
                held[grp] = n + len(values), _merged([factor, values])
        for grp, (n, factor) in held.items():
            yield row(grp, TaskContext.get().partitionId(), n, factor)

    def of_factors(rows: pd.DataFrame) -> pd.DataFrame:
        return row(rows["grp"].iloc[0], rows["part"].min() // FAN_IN, rows["n"].sum(),
                   _merged([np.reshape(f, (-1, k)) for f in rows["factor"]]))

    parts = data.mapInPandas(of_rows, schema)
    width = data.rdd.getNumPartitions()
    while width > FAN_IN:
        parts = parts.groupBy("grp", F.floor(F.col("part") / FAN_IN)).applyInPandas(of_factors, schema)
        width = -(-width // FAN_IN)
    out: dict[int, list[tuple[int, np.ndarray]]] = {}
    for r in parts.collect():
        out.setdefault(r["grp"], []).append((r["n"], np.reshape(r["factor"], (-1, k))))
    return Factors(list(columns), out)


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics.

    The value at 0-based rank h = (n - 1) q interpolates the order statistics
    floor(h) and floor(h) + 1. Equal values are counted first, so ties cost nothing;
    only the rows that hold a wanted rank reach the driver. Nulls are left out.
    """
    counts = (df.select(F.col(column).cast("double").alias("x")).where("x is not null")
              .groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    placed = running_total(counts, [F.col("x")], "copies", "before")
    n = placed.agg(F.sum("copies")).first()[0]
    if not n:
        return [None for _ in probs]
    spots = [((n - 1) * q, math.floor((n - 1) * q)) for q in probs]
    ranks = {r for _, low in spots for r in (low, min(low + 1, n - 1))}
    wanted = F.exists(F.array(*[F.lit(r) for r in sorted(ranks)]),
                      lambda r: (F.col("before") <= r) & (r < F.col("before") + F.col("copies")))
    held = placed.where(wanted).collect()
    order = {r: row["x"] for r in ranks for row in held
             if row["before"] <= r < row["before"] + row["copies"]}
    return [order[low] + (h - low) * (order[min(low + 1, n - 1)] - order[low]) for h, low in spots]


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b), from Spark's own maths library."""
    jvm = SparkSession.active().sparkContext._jvm
    return jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b))


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
