"""Log-linear least squares with aliasing, VIF and collinearity pruning.

A fit needs only the triangular factor of predictors and label, which
:func:`shelfwise.operators.stats.factors` computes in one distributed pass. The driver
then solves a problem of p columns and as many rows (p is about a hundred), so rows are
scanned once however many models are derived from them: refits without some predictors
and fits on some groups of rows start from the same factors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from shelfwise.operators.stats import Factor, f_upper_p, t_two_sided_p

INTERCEPT = "(Intercept)"
# A predictor whose residual norm, after projecting out the intercept and the
# earlier kept predictors, is below this fraction of its norm is aliased.
ALIAS_TOLERANCE = 1e-7
# Residuals below this fraction of the label's norm are rounding: the fit is perfect.
PERFECT = 1e-13


@dataclass
class Term:
    term: str
    position: int
    estimate: float | None
    std_error: float | None
    t_value: float | None
    p_value: float | None


@dataclass
class OlsFit:
    """A fit and its summary figures; a figure whose formula divides by 0 is None."""

    terms: list[Term]
    n: int
    p: int
    sse: float
    sst: float
    kept: list[str] = field(default_factory=list)
    aliased: list[str] = field(default_factory=list)

    @property
    def df_residual(self) -> int:
        return self.n - self.p

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.sse / self.df_residual) if self.df_residual > 0 else None

    @property
    def r2(self) -> float | None:
        return 1.0 - self.sse / self.sst if self.sst > 0 else None

    @property
    def adj_r2(self) -> float | None:
        if self.df_residual <= 0 or self.r2 is None:
            return None
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_residual

    @property
    def f_stat(self) -> float | None:
        if self.p <= 1 or self.df_residual <= 0 or self.r2 in (None, 1.0):
            return None
        return (self.r2 / (self.p - 1)) / ((1.0 - self.r2) / self.df_residual)

    @property
    def f_p_value(self) -> float | None:
        return None if self.f_stat is None else f_upper_p(self.f_stat, self.p - 1, self.df_residual)

    def estimates(self) -> dict[str, float]:
        return {t.term: t.estimate for t in self.terms if t.estimate is not None}


def _basis(f: Factor, predictors: list[str], tol: float) -> tuple[list[str], np.ndarray]:
    """The non-aliased predictors and an orthonormal basis of their centred columns."""
    kept: list[str] = []
    basis = np.zeros((len(f.r), 0))
    for name in predictors:
        column = f.r[:, f.index(name)]
        rest = column
        # The second projection removes what rounding left of the first.
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        size = np.linalg.norm(rest)
        if size > tol * math.hypot(np.linalg.norm(column), math.sqrt(f.n) * f.mean[f.index(name)]):
            kept.append(name)
            basis = np.column_stack([basis, rest / size])
    return kept, basis


def non_aliased(f: Factor, predictors: list[str], tol: float = ALIAS_TOLERANCE) -> list[str]:
    """Predictors that are neither constant nor a combination of earlier ones."""
    return _basis(f, predictors, tol)[0]


def fit_ols(f: Factor, label: str, predictors: list[str],
            positions: dict[str, int]) -> OlsFit:
    """Least squares of ``label`` on ``predictors`` with an intercept."""
    kept, basis = _basis(f, predictors, ALIAS_TOLERANCE)
    y = f.r[:, f.index(label)]
    sst = 0.0 if _constant(f, f.index(label)) else float(y @ y)
    along = basis.T @ y
    rest = y - basis @ along
    sse = float(rest @ rest)
    if sse <= PERFECT ** 2 * sst:
        sse = 0.0
    inverse = np.linalg.inv(np.triu(basis.T @ f.columns(kept)))
    beta = inverse @ along
    means = f.mean[[f.index(c) for c in kept]]
    df = f.n - len(kept) - 1
    sigma2 = sse / df if df > 0 else None

    def term(name: str, estimate: float, spread: float) -> Term:
        se = None if sigma2 is None else math.sqrt(sigma2 * spread)
        t = estimate / se if se else None
        return Term(name, positions.get(name, 0), estimate, se, t,
                    None if t is None else t_two_sided_p(t, df))

    intercept = float(f.mean[f.index(label)] - means @ beta)
    found = {name: term(name, float(b), float(row @ row)) for name, b, row in zip(kept, beta, inverse)}
    terms = [term(INTERCEPT, intercept, 1.0 / f.n + float(np.sum((means @ inverse) ** 2)) if f.n else 0.0)]
    terms += [found.get(name) or Term(name, positions[name], None, None, None, None) for name in predictors]
    return OlsFit(terms, f.n, len(kept) + 1, sse, sst, kept, [p for p in predictors if p not in found])


def vif(f: Factor, predictors: list[str]) -> dict[str, float]:
    """Variance inflation factors of non-aliased predictors.

    The diagonal of the inverse correlation matrix, which equals 1 / (1 - R^2) of
    regressing each predictor on the others with an intercept.
    """
    if not predictors:
        return {}
    columns = f.columns(predictors)
    inverse = np.linalg.inv(np.linalg.qr(columns / np.linalg.norm(columns, axis=0), mode="r"))
    return {name: float(row @ row) for name, row in zip(predictors, inverse)}


def correlations(f: Factor, names: list[str], digits: int = 3) -> list[tuple[str, str, float | None]]:
    """Pearson r for every ordered pair of ``names``, rounded half to even.

    Null when either column is constant.
    """
    out = []
    for a in names:
        for b in names:
            i, j = f.index(a), f.index(b)
            if _constant(f, i) or _constant(f, j):
                out.append((a, b, None))
                continue
            x, y = f.r[:, i], f.r[:, j]
            r = float(x @ y / math.sqrt((x @ x) * (y @ y)))
            r = max(-1.0, min(1.0, r))
            out.append((a, b, round(r, digits)))
    return out


def _constant(f: Factor, i: int) -> bool:
    scale = max(1.0, float(f.mean[i]) ** 2) * max(f.n, 1)
    return f.r[:, i] @ f.r[:, i] <= 1e-24 * scale


def name_order(name: str) -> tuple[str, str]:
    """Order of predictor names: case-insensitive first, then exact."""
    return (name.lower(), name)


def correlated_pairs(corr: list[tuple[str, str, float | None]],
                     threshold: float = 0.75,
                     absolute: bool = False) -> list[tuple[int, str, str, float]]:
    """Pairs with rounded, signed r above ``threshold``, strongest first.

    ``absolute=True`` also catches strong negative correlations (|r| above the
    threshold), which the signed rule lets through unpruned.
    """
    def strength(r: float) -> float:
        return abs(r) if absolute else r

    rows = [(a, b, r) for a, b, r in corr
            if r is not None and strength(r) > threshold and name_order(a) < name_order(b)]
    rows.sort(key=lambda x: (-strength(x[2]), name_order(x[0]), name_order(x[1])))
    return [(i + 1, a, b, r) for i, (a, b, r) in enumerate(rows)]


def pruned(pairs: list[tuple[int, str, str, float]]) -> list[str]:
    """Every distinct second member of a correlated pair, dropped in one pass."""
    out: list[str] = []
    for _, _, b, _ in pairs:
        if b not in out:
            out.append(b)
    return out


def significant(x: float, digits: int = 6) -> float:
    """Round to ``digits`` significant digits."""
    if x == 0 or not math.isfinite(x):
        return x
    return round(x, digits - 1 - int(math.floor(math.log10(abs(x)))))


def top_vif(vifs: dict[str, float], positions: dict[str, int], k: int = 15) -> list[tuple[int, str, float]]:
    """The ``k`` largest VIFs; ties after rounding to 6 significant digits by position."""
    order = sorted(vifs, key=lambda n: (-significant(vifs[n]), positions[n]))
    return [(i + 1, n, vifs[n]) for i, n in enumerate(order[:k])]
