"""A session timeout from two kinds of pauses: within a visit, and between visits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

COLUMNS = ["short_share", "short_seconds", "short_deviation", "long_seconds", "long_deviation", "threshold"]
START_SECONDS = (60, 4000)


def counted_gaps(gaps: DataFrame) -> DataFrame:
    """How often each gap of whole seconds occurs; a day has at most 86,400 different ones."""
    return gaps.groupBy("gap").count()


def fit_two_normals(
    x: np.ndarray, counts: np.ndarray, means: tuple[float, float], tolerance: float = 1e-10
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Shares, means and deviations of two normal distributions, by expectation maximisation.

    ``counts`` says how often each value of ``x`` occurs.  Starts from equal shares,
    the given means and deviations of 1, and goes on until nothing moves any more.
    None if a distribution shrinks to one value.
    """
    share, mean, deviation = np.full(2, 0.5), np.array(means, float), np.ones(2)
    while True:
        # Logarithms keep values far from both means apart from 0.
        log = np.log(share) - np.log(deviation) - ((x[:, None] - mean) / deviation) ** 2 / 2
        chance = np.exp(log - log.max(axis=1, keepdims=True))
        weight = counts[:, None] * chance / chance.sum(axis=1, keepdims=True)
        total = weight.sum(axis=0)
        if not total.all():
            return None
        new_mean = (weight * x[:, None]).sum(axis=0) / total
        new_deviation = np.sqrt((weight * (x[:, None] - new_mean) ** 2).sum(axis=0) / total)
        if new_deviation.min() < 1e-6:
            return None
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_deviation - deviation).max())
        share, mean, deviation = total / counts.sum(), new_mean, new_deviation
        if moved < tolerance:
            return share, mean, deviation


def equal_density(share: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> float | None:
    """Where two normal densities times their shares are equal, between the means."""
    a = (1 / deviation[1] ** 2 - 1 / deviation[0] ** 2) / 2
    b = mean[0] / deviation[0] ** 2 - mean[1] / deviation[1] ** 2
    c = (mean[1] ** 2 / deviation[1] ** 2 - mean[0] ** 2 / deviation[0] ** 2) / 2
    c += np.log(share[0] * deviation[1] / (share[1] * deviation[0]))
    roots = [r.real for r in np.roots([a, b, c]) if abs(r.imag) < 1e-9 and mean[0] <= r.real <= mean[1]]
    return roots[0] if roots else None


def session_timeout_mixture(counted: DataFrame) -> DataFrame:
    """One row: the two kinds of pauses, and the gap that separates them best.

    ``counted`` is :func:`counted_gaps`.  Logarithms of the gaps are modelled as two
    normal distributions; the threshold is the gap at which a pause is as likely
    to be of one kind as of the other.  All but ``gap_count`` is NULL if there are
    fewer than two different gaps or one kind has a single value.
    """
    rows = counted.toPandas().sort_values("gap")
    x, counts = np.log(rows["gap"].to_numpy(float)), rows["count"].to_numpy(float)
    found = fit_two_normals(x, counts, np.log(START_SECONDS)) if len(x) > 1 else None
    values = [None] * len(COLUMNS)
    if found:
        share, mean, deviation = (part[np.argsort(found[1])] for part in found)
        cut = equal_density(share, mean, deviation)
        short, long_ = np.exp(mean)
        values = [share[0], short, deviation[0], long_, deviation[1], None if cut is None else np.exp(cut)]
    schema = ", ".join(["gap_count long", *[f"{c} double" for c in COLUMNS]])
    row = [int(rows["count"].sum()), *[None if v is None else float(v) for v in values]]
    return counted.sparkSession.createDataFrame([row], schema)
