"""Principal components of a group of correlated numeric columns.

The fit needs only the group's means and cross products over complete rows, one
distributed pass (:func:`riskcards.functions.linalg.complete_gram`); the
eigen-decomposition runs on the ``p x p`` correlation matrix on the driver.
Applying the components is a linear projection written as column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.linalg import column_means, complete_gram


@dataclass
class PcaFit:
    columns: list[str]
    n: float
    means: np.ndarray
    sds: np.ndarray
    eigenvalues: np.ndarray  # descending
    vectors: np.ndarray  # columns are components, largest-absolute loading positive
    k: int

    def shares(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    def component(self, j: int) -> Column:
        """Projection of a standardised row on component ``j`` (0-based); NULL when any
        input is NULL."""
        z = None
        for i, c in enumerate(self.columns):
            term = F.lit(float(self.vectors[i, j])) * ((F.col(c) - F.lit(float(self.means[i]))) / F.lit(float(self.sds[i])))
            z = term if z is None else z + term
        return z


def fit_pca(df: DataFrame, columns: Sequence[str], min_share: float = 0.8) -> PcaFit:
    """Components of the standardised columns (the correlation matrix) over rows where
    every column is present; ``k`` is the fewest components whose cumulative variance
    share reaches ``min_share``."""
    cols = list(columns)
    complete = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 else df.where(
        F.col(cols[0]).isNotNull()
    )
    center = column_means(complete, cols)
    n, sums, cross = complete_gram(complete, cols, center)
    cov = (cross - np.outer(sums, sums) / n) / (n - 1)
    sds = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sds, sds)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    cum = np.cumsum(vals) / vals.sum()
    k = int(np.searchsorted(cum, min_share - 1e-12) + 1)
    return PcaFit(cols, n, center + sums / n, sds, vals, vecs, min(k, len(cols)))
