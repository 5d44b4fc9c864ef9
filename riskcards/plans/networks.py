"""Network benchmark on the fixed-bin WoE features, judged by Gini like the scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stopped_network import fit_stopped_network
from .common import ID, LABEL

HIDDEN_UNITS, MAX_EPOCHS, NETWORK_SEED = 100, 100, 42


def fitted_network_scores(spark: SparkSession, w: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every row of ``w`` (WoE features, label and split tag) with the Train-fitted network's ``prob``."""
    train = w.where(F.col("dataset") == "Train")
    return fit_stopped_network(train, ID, features, LABEL, HIDDEN_UNITS, MAX_EPOCHS, NETWORK_SEED).prob(w)


def neural_network_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every application from a 100-unit one-hidden-layer network,
    trained for at most 100 epochs and stopped when held-out applicants no longer gain."""
    from .trees import FEATURES, woe_frame

    w = woe_frame(spark, data_dir)
    return fitted_network_scores(spark, w, FEATURES).select(ID, "prob")


def _surrogate(scored: DataFrame, features: Sequence[str]) -> list[float]:
    """Least squares of the network's logit (probability clipped to [1e-9, 1-1e-9]) on the features."""
    from ..functions.columns import logit_clipped
    from ..functions.linalg import least_squares

    return list(least_squares(scored.select(*features, logit_clipped(F.col("prob")).alias("_z")), features, "_z"))


def _num(v) -> float | None:
    return None if v is None else float(v)


def _gini(scored: DataFrame) -> dict[str, float]:
    from ..operators import metrics as M

    counts = M.score_counts(scored.where(F.col("dataset").isNotNull()), F.col("prob"), LABEL, ["dataset"])
    return {r["dataset"]: r["gini"] for r in M.auc_from_counts(counts, ["dataset"]).collect()}


def lean_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network, regress its logit on the WoE features, drop in one batch every
    feature whose coefficient is positive (it would reward a riskier bin), refit the
    network on the rest and regress again.

    One row per stage and term: the surrogate coefficient, whether the term was
    dropped after the first stage, the share of positive feature coefficients and the
    network's Train and Test Gini at that stage."""
    from ..sources.workspace import reliable_checkpoint
    from .trees import FEATURES, woe_frame

    w = reliable_checkpoint(woe_frame(spark, data_dir))
    rows = []
    feats = list(FEATURES)
    dropped: list[str] = []
    for stage in ("initial", "refit"):
        scored = fitted_network_scores(spark, w, feats).select(*feats, LABEL, "dataset", "prob").persist()
        coef = _surrogate(scored, feats)
        gini = _gini(scored)
        share = sum(c > 0 for c in coef[1:]) / max(len(feats), 1)
        for term, c in zip(["Intercept"] + feats, coef):
            rows.append((stage, term, float(c), bool(term in dropped if stage == "refit" else (term != "Intercept" and c > 0)),
                         float(share), _num(gini.get("Train")), _num(gini.get("Test"))))
        scored.unpersist()
        if stage == "initial":
            dropped = [t for t, c in zip(feats, coef[1:]) if c > 0]
            feats = [t for t in feats if t not in dropped] or feats
    return spark.createDataFrame(
        rows, "stage string, term string, coefficient double, dropped boolean, share_positive double, train_gini double, test_gini double"
    )
