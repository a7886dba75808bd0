"""Resample a corpus to target domain weights, given probabilistic domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` adds ``r * t * p`` to the
expected token totals of the domains. The rates are fitted by projected gradient descent on the
squared error between those totals and the targets. The rates are never collected to the driver;
each step is one aggregation that returns a few numbers per domain.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, expr, floor, lit, when

from askmart.llm.columns import (
    alias_passthrough_columns,
    uniform,
    restore_passthrough_columns,
)
from askmart.llm.domains import DomainClassifier, with_posteriors
from askmart.llm.scratch import materialise, materialise_with_metrics

log = logging.getLogger(__name__)

# A step size of 1 always lowers the loss. Larger sizes are evaluated in the same pass.
_STEP_SIZES = (1, 2, 4, 12, 48)
# If the best step lowers the loss by less than this fraction, the targets are deemed infeasible.
_MIN_IMPROVEMENT = 0.02
_STEPS_PER_CHECKPOINT = 5
_MAX_STEPS = 500
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` for a mixture with ``size`` times the corpus's token count."""

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    # Fitting stops when every domain's error is at most this fraction of the mixture's tokens.
    tolerance: float = 1e-3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights.values()) < 0
            or not any(self.weights.values())
        ):
            raise ValueError("weights must not be negative, and one must be positive")
        if not 0 < self.size <= self.max_rate:
            raise ValueError("the size must be positive and at most the largest rate")


def fit_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Add ``n_tokens``, ``posterior``, the fitted ``rate``, and ``n_copies`` sampled at that rate.

    The weights are normalised to sum to one over the classifier's domains. Rates lie between 0 and
    the mixture's ``max_rate``; infeasible targets produce the closest fit and a warning.
    ``n_copies`` is the rate stochastically rounded using a hash of ``doc_id`` and ``text``, so it
    is deterministic across retries.

    A null or blank text has no tokens and gets rate 0. Token counts are never truncated. A null id
    is hashed like any other. Duplicate rows are each counted and get identical results.
    """
    classified = with_posteriors(
        alias_passthrough_columns(docs, "doc_id", "text"), classifier
    )
    weights = np.array(
        [mixture.weights.get(domain, 0.0) for domain in classifier.domains]
    )
    targets = mixture.size * weights / (weights.sum() or 1)
    steps = _run_gradient_descent(
        classified.select("n_tokens", "posterior"), targets, mixture
    )

    rate = expr(_build_rate_sql(_to_double_literal(mixture.size), steps, mixture))
    uniform_draw = uniform(lit(mixture.seed), "doc_id", "text")
    with_rates = classified.withColumn(
        "rate", when(col("n_tokens") > 0, rate).otherwise(0.0)
    )
    with_copy_counts = with_rates.withColumn(
        "n_copies", floor(col("rate") + uniform_draw)
    )
    return restore_passthrough_columns(
        with_copy_counts, docs, "n_tokens", "posterior", "rate", "n_copies"
    )


def sample_mixture(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return each row, unchanged, ``n_copies`` times as sampled by ``fit_sampling_rates``."""
    with_rates = fit_sampling_rates(
        alias_passthrough_columns(docs, "doc_id", "text"), classifier, mixture
    )
    copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return restore_passthrough_columns(with_rates.withColumn("copy", copies), docs)


def _run_gradient_descent(
    df: DataFrame, targets: np.ndarray, mixture: Mixture
) -> list[np.ndarray]:
    """Return the steps from uniform to fitted rates. Totals are fractions of all corpus tokens."""
    n_domains = len(targets)
    n_tokens = col("n_tokens")
    overlap_exprs = [
        _expected_token_totals(f"posterior[{domain}]", n_domains)
        for domain in range(n_domains)
    ]
    df, total_tokens, *overlaps = materialise_with_metrics(
        df.withColumn("rate", lit(float(mixture.size))), F.sum(n_tokens), *overlap_exprs
    )
    if not total_tokens:
        return []
    # Precondition the residuals with the inverse domain overlap matrix, so that small domains
    # converge as fast as large ones.
    overlaps = np.array(overlaps) / total_tokens
    domain_fractions = overlaps.sum(axis=0)
    preconditioner = np.linalg.pinv(
        overlaps + _RIDGE_PENALTY * np.diag(domain_fractions)
    )

    def loss(residual: np.ndarray) -> float:
        return residual @ preconditioner @ residual

    residual, steps, pending_steps = targets - mixture.size * domain_fractions, [], []
    while np.abs(residual).max() > mixture.tolerance * mixture.size:
        if len(steps) == _MAX_STEPS:
            raise RuntimeError(f"the rates did not converge in {_MAX_STEPS} steps")
        current_rates = df.withColumn(
            "rate", expr(_build_rate_sql("rate", pending_steps, mixture))
        )
        if len(pending_steps) == _STEPS_PER_CHECKPOINT:
            df = current_rates = materialise(current_rates)
            pending_steps = []
        candidate_steps = [
            step_size * preconditioner @ residual for step_size in _STEP_SIZES
        ]
        totals = [
            _expected_token_totals(_build_rate_sql("rate", [step], mixture), n_domains)
            for step in candidate_steps
        ]
        residuals = (
            targets - np.array(current_rates.agg(*totals).first()) / total_tokens
        )
        step, new_residual = min(
            zip(candidate_steps, residuals), key=lambda candidate: loss(candidate[1])
        )
        if loss(new_residual) >= (1 - _MIN_IMPROVEMENT) * loss(residual):
            log.warning(
                "the mix %s is out of reach; it will be %s", targets, targets - residual
            )
            break
        residual, steps, pending_steps = (
            new_residual,
            [*steps, step],
            [*pending_steps, step],
        )
    return steps


def _build_rate_sql(
    rate_sql: str, steps: Sequence[np.ndarray], mixture: Mixture
) -> str:
    """Build SQL that, per step, adds dot(step, posterior) to the rate and clips the result."""
    if not steps:
        return rate_sql
    steps_sql = ", ".join(
        f"array({', '.join(map(_to_double_literal, step))})" for step in steps
    )
    delta_sql = " + ".join(
        f"step[{domain}] * posterior[{domain}]" for domain in range(len(steps[0]))
    )
    clipped_sql = f"least(greatest(so_far + {delta_sql}, 0D), {_to_double_literal(mixture.max_rate)})"
    return f"aggregate(array({steps_sql}), {rate_sql}, (so_far, step) -> {clipped_sql})"


def _expected_token_totals(rate_sql: str, n_domains: int) -> Column:
    """Sum the expected tokens per domain at the sampling rates given by ``rate_sql``."""
    sums = (
        f"sum({rate_sql} * n_tokens * posterior[{domain}])"
        for domain in range(n_domains)
    )
    return expr(f"array({', '.join(sums)})")


def _to_double_literal(value: float) -> str:
    return f"{float(value)!r}D"
