"""Resample a corpus to match target domain weights, using soft domain assignments.

A classifier fitted on a labelled table gives each document a probability for each domain. A
document's expected token contribution to a domain is its sampling rate times its token count times
that probability. Rates are fitted by least squares so that the domain totals match their targets.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.domains import domain_posteriors, fit_domain_model
from landfall.llm.frames import deterministic_uniform, one_per_id, materialize

# Line search candidates, evaluated in a single pass. The first is small enough to guarantee descent.
_STEP_SIZES = (1, 1.5, 2.5, 4, 8, 20, 60)
_CHECKPOINT_INTERVAL = 8
# Targets may be infeasible, so stop early once a step reduces the loss by less than this fraction.
_MIN_GAIN = 0.01
# Leave headroom: the tail of a domain's tokens is in documents that mostly belong to other domains.
_REACHABLE_FRACTION = 0.99


def fit_rates(
    doc_posteriors: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Add a sampling `rate` in [0, `max_rate`] to materialized rows of n_tokens and `posteriors`.

    A domain's target is its normalized weight times `total_tokens`, which defaults to the corpus
    size, capped at what 99% of the scarcest domain can supply. Domains without a weight get a zero
    target, and the weight of a domain without tokens is redistributed to the others. If no domain
    remains, every rate is min(1, `max_rate`).

    Projected gradient descent minimizes the sum of squared residuals, each divided by its domain's
    token count. It stops when all residuals are within `tolerance` times the total, or the loss
    plateaus. Each step is one aggregation over all rows and collects a few values per domain.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "weights cannot be negative, and the greatest rate must be positive"
        )
    by_domain = doc_posteriors.select("n_tokens", F.explode("posteriors")).groupBy(
        "key"
    )
    domain_totals = by_domain.agg(F.sum(F.col("n_tokens") * F.col("value"))).collect()
    tokens_by_domain = {
        domain: tokens for domain, tokens in sorted(domain_totals) if tokens
    }
    target_weights = np.array([weights.get(domain, 0.0) for domain in tokens_by_domain])
    if not target_weights.any():
        return doc_posteriors.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    target_weights = target_weights / target_weights.sum()
    domain_tokens = np.array(list(tokens_by_domain.values()))
    if total_tokens is None:
        total_tokens = min(
            domain_tokens.sum(),
            _REACHABLE_FRACTION * max_rate / (target_weights / domain_tokens).max(),
        )
    posteriors = [
        F.zeroifnull(F.col("posteriors")[domain]) for domain in tokens_by_domain
    ]

    initial_rate = float(min(max_rate, total_tokens / domain_tokens.sum()))
    doc_rates = doc_posteriors.withColumn("rate", F.lit(initial_rate))
    residuals = initial_rate * domain_tokens - target_weights * total_tokens
    for step in range(1, max_steps + 1):
        if np.abs(residuals).max() <= tolerance * total_tokens:
            break
        # Per-document gradient, divided by token count to make it independent of document length.
        gradient = sum(
            posterior * float(coef)
            for posterior, coef in zip(posteriors, residuals / domain_tokens)
        )
        trial_rates = [
            _clip_rate(F.col("rate") - step_size * gradient, max_rate)
            for step_size in _STEP_SIZES
        ]
        trial_residuals = (
            _expected_tokens(doc_rates, trial_rates, posteriors)
            - target_weights * total_tokens
        )
        losses = (trial_residuals**2 / domain_tokens).sum(axis=1)
        prev_loss = (residuals**2 / domain_tokens).sum()
        doc_rates, residuals = (
            doc_rates.withColumn("rate", trial_rates[losses.argmin()]),
            trial_residuals[losses.argmin()],
        )
        if losses.min() > (1 - _MIN_GAIN) * prev_loss:
            break
        if step % _CHECKPOINT_INTERVAL == 0:
            doc_rates = materialize(doc_rates)
    return doc_rates


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return n_tokens, posteriors, rate and the number of `copies` to sample for each doc_id.

    `copies` is the rate stochastically rounded using the id and `seed`, so its expected value is
    the rate. A null or empty text counts as one token and gets the domain priors. If no documents
    are labelled, each is sampled once. Texts are never truncated, and identical texts get the same
    rate. Rows are deduplicated with `one_per_id`, other columns are ignored, and empty input
    gives empty output. See `fit_domain_model` for `labels` and `fit_rates` for the targets.
    """
    docs = one_per_id(docs, "doc_id")
    doc_posteriors = materialize(
        domain_posteriors(docs, fit_domain_model(docs, labels))
    )
    doc_rates = fit_rates(doc_posteriors, weights, total_tokens, max_rate)
    copies = F.floor(F.col("rate") + deterministic_uniform(F.lit(seed), "doc_id"))
    return doc_rates.withColumn("copies", copies.cast("int"))


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document's full row according to its `copies` in `plan`."""
    copy_counts = materialize(plan.filter("copies > 0").select("doc_id", "copies"))
    rows = one_per_id(docs, "doc_id").select("doc_id", F.struct("*").alias("row"))
    joined = rows.join(copy_counts.hint("shuffle_hash"), "doc_id")
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(max_rate)))


def _expected_tokens(
    df: DataFrame, rates: Sequence[Column], posteriors: Sequence[Column]
) -> np.ndarray:
    """Return expected token counts, with one row per rate expression and one column per domain."""
    trials = df.select("n_tokens", "posteriors", F.posexplode(F.array(*rates)))
    sums = (
        F.sum(F.col("col") * F.col("n_tokens") * posterior) for posterior in posteriors
    )
    return np.array(sorted(trials.groupBy("pos").agg(*sums).collect()))[:, 1:]
