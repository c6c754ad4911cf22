"""Test domain posteriors on held-out data and sampling rates against target token totals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import apply_mixture, fit_rates, plan_mixture
from landfall.llm.queries import DOMAIN_WEIGHTS, mixture_rates
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_dirty_data,
)

MEMBERSHIP_SCHEMA = "n_tokens bigint, posteriors map<string, double>"
LABELS_SCHEMA = "doc_id bigint, domain string"


def totals(rates_df, domains):
    rows = rates_df.collect()
    return np.array(
        [sum(r.rate * r.n_tokens * r.posteriors[d] for r in rows) for d in domains]
    )


def test_soft_memberships_meet_targets_with_rates_at_bounds(spark):
    rng = np.random.default_rng(3)
    token_counts = rng.integers(1, 900, 400).tolist()
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 400)
    membership_df = make_df(
        spark,
        [(n, dict(zip("abc", p))) for n, p in zip(token_counts, posteriors)],
        MEMBERSHIP_SCHEMA,
    )
    # Derive the targets from known rates so that a feasible solution exists.
    targets = (
        np.clip(6 * posteriors[:, 1] - 0.5, 0.02, 1.95) * token_counts
    ) @ posteriors
    rates_df = fit_rates(
        membership_df, dict(zip("abc", targets)), targets.sum(), max_rate=2
    )
    assert totals(rates_df, "abc") == pytest.approx(targets, abs=1e-3 * targets.sum())
    min_rate, max_rate = rates_df.agg(F.min("rate"), F.max("rate")).first()
    assert 0 <= min_rate < 0.01 and 1.99 < max_rate <= 2


def test_infeasible_targets_yield_least_squares_solution(spark):
    membership_df = make_df(spark, [(100, {"a": 0.8, "b": 0.2})] * 2, MEMBERSHIP_SCHEMA)
    rates_df = fit_rates(membership_df, {"b": 1}, total_tokens=100)
    rate_grid = np.linspace(0, 4, 4_001)
    best_rate = rate_grid[
        ((160 * rate_grid) ** 2 / 160 + (40 * rate_grid - 100) ** 2 / 40).argmin()
    ]
    assert [row.rate for row in rates_df.collect()] == pytest.approx(
        [best_rate] * 2, abs=0.01
    )


def test_scarcest_domain_limits_total_and_missing_domain_is_ignored(spark):
    token_counts = {"a": 10, "b": 100, "c": 50}
    rows = [
        (count, {domain: float(domain == name) for domain in token_counts})
        for name, count in token_counts.items()
    ]
    rates_df = fit_rates(
        make_df(spark, rows, MEMBERSHIP_SCHEMA),
        {"a": 1, "b": 2, "absent": 9},
        max_rate=1,
    )
    assert totals(rates_df, "abc") == pytest.approx([9.9, 19.8, 0], abs=0.05)
    with pytest.raises(ValueError, match="negative"):
        fit_rates(rates_df, {"a": -1})


def test_classifies_and_resamples_unlabelled_documents(spark):
    domains = ["south" if doc_id % 5 == 0 else "north" for doc_id in range(1_500)]
    texts = [
        *(generate_text(doc_id, 30, domain) for doc_id, domain in enumerate(domains)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_dirty_data(
        create_corpus_df(spark, texts), "rate", "copies", "posteriors", "row"
    )
    labels_df = make_df(
        spark, [*enumerate(domains[:300]), (7, None), (-1, "west")] * 2, LABELS_SCHEMA
    )
    plan_df = plan_mixture(docs_df, labels_df, {"north": 0.5, "south": 0.5})
    rows = sorted(plan_df.collect())
    assert len(rows) == len(texts) and rows[1_500].n_tokens == 1
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rows)
    assert (
        np.mean([row.posteriors[domain] for row, domain in zip(rows, domains)][300:])
        > 0.97
    )

    mixed_df = apply_mixture(docs_df, plan_df)
    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(),
        [(r.doc_id, r.copies) for r in rows if r.copies],
    )
    assert mixed_df.filter(
        "doc_id % 5 = 0"
    ).count() / mixed_df.count() == pytest.approx(0.5, abs=0.04)


def test_samples_each_document_once_without_labels(spark):
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    docs_df = create_corpus_df(spark, [None, generate_text(1, 200_000)])
    plan_df = plan_mixture(docs_df, empty_labels_df, {"north": 1})
    assert_rows_equal(
        plan_df.select("n_tokens", "rate", "copies"), [(1, 1.0, 1), (200_001, 1.0, 1)]
    )
    assert plan_mixture(
        create_corpus_df(spark, []), make_df(spark, [(1, "a")], LABELS_SCHEMA), {"a": 1}
    ).isEmpty()


def test_mixture_rates_query_meets_targets_on_dataset(spark, data_root):
    plan_df = mixture_rates(spark, str(data_root / "sf0.1"))
    share_exprs = (
        F.expr(f"sum(rate * n_tokens * p_{name}) / sum(n_tokens)")
        for name in DOMAIN_WEIGHTS
    )
    assert list(plan_df.agg(*share_exprs).first()) == pytest.approx(
        [*DOMAIN_WEIGHTS.values()], abs=1e-3
    )
