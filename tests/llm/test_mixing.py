"""The mixing fit against a plain one that runs on to the end, on posteriors made up for the tests."""

import numpy as np
import pytest

from queuecast.llm import mixing


def plain_fit(tokens, posterior, goal, rounds=30_000):
    """Least squares by projected gradient without shortcuts: expected tokens of each domain."""
    rates, inverse = np.ones(len(tokens)), np.linalg.pinv((posterior * tokens[:, None]).T @ posterior)
    for _ in range(rounds):
        rates = np.maximum(0, rates - posterior @ inverse @ ((rates * tokens) @ posterior - goal))
    return (rates * tokens) @ posterior


@pytest.mark.parametrize("least_toxic", [0.0, 0.03])
def test_shares_come_as_close_to_the_targets_as_they_can(spark, least_toxic):
    draw = np.random.default_rng(3)
    toxic = np.clip(draw.beta(0.2, 2, 1500), least_toxic, 1)
    raw = (1 - toxic) * draw.beta(0.3, 3, 1500)
    posterior, tokens = np.stack([1 - toxic - raw, raw, toxic], axis=1), draw.integers(1, 900, 1500)
    members = spark.createDataFrame([(int(n), p) for n, p in zip(tokens, posterior.tolist(), strict=True)], "tokens long, posterior array<double>")
    rows = mixing.fit_rates(members, np.array([0.9, 0.1, 0.0])).collect()
    got = sum(r["tokens"] * r["rate"] * np.array(r["posterior"]) for r in rows)
    have = tokens @ posterior
    goal = np.array([0.9, 0.1, 0.0]) * max(have[0] / 0.9, have[1] / 0.1)
    assert np.abs(got - plain_fit(tokens, posterior, goal)).max() < 0.02 * have.sum()
    assert rows[0]["miss"] == pytest.approx(np.abs(got - goal).max() / have.sum())
    assert got[2] / got.sum() < 0.25 * have[2] / have.sum() + least_toxic
