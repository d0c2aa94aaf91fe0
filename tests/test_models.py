"""Fitted models against plain loops over small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortkit.operators import intervals
from cohortkit.operators.growth import growth_lines
from cohortkit.operators.hazards import proportional_hazards
from cohortkit.operators.intervals import interval_survival
from cohortkit.operators.states import state_occupancy
from cohortkit.operators.survival import kaplan_meier

COX = "time double, event int, x double, y double"


def _efron(rows, beta):
    """Log partial likelihood, summed event by event."""
    score = [beta @ np.array(r[2:]) for r in rows]
    total = 0.0
    for t in {r[0] for r in rows if r[1]}:
        tied = [i for i, r in enumerate(rows) if r[0] == t and r[1]]
        risk = sum(math.exp(s) for s, r in zip(score, rows) if r[0] >= t)
        gone = sum(math.exp(score[i]) for i in tied)
        total += sum(score[i] for i in tied) - sum(math.log(risk - k / len(tied) * gone) for k in range(len(tied)))
    return total


def _derivatives(f, at, h=1e-4):
    steps = np.eye(len(at)) * h
    gradient = np.array([(f(at + s) - f(at - s)) / (2 * h) for s in steps])
    hessian = np.array([[(f(at + s + t) - f(at + s - t) - f(at - s + t) + f(at - s - t)) / (4 * h * h) for t in steps] for s in steps])
    return gradient, hessian


def test_hazard_ratios_maximise_the_likelihood_of_a_plain_loop(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        x, y = rng.randrange(50, 80), rng.randrange(2)
        rows.append((float(math.ceil(rng.expovariate(0.05 * math.exp(0.04 * (x - 65) + 0.7 * y)) / 3)), int(rng.random() < 0.7), float(x), float(y)))
    df = spark.createDataFrame([*rows, (None, 1, 60.0, 1.0), (3.0, 1, None, 1.0)], COX)
    got = {r.term: r for r in proportional_hazards(df, ["x", "y"]).collect()}
    beta = np.array([got["x"].coef, got["y"].coef])
    gradient, hessian = _derivatives(lambda b: _efron(rows, b), beta)
    assert np.abs(gradient).max() < 1e-3
    errors = np.sqrt(np.diag(np.linalg.inv(-hessian)))
    assert [got["x"].std_err, got["y"].std_err] == pytest.approx(errors, rel=1e-3)
    assert got["x"].n_subjects == 150 and got["x"].n_events == sum(r[1] for r in rows)
    assert got["y"].hazard_ratio == pytest.approx(math.exp(beta[1])) and got["y"].lower < got["y"].hazard_ratio < got["y"].upper
    slower = proportional_hazards(df.withColumn("time", df.time * 7), ["x", "y"]).collect()
    assert [r.coef for r in slower] == pytest.approx(beta, abs=1e-9)


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, 0, 1.0, 2.0), (2.0, 0, 2.0, 1.0)],
    [(1.0, 1, 1.0, 3.0), (2.0, 1, 1.0, 1.0), (3.0, 0, 1.0, 2.0)],
    [(float(i), i % 2, float(i % 5), 2.0 * (i % 5)) for i in range(1, 20)],
    [(float(i), int(i < 10), float(i < 10), float(i * 7 % 5)) for i in range(1, 20)],
], ids=["empty", "no event", "constant", "dependent", "separated"])
def test_no_estimates_without_a_finite_maximum(spark, rows):
    got = proportional_hazards(spark.createDataFrame(rows, COX), ["x", "y"]).collect()
    assert [(r.term, r.n_subjects, r.n_events) for r in got] == [(t, len(rows), sum(r[1] for r in rows)) for t in ("x", "y")]
    assert all(r.coef is None and r.p_value is None for r in got)


def _gains(rows, spans):
    """What each span would gain: the mean over subjects of 1 / mass of their interval, where it holds the span."""
    inside = [[a >= left and b <= (math.inf if right is None else right) for a, b, _ in spans] for left, right in rows]
    mass = [sum(m for (_, _, m), x in zip(spans, own) if x) for own in inside]
    return [sum(own[k] / m for own, m in zip(inside, mass)) / len(rows) for k in range(len(spans))]


@pytest.mark.parametrize("seed", range(4))
def test_interval_survival_cannot_be_improved(spark, seed):
    rng, rows = random.Random(seed), []
    for _ in range(120):
        event, visits = rng.expovariate(0.3), sorted({0, *(rng.randrange(1, 9) + rng.choice([0, 0.5]) for _ in range(5))})
        later = [v for v in visits if v >= event]
        rows.append((float(max(v for v in visits if v < event)), float(later[0]) if later else None))
    got = interval_survival(spark.createDataFrame(rows, "left double, right double")).orderBy("t_from").collect()
    spans = [(r.t_from, math.inf if r.t_to is None else r.t_to, r.mass) for r in got]
    limits = {v for row in rows for v in row if v is not None}
    assert all(not any(a < v < b for v in limits) for a, b, _ in spans)
    assert max(_gains(rows, spans)) <= 1.005
    assert sum(m for *_, m in spans) == pytest.approx(1) and got[-1].survival == pytest.approx(0, abs=1e-9)


def test_interval_survival_takes_few_steps_over_many_spans(spark, monkeypatch):
    # Visits made up at random: 3000 subjects with limits on nearly as many days.
    rng, steps = np.random.default_rng(5), []
    left = rng.integers(0, 3000, 3000)
    rows = [(float(a), float(a + w) if seen else None) for a, w, seen in zip(left, rng.integers(1, 700, 3000), rng.random(3000) < 0.4)]
    call = intervals._Likelihood.__call__
    monkeypatch.setattr(intervals._Likelihood, "__call__", lambda self, upto: steps.append(1) or call(self, upto))
    assert interval_survival(spark.createDataFrame(rows, "left double, right double")).count() > 500
    assert len(steps) <= 40


def test_interval_survival_of_exact_times_is_the_product_limit(spark):
    times = [(1, 1), (2, 1), (2, 1), (3, 0), (4, 1), (6, 0), (7, 1)]
    rows = [(t - 1e-6, float(t)) if event else (float(t), None) for t, event in times]
    got = interval_survival(spark.createDataFrame(rows, "left double, right double"), tolerance=1e-7).where("t_to IS NOT NULL").orderBy("t_to").collect()
    curve = kaplan_meier(spark.createDataFrame(times, "time int, event int")).where("n_event > 0").orderBy("time").collect()
    assert [r.t_to for r in got] == [r.time for r in curve]
    assert [r.survival for r in got] == pytest.approx([r.survival for r in curve], abs=1e-4)
    assert interval_survival(spark.createDataFrame([], "left double, right double")).count() == 0


def test_two_states_give_the_product_limit(spark):
    rows = [(1, 0.0, 2.0, 2), (2, 2.0, 9.0, None), (1, 0.0, 3.0, None), (1, 0.0, 4.0, 2), (2, 4.0, 4.5, None), (1, 0.0, 5.0, None)]
    got = state_occupancy(spark.createDataFrame(rows, "state int, entered double, left double, next int")).orderBy("time", "state").collect()
    assert [tuple(r)[:5] for r in got] == [(0.0, 1, 4, 0, 0), (0.0, 2, 0, 0, 0), (2.0, 1, 4, 1, 0), (2.0, 2, 0, 0, 1), (4.0, 1, 2, 1, 0), (4.0, 2, 1, 0, 1)]
    assert [r.share for r in got if r.state == 1] == pytest.approx([1, 3 / 4, 3 / 8])
    assert [r.share for r in got if r.state == 2] == pytest.approx([0, 1 / 4, 5 / 8])


def _lines(rng, subjects):
    """Made-up subjects with a known common slope of 0.2 and few values each."""
    for i in range(subjects):
        u, v = rng.gauss(0, 0.5), rng.gauss(0, 0.15)
        for _ in range(rng.randrange(1, 5)):
            t = rng.uniform(0, 8)
            yield i, t, 2 + u + (0.2 + v + 0.1 * u) * t + rng.gauss(0, 0.2)


def test_growth_lines_maximise_the_likelihood(spark):
    rows = list(_lines(random.Random(3), 120))
    got = growth_lines(spark.createDataFrame([*rows, (900, None, None), (901, None, 2.0)], "id int, t double, y double"), "id").collect()
    k = got[0].mean_slope
    assert k == pytest.approx(0.2, abs=0.06)
    assert {r.id: r.slope for r in got if r.n_values == 0} == {900: k, 901: k}
    per = {}
    for i, t, y in rows:
        per.setdefault(i, []).append((t, y))

    def deviance(theta):
        """From the whole covariance matrix of each subject."""
        m, k, a, b, c, noise = theta
        spread = np.array([[a, 0], [b, c]]) @ np.array([[a, b], [0, c]])
        total = 0.0
        for values in per.values():
            t, y = np.array(values).T
            x = np.column_stack([np.ones(len(t)), t])
            v = x @ spread @ x.T + noise**2 * np.eye(len(t))
            rest = y - m - k * t
            total += np.linalg.slogdet(v)[1] + rest @ np.linalg.solve(v, rest)
        return total

    theta = np.array([2, k, 0.5, 0.05, 0.15, 0.2])
    for _ in range(12):
        gradient, hessian = _derivatives(deviance, theta)
        theta = theta - np.linalg.solve(hessian, gradient)
    assert k == pytest.approx(theta[1], abs=1e-4)
    m, k, a, b, c, noise = theta
    spread = np.array([[a, 0], [b, c]]) @ np.array([[a, b], [0, c]])
    for r in got:
        if r.n_values:
            t, y = np.array(per[r.id]).T
            x = np.column_stack([np.ones(len(t)), t])
            own = spread @ x.T @ np.linalg.solve(x @ spread @ x.T + noise**2 * np.eye(len(t)), y - m - k * t)
            assert r.slope == pytest.approx(k + own[1], abs=5e-4)


def test_growth_without_two_times_is_unknown(spark):
    rows = spark.createDataFrame([(1, 2.0, 1.0), (2, None, None)], "id int, t double, y double")
    assert {tuple(r) for r in growth_lines(rows, "id").collect()} == {(1, 1, None, None), (2, 0, None, None)}
    assert growth_lines(rows.limit(0), "id").count() == 0
