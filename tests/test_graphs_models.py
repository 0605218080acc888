import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from strata.operators.graph import beat_rank, connected_components
from strata.plans import models
from tests.conftest import data_root


def _pagerank_by_power_iteration(entries):
    """Brute force over explicit edges, for small inputs."""
    from collections import defaultdict
    weight = defaultdict(float)
    races = defaultdict(list)
    for race, driver, place in entries:
        races[race].append((driver, place))
    nodes = sorted({d for _, d, _ in entries})
    for field in races.values():
        for u, pu in field:
            for v, pv in field:
                if pu > pv:
                    weight[(u, v)] += 1
    out = defaultdict(float)
    for (u, _), w in weight.items():
        out[u] += w
    n = len(nodes)
    score = {v: 1 / n for v in nodes}
    for _ in range(500):
        dangling = sum(score[u] for u in nodes if out[u] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), w in weight.items():
            new[v] += 0.85 * score[u] * w / out[u]
        score = new
    return score


def test_beat_rank_matches_brute_force(spark):
    # Made-up finishing orders for the test, with a tie and a lone winner.
    rows = [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 11, 1), (2, 12, 2), (2, 13, 2),
            (3, 14, 1), (3, 10, 2), (4, 15, 1)]
    entries = spark.createDataFrame(rows, "raceId long, driverId long, place int")
    got = {r.driverId: r.score for r in beat_rank(entries).collect()}
    want = _pagerank_by_power_iteration(rows)
    assert abs(sum(got.values()) - 1) < 1e-9
    for d, s in want.items():
        assert abs(got[d] - s) < 1e-9


def test_small_components(spark):
    # Made-up memberships for the test: a chain 5-4-3 and a lone member 9.
    m = spark.createDataFrame([(5, "a"), (4, "a"), (4, "b"), (3, "b"), (9, "c")],
                              "driverId long, team_race string")
    got = {r.driverId: r.component for r in
           connected_components(m, "driverId", "team_race").collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 9}


@pytest.mark.parametrize("shape", ["chain", "star of chains", "ring"])
def test_components_of_any_shape_take_few_rounds(spark, shape):
    ids = random.Random(3).sample(range(10**6), 10_000)
    pairs = list(zip(ids, ids[1:])) if shape != "star of chains" else [(ids[i - i % 100 and i - 1], ids[i]) for i in range(1, len(ids))]
    pairs += [(ids[-1], ids[0])] if shape == "ring" else []
    pairs += [(-1, -2), (-5, -5)]
    rows = [(m, i) for i, pair in enumerate(pairs) for m in pair]
    found = connected_components(spark.createDataFrame(rows, "m long, g long"), "m", "g", max_rounds=12)
    assert {r.m: r.component for r in found.collect()} == {-1: -2, -2: -2, -5: -5} | dict.fromkeys(ids, min(ids))


@pytest.mark.parametrize("job,label,min_auc", [(models.podium_model, "podium", 0.6),
                                               (models.retirement_risk_model, "retired", 0.5)])
def test_models_on_held_out_seasons(spark, job, label, min_auc):
    source = os.path.join(data_root(), "sf0.01")
    scored = job(spark, source)
    test = scored.filter("split = 'test'")
    assert test.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label) \
        .evaluate(test.withColumn(label, test[label].cast("double")))
    assert auc > min_auc
    # Calibration: the mean predicted chance is close to the observed rate.
    observed, predicted = test.agg({label: "avg", "probability": "avg"}).first()
    assert abs(observed - predicted) < 0.1


def test_beat_rank_starts_each_round_from_stored_scores(spark):
    # A made-up season in which the scores take many rounds to settle.
    rows = [(r, d, abs(d - r) + 1) for r in range(12) for d in range(12)]
    found = beat_rank(spark.createDataFrame(rows, "raceId long, driverId long, place int"))
    want = _pagerank_by_power_iteration(rows)
    assert {r.driverId: pytest.approx(r.score, abs=1e-9) for r in found.collect()} == want
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0
