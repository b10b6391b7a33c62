import pytest

from lapse.operators import metrics

PAIRS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "churn_prob double, label int")


def test_latest_outcome_wins_and_ties_go_to_larger_id(spark):
    from datetime import datetime

    rows = [
        (1, "a", datetime(2026, 1, 1), "Yes"),
        (2, "a", datetime(2026, 2, 1), "No"),
        (3, "b", datetime(2026, 1, 1), "No"),
        (4, "b", datetime(2026, 1, 1), "Yes"),
        (5, "c", datetime(2026, 3, 1), "yes"),
    ]
    outcomes = spark.createDataFrame(rows, "outcome_id bigint, customerID string, observed_at timestamp, churned string")
    got = {r["customerID"]: r["label"] for r in metrics.latest_outcomes(outcomes).collect()}
    assert got == {"a": 0, "b": 1}
