"""Model stages from training to a reverted adoption, on a small made-up customer base."""

import pytest

from lapse.jobs import stages, training
from lapse.operators.cleaning import clean_table, engineer_features
from tests.frames import customer


def test_full_ties_go_to_the_family_listed_first():
    runs = [{"family": f, "auc_pr": 0.5, "recall_pos": 0.5} for f in ("boosted", "logistic", "random_forest")]
    assert training.choose(runs)["family"] == "logistic"
