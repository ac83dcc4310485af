"""The propensity model ranks held-out sessions better than chance."""

from __future__ import annotations

from shoplens.operators import propensity
from shoplens.sources import tables
from tests.conftest import sample


def test_scores_every_session_and_beats_chance(spark):
    events = tables.events(spark, sample("sf0.01"))
    scores = propensity.purchase_propensity(events)
    sessions = events.where("session_id is not null").select("session_id").distinct().count()
    assert scores.count() == sessions
    assert scores.where("purchase_score < 0 or purchase_score > 1").count() == 0
    assert propensity.holdout_auc(scores) > 0.6
