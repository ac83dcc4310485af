"""Shared column expressions used by the operators."""

from shoplens.functions.exprs import (
    epoch_seconds,
    funnel_rank,
    money,
    money_sum,
    monday_week,
    ratio,
    round_half_away,
    step_flag,
    utc_date,
)

__all__ = [
    "epoch_seconds",
    "funnel_rank",
    "money",
    "money_sum",
    "monday_week",
    "ratio",
    "round_half_away",
    "step_flag",
    "utc_date",
]
