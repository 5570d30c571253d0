"""Column expressions shared by every plan."""

from panelspark.functions.numeric import (
    exact_mean,
    exact_sum,
    mean_from_sums,
    number_count,
    percent_change,
    round_half_even,
    safe_ratio,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "mean_from_sums",
    "number_count",
    "percent_change",
    "round_half_even",
    "safe_ratio",
]
