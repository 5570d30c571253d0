"""Default parameters of the panel analyses.

The labels are matched exactly against the lookup tables' names (case,
spaces and accents matter), so a caller with other lookups passes its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelParams:
    # Measure and counting basis of the wage series, by lookup name.
    value_type: str = "Average gross wage per employee"
    calculation: str = "physical"
    # Headcount measure and the full-time-equivalent basis, by lookup name.
    headcount_type: str = "Average headcount of employees"
    fte_calculation: str = "full-time equivalent"
    # Continent whose countries make up the macro table.
    continent: str = "Europe"
    # Country whose GDP is compared with wages and prices.
    country: str = "Veldria"
    # Foods whose purchasing power is reported: milk and bread.
    items: tuple[str, ...] = field(
        default=("Semi-skimmed milk, pasteurised", "Rye bread with caraway")
    )


DEFAULT = PanelParams()
