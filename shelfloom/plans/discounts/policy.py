"""Configuration and assumptions for discount planning."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class DiscountPolicy:
    """Candidate rates and price elasticity of demand. A rate of 80 means 80% of the full price.

    Rates are integer percentages, so the rate grid and its thresholds have no rounding errors.
    """

    lowest_rate: int = 70
    highest_rate: int = 95
    rate_step: int = 5
    forecast_days: int = 30
    safety_stock_pct: int = 20
    cost_pct: int = 60
    elasticity: float = 1.2
    deep_elasticity: float = 1.5
    deep_below_rate: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.lowest_rate <= self.highest_rate <= 100 or self.rate_step < 1:
            raise ValueError(
                "Rates must rise in positive steps, from above 0 to at most 100"
            )
        if not 0 <= self.safety_stock_pct <= 100 or self.forecast_days < 1:
            raise ValueError(
                "Safety stock must be 0 to 100%, and the forecast at least one day"
            )

    @property
    def rates(self) -> list[int]:
        return list(range(self.lowest_rate, self.highest_rate + 1, self.rate_step))

    def uplift(self, rate: int) -> Decimal:
        """Return demand at this rate as a multiple of full-price demand."""
        elasticity = (
            self.deep_elasticity if rate < self.deep_below_rate else self.elasticity
        )
        return 1 + Decimal(str(elasticity)) * (100 - rate) / 100

    def profit_factor(self, rate: int) -> Decimal:
        """Return profit at this rate as a multiple of full-price revenue, assuming enough stock."""
        price_ratio = Decimal(rate) / 100
        return self.uplift(rate) * price_ratio * (1 - price_ratio * self.cost_pct / 100)
