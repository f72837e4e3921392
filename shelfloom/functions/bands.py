"""Value bucketing and the band definitions shared across reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import ColumnOrName, as_column, first_match


@dataclass(frozen=True)
class Bands:
    """Contiguous bands defined by ascending edges. The first and last bands are unbounded.

    A value equal to an edge falls in the lower band if ``upper_included``, else in the upper band.
    """

    edges: tuple[Any, ...]
    labels: tuple[Any, ...]
    upper_included: bool = True

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("Bands need exactly one label more than they have edges")

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the value's band, or null for null input."""
        return self._choose(as_column(value), self.labels)

    def index(self, value: ColumnOrName) -> Column:
        """Return the zero-based index of the value's band, or null for null input."""
        return self._choose(as_column(value), tuple(range(len(self.labels))))

    def label_at(self, index: ColumnOrName) -> Column:
        """Return the label for a band index from :meth:`index`."""
        return F.get(F.lit(list(self.labels)), as_column(index))

    def _choose(self, value: Column, choices: tuple[Any, ...]) -> Column:
        conditions = [
            value <= edge if self.upper_included else value < edge
            for edge in self.edges
        ]
        return first_match(*zip([*conditions, value.isNotNull()], choices))


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values using a small static lookup table."""
    value = as_column(value)
    return first_match(
        *[(value == key, mapped) for key, mapped in mapping.items()], otherwise=default
    )


# Band edges in yuan, with the labels used for order values, listing prices and basket sizes.
_YUAN_EDGES = (50, 100, 200, 500, 1000)
ORDER_VALUE_BANDS = Bands(
    _YUAN_EDGES, ("0-50", "50-100", "100-200", "200-500", "500-1000", "1000+")
)
PRICE_BANDS = Bands(
    _YUAN_EDGES,
    ("0-50元", "50-100元", "100-200元", "200-500元", "500-1000元", "1000元以上"),
)
BASKET_BANDS = Bands(
    (50, 100, 200, 500),
    ("0-50元", "50-100元", "100-200元", "200-500元", "500元以上"),
    upper_included=False,
)
