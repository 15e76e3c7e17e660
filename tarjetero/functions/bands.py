"""Balance bands."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

from tarjetero.functions.columns import literal, quoted


@dataclass(frozen=True)
class Bands:
    """Bands for binning an amount. Each edge is the inclusive lower bound of the next band.

    Jobs work with a band's *level*, its zero-based index, and attach the label last. Level 0
    also includes negative, null and missing balances.
    """

    edges: tuple[int | Decimal, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            len(set(self.labels)) != len(self.labels)
            or len(self.labels) != len(self.edges) + 1
        ):
            raise ValueError(
                "Bands need distinct labels, one more than there are edges"
            )
        if not self.edges or list(self.edges) != sorted(set(self.edges)):
            raise ValueError("Bands need at least one edge, and edges must rise")

    def level(self, amount_col: str) -> Column:
        """Return the band level for the amount in ``amount_col``."""
        when_clauses = [
            f"WHEN {quoted(amount_col)} >= {edge} THEN {i}"
            for i, edge in enumerate(self.edges, 1)
        ]
        return expr(f"CASE {' '.join(reversed(when_clauses))} ELSE 0 END")

    def label(self, level: str | Column) -> Column:
        """Return the label for a band level, or null if the level is null."""
        return get(expr(f"array({', '.join(map(literal, self.labels))})"), level)


# The issuer's balance bands: the lower bounds of N1 to N4, and the five labels.
BALANCE_BANDS = Bands(
    (300_000, 1_000_000, 3_000_000, 5_000_000), ("N0", "N1", "N2", "N3", "N4")
)
