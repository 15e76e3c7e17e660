"""Card customer analytics on PySpark: loads, audits, category rankings and balance streaks."""

from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.reports import category_report, streak_report

__all__ = [
    "BALANCE_BANDS",
    "Bands",
    "category_report",
    "streak_report",
]
