"""Markov chain projection of the customer distribution across balance bands."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tarjetero.operators.history import BalanceHistory
from tarjetero.session import create_small_df


def project_band_distribution(history: BalanceHistory, steps: int = 12) -> DataFrame:
    """Return each band's ``share`` at the last cut-off (step 0) and for the next ``steps`` periods.

    Transition probabilities are estimated from the full history and assumed constant. A band with
    no observed outgoing transitions is absorbing. A single aggregation reduces all histories to
    transition counts per band pair, so only that small matrix is iterated on the driver.
    """
    labels = history.bands.labels
    transitions_df = (
        history.periods()
        .groupBy("level_before", "level")
        .agg(F.count("*"), expr(f"count_if(position = {len(history.calendar)})"))
    )
    transition_counts = np.zeros((len(labels), len(labels)))
    current_counts = np.zeros(len(labels))
    for prev_level, level, count, last_cutoff_count in transitions_df.collect():
        current_counts[level] += last_cutoff_count
        if prev_level is not None:
            transition_counts[prev_level, level] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    if current_counts.any():
        distribution = current_counts / current_counts.sum()
        for step in range(steps + 1):
            rows += [
                (step, label, share)
                for label, share in zip(labels, distribution.tolist())
            ]
            distribution = distribution @ transition_probs
    return create_small_df(
        transitions_df.sparkSession, rows, "step BIGINT, nivel STRING, share DOUBLE"
    )
