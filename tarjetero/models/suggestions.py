"""Category recommendations for each customer, based on the purchases of similar customers.

The model is a mixture of categorical distributions over the categories, fitted with expectation
maximisation (EM). A customer's purchases determine their membership weight for each component,
and the weighted components rank the categories they have not purchased from. There are no
pairwise customer comparisons, so the cost is linear in the number of customers.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarjetero.models import kernels
from tarjetero.models.profiles import CustomerProfiles
from tarjetero.operators.spending import CATEGORY_COLUMN
from tarjetero.schemas import CUSTOMER_ID


def suggest_categories(
    purchases: DataFrame, n: int = 3, *, tastes: int = 12, tolerance: float = 0.02
) -> DataFrame:
    """Recommend the top ``n`` categories that each customer has not yet purchased from.

    ``tastes`` is the number of mixture components. EM stops when an iteration reassigns at most
    the fraction ``tolerance`` of all purchases between components.
    """
    profiles = CustomerProfiles.of(purchases)
    membership, previous_sums, converged = profiles.by_favorite(tastes), np.inf, False
    while not converged:
        sizes, sums = profiles.sum_groups(membership, tastes)
        previous_sums, converged = (
            sums,
            np.abs(sums - previous_sums).sum() <= 2 * tolerance * sizes.sum(),
        )
        # Smooth each component with one average customer so no category has zero probability.
        prior = sums.sum(axis=0) / max(sizes.sum(), 1)
        category_probs = (sums + prior) / (sizes + 1)[:, None]
        membership = partial(
            kernels.taste_weights, tastes=category_probs, sizes=sizes + 1
        )
    category_names = profiles.categories

    def recommend_batch(counts: kernels.PurchaseCountMatrix) -> dict[str, pa.Array]:
        top_indices = kernels.top_unpurchased_categories(
            counts, membership(counts), category_probs, n
        )
        is_valid = top_indices >= 0
        offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()])
        return {
            "names": pa.ListArray.from_arrays(
                offsets, category_names.take(top_indices[is_valid])
            )
        }

    return (
        profiles.score(recommend_batch, "names ARRAY<STRING>")
        .selectExpr(CUSTOMER_ID, f"posexplode(names) AS (place, {CATEGORY_COLUMN})")
        .selectExpr(CUSTOMER_ID, "bigint(place + 1) AS ranking", CATEGORY_COLUMN)
    )
