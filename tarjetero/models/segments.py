"""Customer segmentation using k-means on spending profiles.

Clusters are initialized by each customer's most purchased category. No iteration can increase the
total squared distance, so the result is never worse than that baseline and needs no random seed.
MLlib's k-means does not support this kind of initialization.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tarjetero.models import kernels
from tarjetero.models.profiles import MembershipFn, CustomerProfiles
from tarjetero.schemas import CUSTOMER_ID


def segment_customers(
    purchases_df: DataFrame, num_segments: int = 6, *, tolerance: float = 0.02
) -> DataFrame:
    """Return each customer's ``purchases``, ``segment`` and squared ``distance`` to the segment mean.

    Iteration stops when the fraction of customers that would be reassigned is at most ``tolerance``.
    """
    profiles = CustomerProfiles.of(purchases_df)
    membership = profiles.by_favorite(num_segments)
    sizes, means = _compute_group_means(profiles, membership, num_segments)
    while sizes.any():
        new_membership = _nearest_center_membership(
            _reseed_empty_segments(profiles, sizes, means)
        )
        tracked_membership = _with_reassignment_indicator(new_membership, membership)
        new_sizes, new_means = _compute_group_means(
            profiles, tracked_membership, num_segments + 1
        )
        num_reassigned = new_sizes[-1]
        if num_reassigned == 0 or (
            sizes.all() and num_reassigned <= tolerance * sizes.sum()
        ):
            break
        membership = new_membership
        sizes = new_sizes[:-1]
        means = new_means[:-1]
    return _assign_segments(profiles, membership, means)


def _nearest_center_membership(centers: np.ndarray) -> MembershipFn:
    return lambda counts: np.eye(len(centers))[kernels.nearest(counts, centers)]


def _with_reassignment_indicator(
    new_membership: MembershipFn, old_membership: MembershipFn
) -> MembershipFn:
    """Append an indicator column for reassigned customers so they are counted in the same pass."""

    def compute_weights(counts: kernels.PurchaseCountMatrix) -> np.ndarray:
        assignments = new_membership(counts)
        return np.column_stack(
            [assignments, (assignments != old_membership(counts)).any(axis=1)]
        )

    return compute_weights


def _compute_group_means(
    profiles: CustomerProfiles, membership: MembershipFn, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes, sums = profiles.sum_groups(membership, num_groups)
    sizes = sizes.round()
    return sizes, sums / np.maximum(sizes, 1)[:, None]


def _reseed_empty_segments(
    profiles: CustomerProfiles, sizes: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Reseed each empty segment with the customer profile farthest from its nearest centre."""
    centers = means.copy()
    for segment in np.flatnonzero(sizes == 0):
        assignments_df = _assign_segments(
            profiles, _nearest_center_membership(centers), centers
        )
        farthest = assignments_df.orderBy(desc("distance"), CUSTOMER_ID).first()
        if farthest.distance < 1e-12:
            break
        row = profiles.rows.filter(col(CUSTOMER_ID) == farthest[CUSTOMER_ID]).first()
        shares = {
            name: count / farthest.purchases
            for name, count in zip(row.names, row.counts)
        }
        centers[segment] = [
            shares.get(name, 0) for name in profiles.categories.to_pylist()
        ]
    return centers


def _assign_segments(
    profiles: CustomerProfiles, membership: MembershipFn, means: np.ndarray
) -> DataFrame:
    def assign_batch(counts: kernels.PurchaseCountMatrix) -> dict[str, np.ndarray]:
        segment = membership(counts).argmax(axis=1)
        return {
            "purchases": counts.totals(counts.count),
            "segment": segment,
            "distance": kernels.compute_squared_distances(counts, means)[
                np.arange(len(segment)), segment
            ],
        }

    return profiles.score(
        assign_batch, "purchases BIGINT, segment BIGINT, distance DOUBLE"
    )
