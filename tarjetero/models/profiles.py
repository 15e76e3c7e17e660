"""Spending profiles and the distributed aggregations used to fit customer group models.

A profile is each category's share of a customer's purchases. Profiles stay on the executors. In
each pass, tasks compute weighted partial sums per group, which Spark then aggregates. Only the
model parameters, one vector per group, are sent to and from the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tarjetero.folders import stage
from tarjetero.models import kernels
from tarjetero.operators.spending import CATEGORY_COLUMN
from tarjetero.schemas import CUSTOMER_ID

cloudpickle.register_pickle_by_value(kernels)

MembershipFn = Callable[[kernels.PurchaseCountMatrix], np.ndarray]


@dataclass(frozen=True)
class CustomerProfiles:
    """Purchase counts by customer and category, staged to avoid recomputing them on each pass.

    ``categories`` is sorted and defines the column order of every matrix. ``favored`` holds the
    number of customers who have each category as their most purchased.
    """

    rows: DataFrame
    categories: pa.Array
    favored: np.ndarray

    @classmethod
    def of(cls, purchases_df: DataFrame) -> CustomerProfiles:
        """Build profiles from purchases, with at most one entry per customer and category."""
        profiles_df = stage(
            purchases_df.groupBy(CUSTOMER_ID, CATEGORY_COLUMN)
            .count()
            .groupBy(CUSTOMER_ID)
            .agg(
                expr(
                    f"collect_list(struct(-count AS rank_key, {CATEGORY_COLUMN}, count)) AS entries"
                )
            )
            .selectExpr(CUSTOMER_ID, "sort_array(entries) AS entries")
            .selectExpr(
                CUSTOMER_ID,
                f"entries.{CATEGORY_COLUMN} AS names",
                "entries.count AS counts",
            )
        )
        category_stats = (
            profiles_df.selectExpr("posexplode(names) AS (place, name)")
            .groupBy("name")
            .agg(expr("count_if(place = 0) AS favored"))
            .toArrow()
            .sort_by("name")
        )
        return cls(
            profiles_df,
            category_stats["name"].combine_chunks(),
            category_stats["favored"].to_numpy(),
        )

    def by_favorite(self, num_groups: int) -> MembershipFn:
        """Group customers by top category, keeping the largest groups and merging the rest into one."""
        top_categories = np.argsort(-self.favored, kind="stable")[: num_groups - 1]
        group_by_category = np.full(len(self.categories), num_groups - 1)
        group_by_category[top_categories] = np.arange(len(top_categories))
        return lambda counts: np.eye(num_groups)[
            group_by_category[counts.category[counts.first]]
        ]

    def sum_groups(
        self, membership: MembershipFn, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's weighted customer count and profile sum, computed in one pass.

        ``membership`` maps a matrix of purchase counts to each customer's weight in each group.
        """
        categories = self.categories

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_groups, len(categories)))
            for _, counts in kernels.iter_count_matrices(batches, categories):
                weighted_shares = (
                    membership(counts)[counts.customer] * counts.shares[:, None]
                )
                np.add.at(sums.T, counts.category, weighted_shares)
            cells = np.flatnonzero(sums)
            yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})

        partial_sums_df = self.rows.mapInArrow(
            sum_partition, "cell BIGINT, total DOUBLE"
        )
        sums = np.zeros((num_groups, len(categories)))
        for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
            sums.flat[cell] = total
        return sums.sum(axis=1), sums

    def score(
        self,
        scorer: Callable[
            [kernels.PurchaseCountMatrix], dict[str, np.ndarray | pa.Array]
        ],
        schema: str,
    ) -> DataFrame:
        """Return each customer's id with the columns that ``scorer`` computes from the count matrix."""
        categories = self.categories

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, counts in kernels.iter_count_matrices(batches, categories):
                yield pa.record_batch({CUSTOMER_ID: ids, **scorer(counts)})

        output_schema = StructType(
            [self.rows.schema[CUSTOMER_ID], *StructType.fromDDL(schema)]
        )
        return self.rows.mapInArrow(score_partition, output_schema)
