"""Weighted mixing of data sources using hierarchical token budgets.

Documents are grouped into a tree, for example by domain, language and source. The token budget is
allocated top-down. Siblings split their parent's budget by weight, and any node's shortfall is
redistributed among the others. A shortfall propagates to an ancestor only when the entire subtree
is exhausted. Each leaf is then sampled by taking a prefix of its epochs, where each epoch is a
seeded permutation of the leaf's documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column, unique_column_name
from tarjetero.llm.frames import left_join_as_struct, with_output_columns
from tarjetero.operators.combine import lookup_join


@dataclass(frozen=True)
class MixingLevel:
    """One tree level: the column that names its nodes, and their weights relative to siblings.

    Null names and names missing from ``weights`` use ``default``. A weight of 0 excludes a node.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """Look up the weight of a node."""
        map_args = [
            lit(item)
            for key, value in self.weights.items()
            for item in (key, float(value))
        ]
        weight_map = create_map(*map_args).cast("map<string,double>")
        return coalesce(try_element_at(weight_map, name), lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """The sampled documents, plus each leaf's ``path``, available ``tokens`` and ``budget``."""

    documents: DataFrame
    budgets: DataFrame


def word_count(text: Column) -> Column:
    """Count the words in a text to approximate its token count."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixingLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Mixture:
    """Sample ``budget`` tokens (default: ``share`` of the corpus) using the weights in ``levels``.

    Each leaf contributes at most ``max_epochs`` times its token count, so the budget is capped at
    the corpus capacity. Each leaf uses the prefix whose token count is closest to its budget.
    ``tokens`` provides each document's token count and defaults to the word count of its full text.

    The output has one row for each time a document is sampled, and adds ``epoch`` (zero-based) and
    ``n_tokens``, overwriting existing columns with those names. Sampling order depends only on the
    seed, id and text, so duplicate rows are sampled together and rows with a null id are eligible.
    A null name forms its own node. Null and empty texts have zero tokens, and a leaf with zero
    tokens contributes nothing. Empty input produces empty results.
    """
    if not levels or min(share, max_epochs, budget or 0) < 0:
        raise ValueError(
            "Give at least one level, and no negative budget, share or max_epochs"
        )
    token_count = word_count(column(text_column)) if tokens is None else column(tokens)
    token_count = greatest(token_count.cast("bigint"), lit(0))
    path = array(*(column(level.name).cast("string") for level in levels))
    doc_hash = xxhash64(lit(seed), column(id_column), column(text_column))

    with scratch_folder(docs.sparkSession) as scratch_dir:
        sizes = docs.select(
            path.alias("path"), token_count.alias("size"), doc_hash.alias("ticket")
        )
        sizes = stage(sizes, scratch_dir)
        leaves_df = stage(_aggregate_leaves(sizes, levels, max_epochs), scratch_dir)
        available_tokens, capacity = (
            leaves_df.groupBy().sum("tokens", "room").fillna(0).first()
        )
        total_budget = min(
            capacity, round(share * available_tokens) if budget is None else budget
        )
        budgets_df = stage(_propagate_budget(leaves_df, len(levels), total_budget))
        cutoffs_df = stage(_compute_sampling_cutoffs(sizes, budgets_df, scratch_dir))

    joined_df, cutoff = left_join_as_struct(
        docs, path, cutoffs_df.withColumnRenamed("path", "key")
    )
    sample_hash = xxhash64(doc_hash, cutoff["epochs"])
    epoch_column = unique_column_name(joined_df, "epoch")
    in_prefix = (sample_hash < cutoff["last_draw"]) | (
        (sample_hash == cutoff["last_draw"]) & cutoff["mostly_wanted"]
    )
    num_copies = cutoff["epochs"] + when(in_prefix, 1).otherwise(0)
    epochs = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    sampled_df = joined_df.withColumn(epoch_column, explode(epochs))
    return Mixture(
        with_output_columns(
            sampled_df, docs, {"epoch": col(epoch_column), "n_tokens": token_count}
        ),
        budgets_df,
    )


def _aggregate_leaves(
    sizes: DataFrame, levels: Sequence[MixingLevel], max_epochs: float
) -> DataFrame:
    """Compute each leaf's document and token counts, path weights and token capacity."""
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(levels)
    ]
    capacity = when(
        array_min("weights") > 0, floor(col("tokens") * max_epochs)
    ).otherwise(0)
    return (
        sizes.groupBy("path")
        .agg(count("*").alias("documents"), F.sum("size").alias("tokens"))
        .withColumn("weights", array(*weights))
        .withColumn("room", capacity)
    )


def _propagate_budget(leaves_df: DataFrame, depth: int, total_budget: int) -> DataFrame:
    """Allocate the budget top-down, one level at a time, and return each leaf with its budget."""
    allocations_df = None
    for level in range(depth):
        nodes_df = (
            leaves_df.filter("room > 0")
            .groupBy(F.slice("path", 1, level + 1).alias("path"))
            .agg(
                F.sum("room").alias("room"),
                F.max(col("weights")[level]).alias("weight"),
            )
            .withColumn("parent", F.slice("path", 1, level))
        )
        if allocations_df is None:
            nodes_df = nodes_df.withColumn("given", lit(total_budget))
        else:
            nodes_df = nodes_df.join(
                allocations_df.selectExpr("path AS parent", "budget AS given"), "parent"
            )
        allocations_df = _allocate_sibling_budgets(nodes_df)
    leaf_budgets_df = leaves_df.join(allocations_df, "path", "left")
    return leaf_budgets_df.selectExpr(
        "path", "documents", "tokens", "coalesce(budget, 0) AS budget"
    )


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Split each parent's budget (``given``) by weight, in whole tokens, capped at node capacity.

    Uses water-filling: nodes saturate in order of capacity per unit weight. Assuming that all
    preceding nodes are saturated gives a candidate rate per unit weight for the rest, and the
    maximum candidate is the actual rate. Tokens left over after rounding down are assigned by the
    largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("room") / col("weight"), "path")
    reverse_window = sibling_window.orderBy(
        desc(col("room") / col("weight")), desc("path")
    )
    remainder_window = sibling_window.orderBy(
        expr("whole = room"), expr("whole - exact"), "path"
    )
    remaining_budget = (
        col("given") - F.sum("room").over(saturation_window) + col("room")
    )
    unallocated = col("given") - F.sum("whole").over(sibling_window)
    extra_token = (row_number().over(remainder_window) <= unallocated).cast("bigint")
    return (
        nodes_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact", least("room", F.max("rate").over(sibling_window) * col("weight"))
        )
        .withColumn("whole", floor("exact"))
        .select("path", (col("whole") + extra_token).alias("budget"))
    )


def _compute_sampling_cutoffs(
    sizes: DataFrame, budgets_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Compute each budgeted leaf's full ``epochs`` and partial-epoch hash cutoff (``last_draw``).

    To avoid sorting an entire leaf, token counts are summed into about sqrt(n) hash-range buckets
    for n documents. Only the bucket in which the budget is reached is sorted.
    """
    plans_df = budgets_df.filter("budget > 0").selectExpr(
        "path",
        "int(budget DIV tokens) AS epochs",
        "budget % tokens AS wanted",
        "int(63 - log2(documents) / 2) AS shift",
    )
    hashed_df = lookup_join(sizes, plans_df.filter("wanted > 0"), "path").selectExpr(
        "path",
        "size",
        "wanted",
        "xxhash64(ticket, epochs) AS last_draw",
        "shiftright(xxhash64(ticket, epochs), shift) AS stretch",
    )
    boundary_buckets_df = stage(
        _find_budget_boundary(hashed_df, "stretch"), scratch_dir
    )
    boundary_buckets_df = boundary_buckets_df.withColumnRenamed(
        "stretch", "last_stretch"
    )
    boundary_docs_df = lookup_join(
        hashed_df.drop("wanted"), boundary_buckets_df, "path"
    ).filter("stretch = last_stretch")
    cutoffs_df = _find_budget_boundary(boundary_docs_df, "last_draw").drop("wanted")
    return plans_df.select("path", "epochs").join(cutoffs_df, "path", "left")


def _find_budget_boundary(hashed_df: DataFrame, order_column: str) -> DataFrame:
    """Find the group where each leaf's running total reaches ``wanted``, and its residual budget."""
    groups_df = hashed_df.groupBy("path", "wanted", order_column).agg(
        F.sum("size").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("path").orderBy(order_column)
    ) - col("size")
    groups_df = groups_df.withColumn("wanted", col("wanted") - preceding_tokens)
    boundary_df = groups_df.filter("wanted BETWEEN 1 AND size")
    return boundary_df.selectExpr(
        "path", order_column, "wanted", "2 * wanted > size AS mostly_wanted"
    )
