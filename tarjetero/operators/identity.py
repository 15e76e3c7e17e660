"""Entity resolution for customer records.

Rows are never compared pairwise. Rows that share a match key are linked to the minimum node for
that key, and the links are resolved into connected components. Even a name that appears in a third
of all rows therefore produces only one edge per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    lower,
    nullif,
    struct,
    to_json,
    trim,
    when,
)

from tarjetero.folders import stage
from tarjetero.functions.dates import parse_date
from tarjetero.functions.text import (
    deletion_hashes,
    digest,
    fold_name,
    tokenize_name,
    normalize_spaces,
)
from tarjetero.operators.cleaning import correct_customers
from tarjetero.operators.combine import splittable_join
from tarjetero.operators.components import connected_components
from tarjetero.operators.hot_keys import salted_join
from tarjetero.schemas import CUSTOMER_ID


def group_linked_ids(customers: DataFrame) -> DataFrame:
    """Group IDs that are transitively linked by shared names, ignoring case and whitespace.

    Each ID gets a ``group_id`` (the minimum ID in its group) and a ``group_size``.
    """
    with_id = customers.filter(f"{CUSTOMER_ID} IS NOT NULL")
    names = with_id.select(
        col(CUSTOMER_ID).alias("node"),
        normalize_spaces(lower("nombre")).alias("shared"),
    )
    components = connected_components(_link_by_shared_key(names.filter("shared <> ''")))
    sizes = components.groupBy(expr("root AS group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    members = (
        with_id.select(CUSTOMER_ID)
        .distinct()
        .join(components.withColumnRenamed("node", CUSTOMER_ID), CUSTOMER_ID, "left")
        .selectExpr(CUSTOMER_ID, f"coalesce(root, {CUSTOMER_ID}) AS group_id")
    )
    return splittable_join(members, sizes, "group_id", "left").fillna({"group_size": 1})


def identify_people(customers: DataFrame) -> DataFrame:
    """Add ``person_id``, a stable key shared by all customer rows for the same person.

    - Name matching ignores case, accents, whitespace and punctuation. Rows with the same ID match
      if their names have the same words in any order, or differ by one deleted letter.
    - If the document type also matches, a substituted or transposed letter is tolerated, as is a
      missing word provided at least two remain. All matches are transitive.
    - Different people who share an ID are not merged, nor are identical names with different IDs.
    - A row with no ID is matched by name, if that name maps to exactly one ID. A row with no name
      is matched by ID and document type, if they map to exactly one name. Rows with neither an ID
      nor a name are merged only with exact duplicates.
    """
    document_expr = (
        f"concat({CUSTOMER_ID}, ' ', coalesce(lower(trim(tipo_documento)), ''))"
    )
    row_json = to_json(struct(*customers.columns))
    fallback_key = when(isnull("name_key"), coalesce("document", row_json))
    records = stage(
        customers.withColumn("name_key", fold_name("nombre"))
        .withColumn("document", expr(document_expr))
        .withColumn("node", F.hex(_hash_key(CUSTOMER_ID, "name_key", fallback_key)))
    )
    edges = (
        _link_name_variants(records)
        .union(_link_incomplete_records(records, missing=CUSTOMER_ID, by="name_key"))
        .union(_link_incomplete_records(records, missing="name_key", by="document"))
    )
    return (
        splittable_join(records, connected_components(edges), "node", "left")
        .withColumn("person_id", coalesce("root", "node"))
        .drop("name_key", "document", "node", "root")
    )


def build_master_records(customers: DataFrame) -> DataFrame:
    """Build one master record for each person resolved by ``identify_people``.

    The surviving name is chosen by preferring mixed case, then the longest spelling. Document
    type, class, card type and status each take the latest non-null value by card opening date.
    ``customer_since`` is the earliest opening date. Also counts merged rows and distinct spellings.
    """
    records = identify_people(correct_customers(customers)).withColumns(
        {
            "opened": parse_date("fecha_apertura_tarjeta"),
            "tipo_documento": trim("tipo_documento"),
            "name": nullif(normalize_spaces("nombre"), lit("")),
            "letters": length(fold_name("nombre")),
        }
    )
    latest_values = (
        expr(f"max(if({name} IS NULL, NULL, struct(opened, {name}))).{name} AS {name}")
        for name in (
            "tipo_documento",
            "clasificacion",
            "tipo_tarjeta",
            "estado_tarjeta",
        )
    )
    is_mixed_case = "name <> upper(name) AND name <> lower(name)"
    return records.groupBy("person_id").agg(
        F.max(CUSTOMER_ID).alias(CUSTOMER_ID),
        expr(f"max(struct({is_mixed_case}, letters, name)).name AS nombre"),
        *latest_values,
        expr("min(opened) AS customer_since"),
        expr("count(*) AS merged_rows"),
        expr("count(DISTINCT nombre) AS spellings"),
    )


def _link_incomplete_records(records: DataFrame, missing: str, by: str) -> DataFrame:
    """Link rows where ``missing`` is null to rows with the same ``by`` key, if unambiguous.

    A group qualifies if it has exactly one distinct non-null value. It then has at most two
    nodes: one with the value and one without.
    """
    return (
        records.filter(f"{by} IS NOT NULL")
        .groupBy(by)
        .agg(
            F.min("node"),
            F.max("node"),
            expr(f"min({missing}) = max({missing}) AS agreed"),
        )
        .filter("agreed")
        .drop(by, "agreed")
    )


def _link_name_variants(records: DataFrame) -> DataFrame:
    """Link fuzzy-matching names within each ID that has more than one name.

    Each name generates match keys: the full name, and variants with one letter or word deleted.
    A key links its names only if at least one of them has the ``vouches`` flag set. Two names with
    a common deletion variant therefore match only if that variant is itself in the data or, for
    letter deletions, if they have the same document type.
    """
    names = records.select(
        CUSTOMER_ID, "document", "name_key", "node", tokenize_name("nombre")
    )
    names = names.toDF(*names.columns[:-1], "words").dropna().distinct()
    id_flags = names.groupBy(CUSTOMER_ID).agg(expr("min(node) < max(node) AS several"))
    names = splittable_join(names, id_flags.filter("several"), CUSTOMER_ID, "left_semi")
    names = names.withColumns(
        {
            "letters": deletion_hashes(col("name_key")),
            "words": expr("array_distinct(transform(words, word -> xxhash64(word)))"),
        }
    ).withColumn(
        "all_words", expr("aggregate(words, 0L, (mixed, word) -> mixed ^ word)")
    )

    def build_key(scope: str, hash_expr: str, is_anchor: str) -> str:
        return f"struct(concat({scope}, '/', hex({hash_expr})) AS shared, {is_anchor} AS vouches)"

    match_keys_expr = f"""inline(concat(
        transform(letters, (rest, i) -> {build_key(CUSTOMER_ID, "rest", "i = size(letters) - 1")}),
        transform(letters, rest -> {build_key("document", "rest", "true")}),
        array({build_key(CUSTOMER_ID, "all_words", "true")}, {build_key("document", "all_words", "true")}),
        transform(if(size(words) > 2, words, array()),
                  word -> {build_key("document", "all_words ^ word", "false")})
    ))"""
    node_keys = stage(names.selectExpr("node", match_keys_expr))
    hubs = node_keys.filter("vouches").groupBy("shared").agg(expr("min(node) AS hub"))
    return splittable_join(node_keys, hubs, "shared").select("node", "hub")


def _link_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Link each ``node`` to the minimum node with the same ``shared`` key."""
    hubs = (
        node_keys.groupBy("shared")
        .agg(expr("min(node) AS hub"), expr("max(node) AS rim"))
        .filter("hub < rim")
    )
    return salted_join(node_keys, stage(hubs), "shared").select("node", "hub")


def _hash_key(*cols: Column | str) -> Column:
    return digest(to_json(struct(*cols)))
