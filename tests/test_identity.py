"""Test connected components and master records. All personal data is synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from tarjetero.operators.components import connected_components
from tarjetero.operators.identity import identify_people, build_master_records
from tarjetero.plans import customers
from tarjetero.session import settings, create_small_df
from tests.support import assert_rows, read_stored_rows, make_table_df

# Limit each batch to a few edges so components must be merged across iterations, not within a task.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize(
    "layout", [{}, SMALL_BATCH_CONF], ids=["together", "scattered"]
)
def test_connected_components_of_chain_star_and_random_graphs(spark, layout):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, node) for node in range(1000, 1200)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(260)),
        (5000, 5000),
    ]
    with settings(spark, layout):
        components_df = connected_components(
            create_small_df(spark, [*edges, (1, None)], "a BIGINT, b BIGINT")
        )
    assert_rows(components_df, find_component_roots(edges))


def test_assigns_one_person_id_per_person(spark):
    people = [
        [
            ("María José Peña", 1, "CC"),
            ("MARIA  JOSE PEÑA ", 1, "TI"),
            ("María José Pena", 1, "cc"),
            ("Mara José Peña", 1, "CE"),
            ("María Jsoé Peña", 1, "CC"),
            ("maría-josé peña", None, "CC"),
            (None, 1, "ti "),
        ],
        [("Comercial Sur", 1, "NIT"), ("", 1, "nit")],
        [(None, 1, "PA")],
        [("Mario Lopez", 4, "CC")],
        [("Maria Lopez", 4, "TI")],
        [
            ("Ana Maria Perez Gomez", 5, "CC"),
            ("Perez Gomez Ana Maria", 5, "CC"),
            ("Ana Perez Gomez", 5, "CC"),
        ],
        [("Luis Perez Gomez", 5, "CC")],
        [("Luis Mar", 2, "CC")],
        [("Luis Mar", 3, "CC")],
        [("Luis Mar", None, "CC")],
        [(None, None, "CC"), (None, None, "CC")],
        [(None, None, "CE")],
    ]
    resolved_df = identify_people(
        make_table_df(spark, "clientes", [row for records in people for row in records])
    )
    clusters = {}
    for row in resolved_df.collect():
        clusters.setdefault(row.person_id, Counter())[row[:3]] += 1
    assert len(clusters) == len(people)
    assert all(Counter(records) in clusters.values() for records in people)


def test_master_record_keeps_best_name_and_latest_card(spark):
    rows = [
        ("Luz  Peña", 1, "TI", "joven", "debito", "2015-01-01", "inativa"),
        ("LUZ PEÑA", 1, "CC ", None, "credito", "2022-05-01 00:00:00", "Açtiva"),
        ("Luz Pña", 1, "CE", "empresa", "prepago", "0", "Bloqueada"),
    ]
    master_df = build_master_records(
        make_table_df(spark, "clientes", [*rows, rows[0]])
    ).drop("person_id")
    expected = (
        1,
        "Luz Peña",
        "cc",
        "joven",
        "credito",
        "Activa",
        date(2015, 1, 1),
        4,
        3,
    )
    assert_rows(master_df, [expected])


def test_master_records_account_for_every_row_and_id(spark, folder):
    rows = read_stored_rows(folder, "clientes")
    master_records = customers.resolve_customer_identities(spark, folder).collect()
    assert sum(record.merged_rows for record in master_records) == len(rows)
    assert len({record.person_id for record in master_records}) == len(master_records)
    assert {record.identificacion for record in master_records} - {None} == {
        row[1] for row in rows
    } - {None}


def test_every_row_maps_to_its_master_record(spark, awkward):
    person_keys_df = customers.customer_person_keys(spark, awkward)
    assert_rows(person_keys_df.drop("person_id"), read_stored_rows(awkward, "clientes"))
    master_df = customers.resolve_customer_identities(spark, awkward)
    assert_rows(
        person_keys_df.groupBy("person_id").count(),
        master_df.select("person_id", "merged_rows"),
    )


def test_resolves_synthetic_identities_with_high_precision_and_recall(spark):
    rng, rows = random.Random(4), []
    given_name_pool = "Ana Luis Marta Pedro Sofía Diego Elena Jorge Mario María".split()
    surname_pool = "Pérez Gómez Rojas Vargas Muñoz Castro Ortiz Suárez".split()
    for customer_id in range(150):
        surnames = rng.sample(surname_pool, 2)
        names = rng.sample(given_name_pool, 4)
        # Two relatives share each ID. The clasificacion column holds the ground-truth label.
        for document_type, given_names in (("CC", names[:2]), ("TI", names[2:])):
            full_name = " ".join(given_names + surnames)
            variants = [
                full_name.upper(),
                full_name[:-2] + full_name[-1],
                full_name[:-1] + "x",
            ]
            variants += [
                " ".join(surnames + given_names),
                " ".join(given_names[:1] + surnames),
            ]
            for variant in (full_name, *rng.sample(variants, 2)):
                rows.append(
                    (
                        variant,
                        customer_id,
                        document_type,
                        f"{customer_id}{document_type}",
                    )
                )
    resolved_rows = identify_people(make_table_df(spark, "clientes", rows)).collect()

    def count_pairs(*columns):
        cluster_sizes = Counter(
            tuple(row[column] for column in columns) for row in resolved_rows
        )
        return sum(size * (size - 1) for size in cluster_sizes.values())

    true_positives = count_pairs("person_id", "clasificacion")
    assert (
        true_positives / count_pairs("person_id") >= 0.99
        and true_positives / count_pairs("clasificacion") >= 0.99
    )


def test_merges_misspelled_duplicates_with_originals(spark, sample):
    originals = [
        row for row in read_stored_rows(sample, "clientes") if row[0] and row[1]
    ]
    # Each duplicate drops a letter, uppercases the name and changes the document type.
    duplicates = [
        ((name[:3] + name[4:]).upper(), customer_id, "PA")
        for name, customer_id, *_ in originals
    ]
    baseline_count = build_master_records(
        make_table_df(spark, "clientes", originals)
    ).count()
    assert (
        build_master_records(
            make_table_df(spark, "clientes", originals + duplicates)
        ).count()
        == baseline_count
    )
    assert baseline_count > len({row[1] for row in originals})
