"""Test block-max search against dense cosine similarity, and toxicity scores on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tarjetero.llm import plans
from tarjetero.llm.block_max import BlockMaxIndex, SparseMatrix
from tarjetero.llm.toxicity import count_terms, fit_toxicity, score_toxicity, tf_idf
from tarjetero.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, data_dir, read_stored_rows

# Nonsense words used as placeholders for abusive terms.
INSULTS = ("blorgh", "snurfle", "grimple", "zonkard")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, toxic INT")


def random_vectors(rng, n_rows, n_terms):
    counts = rng.poisson(2 / np.arange(1, n_terms + 1), (n_rows, n_terms))
    vectors = tf_idf(
        SparseMatrix(*np.nonzero(counts), counts[counts > 0]),
        np.log(2 + np.arange(n_terms)),
    )
    dense = np.zeros(counts.shape)
    dense[vectors.row, vectors.column] = vectors.value
    return vectors, dense


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    insults_per_doc = [
        rng.sample(INSULTS, rng.randint(1, 3)) if n % 5 == 0 else [] for n in range(600)
    ]
    rows = [
        (n, " ".join([generate_text(rng, 60, 900), *words]))
        for n, words in enumerate(insults_per_doc)
    ]
    labels = [
        (doc_id, int(bool(words))) for doc_id, words in enumerate(insults_per_doc)
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (900, 1), (901, 1)]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (900, None)])
    return docs, make_labels_df(spark, labels + edge_case_labels)


@pytest.mark.parametrize("terms, block_size", [(3, 4), (60, 8), (60, 1000)])
def test_block_max_index_finds_exact_nearest_neighbors(terms, block_size):
    rng = np.random.default_rng(terms)
    (examples, dense_examples), (queries, dense_queries) = (
        random_vectors(rng, n, terms) for n in (700, 150)
    )
    neighbors = BlockMaxIndex(examples, terms, block_size).nearest(queries, 5)
    similarities = sum(
        np.outer(dense_queries[:, term], dense_examples[:, term])
        for term in range(terms)
    )
    for query, row in enumerate(similarities):
        top_k = [
            example
            for example in np.argsort(-row, kind="stable")[:5]
            if row[example] > 0
        ]
        assert neighbors.column[neighbors.row == query].tolist() == top_k
        assert neighbors.value[neighbors.row == query] == pytest.approx(row[top_k])


def test_terms_include_words_and_stems():
    counts, vocabulary = count_terms(pa.array([None, "ÉCOLE, écoles!!\nan-an"]))
    assert set(counts.row) == {1}
    term_counts = dict(zip(vocabulary.take(counts.column).to_pylist(), counts.value))
    assert term_counts == {
        "école": 1,
        "écoles": 1,
        "écol*": 2,
        "école*": 2,
        "an": 2,
        "*": 4,
    }


def test_edge_case_rows_are_scored_with_evidence(spark, labelled):
    model = fit_toxicity(*labelled)
    clean = [*EDGE_CASE_TEXTS, "w1 w2 w3", "w1 w2 w3"]
    toxic = [
        "BLORGH!",
        generate_text(random.Random(9), 900_000, 900) + " snurfle" * 15_000,
    ]
    scored = score_toxicity(
        documents(spark, [(None, text) for text in clean + toxic]), model
    )
    rows = scored.collect()
    assert len(rows) == len(clean + toxic)
    for row in rows:
        if row.text in toxic:
            assert (
                row.predicted == 1 and 0.9 < row.score <= 1 and len(row.evidence) == 9
            )
            assert all(
                example.toxic and example.doc_id % 5 == 0 for example in row.evidence
            )
        else:
            assert row.predicted == 0 and 0 <= row.score < 0.1 and row.evidence == []


def test_model_learns_language_with_five_percent_of_toxic_labels(spark):
    rng = random.Random(10)

    # A synthetic second language with a single made-up insult.
    def generate_rare_language_text(toxic):
        return generate_text(rng, 60, 900).replace("w", "é") + " vrakouille" * toxic

    examples = [
        (generate_text(rng, 60, 900) + " blorgh" * toxic, toxic)
        for toxic in [1, 0, 0, 0, 0] * 380
    ]
    examples += [
        (generate_rare_language_text(toxic), toxic) for toxic in [1, 0, 0, 0, 0] * 20
    ]
    texts, labels = zip(*examples)
    model = fit_toxicity(
        documents(spark, enumerate(texts)), make_labels_df(spark, [*enumerate(labels)])
    )
    texts, labels = zip(
        *examples[-100:],
        *((generate_rare_language_text(toxic), toxic) for toxic in [1, 0] * 20),
    )
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows(scored.select("doc_id", "predicted"), [*enumerate(labels)])


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    rng = random.Random(11)
    labels = [1, 0, 0, 0, 0] * 60
    texts = [generate_text(rng, 60, 900) + " blorgh" * toxic for toxic in labels]
    shared_text = generate_text(rng, 60, 900).replace("w", "c")
    texts += [f"{shared_text} blorgh n{i}" for i in range(40)]
    labels_df = make_labels_df(spark, [*enumerate(labels + [1] * 40 + [0, 0])])
    model = fit_toxicity(documents(spark, enumerate([*texts, "", " "])), labels_df)
    assert model.vocabulary.to_pylist() == ["*", "blor*", "blorg*", "blorgh"]
    assert len(model.example_ids) == 342


def test_model_respects_example_and_vocabulary_limits(labelled):
    model = fit_toxicity(*labelled, examples_per_label=50, max_terms=4)
    assert len(model.example_ids) <= 100 and 0 < len(model.vocabulary) <= 4


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    docs = with_clashing_columns(
        documents(spark, [(1, "a"), (2, None)]), "score", "toxic"
    )
    scored = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, marks)))
    assert_rows(scored.select("predicted"), [(0,), (0,)])
    assert_extra_columns_preserved(scored)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    corpus_dir = data_dir("sf0.1")
    scored = {
        row.doc_id: row for row in plans.toxicity_scores(spark, corpus_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = read_stored_rows(corpus_dir, "labels")
    held_out = [
        (scored[doc_id], toxic)
        for doc_id, _, toxic in labels
        if scored[doc_id].held_out
    ]
    # 5% of the toxic labels are on scrambled text that has no abusive word left.
    assert np.mean([row.predicted for row, toxic in held_out if toxic]) > 0.9
    assert (
        np.mean([row.predicted for row, toxic in held_out if toxic and row.terms])
        > 0.95
    )
    assert np.mean([row.predicted for row, toxic in held_out if not toxic]) < 0.005
    assert np.mean([(row.score - toxic) ** 2 for row, toxic in held_out]) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    docs = plans.read_corpus_table(spark, corpus, "documents")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(plans.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = plans.read_corpus_table(spark, corpus, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(
        plans.toxicity_scores(spark, str(tmp_path)),
        plans.toxicity_scores(spark, corpus),
    )
