"""Test the corpus pipeline stages individually and end to end."""

from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tarjetero.folders import stage
from tarjetero.llm.plans import read_corpus_table
from tarjetero.session import settings, create_small_df
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, split_words
from tests.support import assert_rows, collect_rows, read_stored_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(BATCH_BYTES)


def test_stage_limits_arrow_batch_size_unless_already_configured(spark, sample):
    docs = create_small_df(
        spark, [(1, "word " * 400, "en", "src1", 2000)] * 2000, SCHEMA
    ).coalesce(1)

    def measure_max_batch_bytes():
        corpus_pipeline.tokenize(spark, docs, sample)
        sizes = docs.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n BIGINT",
        )
        return sizes.agg(F.max("n")).first()[0]

    with settings(spark, {BATCH_BYTES: "2m"}):
        assert measure_max_batch_bytes() == pytest.approx(2 * 2**20, rel=0.05)
    assert measure_max_batch_bytes() == pytest.approx(2**20, rel=0.05)


def test_each_stage_processes_previous_stage_output(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    stage_outputs = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = stage(step(spark, docs, sample))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        stage_outputs.append(collect_rows(docs.select("doc_id", "text")))
    non_toxic, line_deduped, simhash_deduped, mixed = stage_outputs

    labels = read_stored_rows(sample, "labels")
    retained_by_id = dict(non_toxic)
    assert (
        mean(doc_id in retained_by_id for doc_id, _, toxic in labels if not toxic)
        > 0.995
    )
    # An eighth of these toxic labels are on scrambled text with no known abusive word left.
    assert mean(doc_id in retained_by_id for doc_id, _, toxic in labels if toxic) < 0.2
    assert_rows(
        line_deduped,
        [
            (row[0], row[-1])
            for row in test_line_dedup.brute_force_line_dedup(non_toxic)
        ],
    )
    representative_ids = {
        component
        for *_, component in test_simhash.brute_force_simhash_groups(line_deduped)
    }
    assert_rows(
        simhash_deduped, [row for row in line_deduped if row[0] in representative_ids]
    )
    input_tokens, sampled_tokens = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (simhash_deduped, mixed)
    )
    assert len(set(mixed)) == len(mixed) and set(mixed) < set(simhash_deduped)
    assert sampled_tokens / input_tokens == pytest.approx(
        corpus_pipeline.MIX_TOKEN_FRACTION, abs=0.03
    )

    encoded = corpus_pipeline.run(spark, sample)
    assert_rows(
        encoded.select("doc_id", "lossless"), [(doc_id, True) for doc_id, _ in mixed]
    )


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, sample, name, step
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a line that is long enough to count\n" * 30_000,
        *"abcdefghij",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[6], (None, "no id", "en", "src1", 5), (None, None, None, None, None)]
    output_columns = (
        "score",
        "predicted",
        "kept",
        "kept_text",
        "fingerprint",
        "epoch",
        "n_tokens",
    )
    docs = with_clashing_columns(create_small_df(spark, rows, SCHEMA), *output_columns)

    result = step(spark, docs, sample)
    if step is corpus_pipeline.tokenize:
        assert_rows(
            result.select("doc_id", "lossless"), [(row[0], True) for row in rows]
        )
    else:
        assert result.columns == docs.columns
        assert set(collect_rows(result.select(*output_columns))) == {
            ("mine",) * len(output_columns)
        }
        assert set(collect_rows(result.select("doc_id", "text"))) <= {
            row[:2] for row in rows
        }
    assert step(spark, docs.filter(lit(False)), sample).collect() == []
