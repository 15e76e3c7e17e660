"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. Every stage accepts an empty table, and texts are never truncated.

Python workers are reused across stages and retain the memory allocated for their largest batch.
Stages that use them therefore cap the session's Arrow batch size at 1 MiB, unless it is already
set. The setting is not restored, because results are evaluated lazily. It does not affect output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from tarjetero.folders import delete_temp_folder, create_run_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.bpe import Tokenizer, encode_texts
from tarjetero.llm.line_dedup import drop_repeated_lines
from tarjetero.llm.mixing import mix_sources
from tarjetero.llm.plans import (
    VOCABULARY_FILE,
    get_mixing_levels,
    read_corpus_table,
    read_training_labels,
)
from tarjetero.llm.simhash import keep_representatives, find_simhash_duplicates
from tarjetero.llm.toxicity import fit_toxicity, score_toxicity

# Fraction of the cleaned tokens to sample for the mixture.
MIX_TOKEN_FRACTION = 0.8

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, scoring each row on its text alone.

    The model is fitted on the corpus's labelled documents, so scoring is consistent across
    batches. Null and empty texts are kept.
    """
    _limit_arrow_batch_size(spark)
    corpus = read_corpus_table(spark, sf_dir, "documents")
    scored_df = score_toxicity(
        _alias_extra_columns(docs),
        fit_toxicity(corpus, read_training_labels(spark, sf_dir)),
    )
    return _restore_columns(scored_df.filter("predicted = 0"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping them in the last one.

    Every row is kept, even if all its lines are removed, and ``n_chars`` is recomputed. Null texts
    stay null, and rows with the same id count as one document.
    """
    _limit_arrow_batch_size(spark)
    deduped_df = drop_repeated_lines(_alias_extra_columns(docs), keep="last")
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("bigint"),
    }
    return _restore_columns(deduped_df.withColumns(updated_columns), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Blank texts form one cluster."""
    _limit_arrow_batch_size(spark)
    clustered_df = find_simhash_duplicates(
        _alias_extra_columns(docs), shingle_words=4, max_distance=4
    )
    return _restore_columns(keep_representatives(clustered_df), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``MIX_TOKEN_FRACTION`` of the tokens at the target weights, without replacement.

    A null language or source forms its own group, and identical rows are sampled together.
    """
    mixture = mix_sources(
        _alias_extra_columns(docs),
        get_mixing_levels(),
        share=MIX_TOKEN_FRACTION,
        max_epochs=1,
    )
    return _restore_columns(mixture.documents, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether the round trip is lossless. Null is treated as empty."""
    _limit_arrow_batch_size(spark)
    encoded_df = encode_texts(
        docs, Tokenizer.from_file(VOCABULARY_FILE), round_trip=True
    )
    lossless = expr("decoded_text = coalesce(text, '') AS lossless")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", lossless
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixture", mix),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = None
    for name, transform in STAGES:
        previous_folder = folder
        folder = create_run_folder(spark, name)
        docs = stage(transform(spark, docs, sf_dir), folder)
        if previous_folder:
            delete_temp_folder(spark, previous_folder)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "1m")


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Prefix extra columns to avoid collisions with operator output columns."""
    return docs.toDF(
        *(
            name if name in _DOCUMENT_COLUMNS else f"extra {name}"
            for name in docs.columns
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from an operator's result and restore their original names."""
    return result_df.select(*map(column, _alias_extra_columns(docs).columns)).toDF(
        *docs.columns
    )
