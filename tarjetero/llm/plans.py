"""Predefined jobs over the corpus tables ``documents``, ``labels`` and ``embeddings``.

Each job takes ``(spark, data_dir)``. When an operator returns full texts or token lists, the job
outputs their digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

from tarjetero.llm.bpe import Tokenizer, encode_texts
from tarjetero.llm.embedding_dedup import find_embedding_duplicates
from tarjetero.llm.line_dedup import drop_repeated_lines
from tarjetero.llm.mixing import MixingLevel, mix_sources
from tarjetero.llm.neighbors import find_nearest_neighbors
from tarjetero.llm.pii import pseudonymize
from tarjetero.llm.sharding import assign_shards
from tarjetero.llm.simhash import find_simhash_duplicates
from tarjetero.llm.substring_dedup import remove_repeated_passages
from tarjetero.llm.toxicity import fit_toxicity, score_toxicity
from tarjetero.sources.tables import get_table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_SECRET_CONF_KEY = "spark.tarjetero.pseudonym.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def get_mixing_levels() -> list[MixingLevel]:
    """Return the domain, language and source hierarchy with its target weights.

    Documents have no domain column, so sources are mapped to domains here. Within a domain and
    language, all sources are weighted equally regardless of size.
    """
    domain = (
        when(col("source").isin("src1", "src2", "src3", "src4"), "books")
        .when(col("source").isin("src5", "src6", "src7", "src8", "src9"), "news")
        .otherwise("web")
    )
    return [
        MixingLevel(domain, {"web": 0.5, "news": 0.25, "books": 0.25}),
        MixingLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05
        ),
        MixingLevel("source"),
    ]


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a corpus-sized token budget at the target weights, upsampling small sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = mix_sources(
        docs, get_mixing_levels(), share=share, max_epochs=max_epochs, seed=seed
    )
    return mixture.documents.select("doc_id", "lang", "source", "epoch", "n_tokens")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings connected by a cosine similarity of at least 0.98."""
    clustered = find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98
    )
    return clustered.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "evidence", "terms")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """BPE-encode and decode every document, returning digests of the tokens and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, Tokenizer.from_file(vocabulary), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _sha256_hex(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256_hex(col("decoded_text")).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them in the last one."""
    deduplicated = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), keep="last"
    )
    digest = _sha256_hex(col("kept_text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms.

    The key is read from ``spark.tarjetero.pseudonym.secret``. If it is unset, the job warns and
    falls back to a publicly known trial key, which lets anyone reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF_KEY} is not set, so a public key is used",
            stacklevel=2,
        )
    masked = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), key or "trial key"
    )
    return masked.selectExpr(
        "doc_id",
        "masked_text AS text",
        "bigint(size(findings)) AS n_replaced",
        "findings",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Bin-pack documents into shards of nearly equal byte size, co-locating identical texts.

    A document's size is its text length in bytes plus a separator. Null text is treated as empty.
    The sharding strategy (``law``) is ``bytes``, under which a row has no fixed ``grown_shard``.
    """
    text = coalesce("text", lit(""))
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(_sha256_hex(text)).alias("digest"),
    )
    strategy = expr("'bytes' AS law")
    grown_shard = expr("int(NULL) AS grown_shard")
    sharded = assign_shards(doc_sizes, "size", "digest", shards=shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    normalized = trim(regexp_replace("kept_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256_hex(normalized).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by SimHash fingerprints within a Hamming distance of four."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_simhash_duplicates(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "kept",
    )


def _sha256_hex(text: Column) -> Column:
    """Return the hex SHA-256 digest of a text column, treating null as empty."""
    return sha2(coalesce(text, lit("")), 256)
