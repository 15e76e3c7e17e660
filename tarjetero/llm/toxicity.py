"""Toxicity scoring by exact k-nearest-neighbour search over TF-IDF vectors.

Abusive language is usually a small part of a text, so cosine similarity over all words would match
on topic instead. The vocabulary is therefore learned from the labels and limited to the words and
stems that indicate toxicity. One extra term, the empty stem, matches every word, so vectors also
encode the density of those terms. The nearest examples vote with inverse-distance weights, and a
logistic calibration fitted to leave-one-out votes converts the vote to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.arrays import (
    TokenizedTexts,
    hash_texts,
    list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    compute_spanning_edges,
    struct_array,
    slice_text_batches,
)
from tarjetero.llm.block_max import BlockMaxIndex, SparseMatrix
from tarjetero.llm.frames import bounded_sample, apply_text_kernel, with_struct_fields
from tarjetero.operators.combine import lookup_join, splittable_join, union_all

_STEM_LENGTHS = (0, 4, 5)
_ANY_WORD, _ANY_WORD_IDF = "*", 0.5
# Z-score for the Wilson lower bound on a term's toxic rate.
_WILSON_Z = 4.0
# Minimum ratio of a term's frequency in toxic examples to its frequency in clean ones.
_MIN_LIFT = 4
# Examples with the same label are near-duplicates at or above this bigram Jaccard similarity.
_NEAR_DUPLICATE_THRESHOLD = 0.7
# Number of LSH bands, and values per band, in the MinHash sketches that estimate the similarity.
_BANDS, _BAND_VALUES = 32, 4
# Added to each distance so that an exact match does not decide the vote on its own.
_DISTANCE_SMOOTHING = 0.02
# Weight of a clean pseudo-neighbour, which shrinks the vote when all neighbours are distant.
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and calibration coefficients, bounded in size by ``fit_toxicity``.

    The first vocabulary entry is the empty stem.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    example_labels: np.ndarray
    neighbors: int
    curve: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, prediction, nearest examples and matched terms for each text."""
        vectors = tf_idf(count_terms(texts, self.vocabulary)[0], self.idf)
        toxic_matches = vectors.take(vectors.column > 0)
        nearest = self.index.nearest(
            _select_rows(vectors, toxic_matches.row), self.neighbors
        )
        score = _logistic(
            _compute_weighted_votes(nearest, self.example_labels, len(texts)),
            self.curve,
        )
        evidence = struct_array(
            doc_id=self.example_ids.take(nearest.column),
            toxic=self.example_labels[nearest.column],
            cosine=nearest.value,
        )
        terms = self.vocabulary.take(toxic_matches.column)
        return struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            evidence=list_array(
                np.bincount(nearest.row, minlength=len(texts)), evidence
            ),
            terms=list_array(
                np.bincount(toxic_matches.row, minlength=len(texts)), terms
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbors: int = 9,
    examples_per_label: int = 10_000,
    max_terms: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on documents labelled toxic (1) or clean (0), joined to ``labels`` by integer id.

    Training uses a hash sample of at most ``examples_per_label`` documents per label and a
    vocabulary of at most ``max_terms`` terms. These limits bound the data collected to the driver
    and sent to tasks. Calibration corrects for sampling, so scores reflect the full class balance.

    Null ids, null texts and other label values are ignored. An id with both labels is treated as
    toxic, and an id with several texts uses the lexicographically greatest. Identical texts are
    deduplicated, and near-duplicates count once during vocabulary selection. If there are no toxic
    examples, every score is below 0.5.
    """
    join_key = column(id_column).cast("bigint").alias("id")
    texts_df = docs.select(join_key, make_valid_utf8(column(text_column)).alias("text"))
    labels_df = labels.select(join_key, column(label_column).cast("int").alias("toxic"))
    labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )

    with scratch_folder(docs.sparkSession) as scratch_dir:
        labels_df = stage(
            splittable_join(labels_df, texts_df.select("id"), "id", "left_semi"),
            scratch_dir,
        )
        label_counts = {0: 0, 1: 0} | dict(labels_df.groupBy("toxic").count().collect())
        sample_hash = xxhash64("id")
        sampled_labels_df = union_all(
            bounded_sample(
                labels_df.filter(f"toxic = {label}"),
                sample_hash,
                examples_per_label,
                total,
            )
            for label, total in label_counts.items()
        )
        sample_df = stage(
            _deduplicate_examples(texts_df.join(broadcast(sampled_labels_df), "id")),
            scratch_dir,
        )
        sketch = apply_text_kernel(
            _compute_minhash_sketches, "ARRAY<INT>", col("text")
        ).alias("sketch")
        examples = sample_df.select("id", "toxic", sketch).toArrow().sort_by("id")
        ids = examples["id"].to_numpy()
        toxic = examples["toxic"].to_numpy()
        counts_df = stage(_count_example_terms(sample_df), scratch_dir)
        terms_df = _select_vocabulary(
            *_merge_near_duplicates(counts_df, examples), max_terms, scratch_dir
        )
        term_counts = (
            lookup_join(counts_df, terms_df, "term")
            .select("id", "term", "count")
            .toArrow()
        )

    vocabulary = pc.unique(
        pa.chunked_array([[_ANY_WORD], *term_counts["term"].chunks])
    ).sort()
    term_counts = term_counts.sort_by([("id", "ascending"), ("term", "ascending")])
    example_idx = np.searchsorted(ids, term_counts["id"].to_numpy())
    term_idx = pc.index_in(term_counts["term"], vocabulary).to_numpy()
    idf = 1 + np.log(
        (1 + len(ids)) / (1 + np.bincount(term_idx, minlength=len(vocabulary)))
    )
    idf[0] = _ANY_WORD_IDF
    vectors = tf_idf(
        SparseMatrix(example_idx, term_idx, term_counts["count"].to_numpy()), idf
    )
    # Examples with only the empty stem share one vector and ties go to the lowest id, so index just the first few.
    matched_rows = example_idx[term_idx > 0]
    unmatched_rows = np.setdiff1d(example_idx, matched_rows)[:neighbors]
    index = BlockMaxIndex(
        _select_rows(vectors, np.append(matched_rows, unmatched_rows)), len(vocabulary)
    )

    nearest = index.nearest(_select_rows(vectors, matched_rows), neighbors + 1)
    votes = _compute_weighted_votes(
        nearest.take(nearest.row != nearest.column).best(neighbors), toxic, len(ids)
    )
    coefficients = _fit_calibration(
        votes, toxic, np.array([label_counts[0], label_counts[1]])
    )
    return ToxicityModel(
        vocabulary, idf, index, pa.array(ids), toxic, neighbors, coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label that is 1 when score >= 0.5.

    Also adds ``evidence`` (the nearest examples with their label and cosine similarity, ties broken
    by lowest id) and the matched vocabulary ``terms``. Existing columns with these names are replaced.

    Each row is scored independently on its full text, so duplicate rows are preserved and empty
    input gives empty output. A text with no toxic terms, including a null or empty one, has no
    evidence and gets the same calibrated score as the training examples with no toxic terms.
    """
    fields = (
        "score DOUBLE, predicted INT, "
        "evidence ARRAY<STRUCT<doc_id BIGINT, toxic INT, cosine DOUBLE>>, terms ARRAY<STRING>"
    )
    text = make_valid_utf8(column(text_column))
    return with_struct_fields(docs, docs, apply_text_kernel(model.score, fields, text))


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return a document-term count matrix and its vocabulary, which is inferred if not given.

    Terms are lowercase runs of letters and digits, plus their prefix stems such as ``stup*``.
    """
    words = TokenizedTexts.of(texts)
    unique_words, word_idx = words.distinct()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(unique_words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = parts.flatten()
    parent_idx = get_parent_indices(parts.value_lengths().to_numpy())
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(lengths > 0)]
    parent_chunks = [parent_idx[lengths > 0]]
    for stem_length in _STEM_LENGTHS:
        long_enough = lengths >= max(stem_length, 1)
        terms.append(
            pc.utf8_replace_slice(tokens.filter(long_enough), stem_length, 2**31, "*")
        )
        parent_chunks.append(parent_idx[long_enough])
    terms = pa.concat_arrays(terms)
    parent_idx = np.concatenate(parent_chunks)

    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    term_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_idx, parent_idx = term_idx[term_idx >= 0], parent_idx[term_idx >= 0]
    terms_per_word = np.bincount(parent_idx, minlength=len(unique_words))
    positions = concat_ranges(
        lengths_to_offsets(terms_per_word)[word_idx], terms_per_word[word_idx]
    )
    text_idx = np.repeat(get_parent_indices(words.counts), terms_per_word[word_idx])
    cells, counts = np.unique(
        text_idx << 32 | term_idx[np.argsort(parent_idx)][positions], return_counts=True
    )
    return SparseMatrix(cells >> 32, cells & 0xFFFFFFFF, counts), vocabulary


def tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    """Weight counts as ``sqrt(count) * idf`` and L2-normalize each row."""
    weights = np.sqrt(counts.value) * idf[counts.column]
    norms = np.sqrt(np.bincount(counts.row, weights**2))
    return SparseMatrix(counts.row, counts.column, weights / norms[counts.row])


def _select_rows(matrix: SparseMatrix, rows: np.ndarray) -> SparseMatrix:
    return matrix.take(np.isin(matrix.row, rows))


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate by id and then by text, so duplicates do not count as independent evidence."""
    by_id_df = (
        labelled_df.dropna().groupBy("id", "toxic").agg(expr("max(text) AS text"))
    )
    return by_id_df.groupBy("text").agg(
        expr("min(id) AS id"), expr("min_by(toxic, id) AS toxic")
    )


def _compute_minhash_sketches(texts: pa.Array) -> pa.ListArray:
    """Return the MinHash sketch of each text's lowercase word bigrams."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    unique_words, word_idx = words.distinct()
    hashes = hash_texts(unique_words)[word_idx]
    non_empty = words.counts > 0
    starts = words.first[:-1][non_empty]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[starts] = 0
    bigram_hashes = 3 * prev_hashes + hashes
    multipliers = hash_texts(pa.array(map(str, range(_BANDS * _BAND_VALUES)))) | 1
    min_hashes = np.zeros((len(texts), len(multipliers)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            bigram_hashes * multiplier, starts
        )
    return list_array(
        np.full(len(texts), len(multipliers)), min_hashes.astype(np.int32).ravel()
    )


def _merge_near_duplicates(
    counts_df: DataFrame, examples: pa.Table
) -> tuple[DataFrame, float]:
    """Merge each cluster of near-duplicates into one example with the union of their terms.

    Otherwise every word of a heavily duplicated toxic text would appear to indicate toxicity.
    Returns the term counts and the toxic base rate after merging.
    """
    ids = examples["id"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    sketches = (
        pc.list_flatten(examples["sketch"])
        .to_numpy()
        .reshape(-1, _BANDS * _BAND_VALUES)
    )
    edges = []
    for band in np.hsplit(sketches, _BANDS):
        keys = np.column_stack([toxic, band])
        _, first_idx, bucket = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        is_similar = (sketches == sketches[first_idx[bucket]]).mean(
            axis=1
        ) >= _NEAR_DUPLICATE_THRESHOLD
        edges.append(np.stack([ids, ids[first_idx[bucket]]])[:, is_similar])
    duplicate_ids, root_ids = compute_spanning_edges(np.hstack(edges))

    members = np.unique(
        np.hstack([[duplicate_ids, root_ids], [root_ids, root_ids]]), axis=1
    )
    clusters_df = broadcast(
        counts_df.sparkSession.createDataFrame(pa.table([*members], ["id", "root"]))
    )
    merged_df = (
        counts_df.join(clusters_df, "id")
        .groupBy("root", "toxic", "term")
        .agg(F.max("count"))
    )
    deduplicated_df = counts_df.join(clusters_df, "id", "left_anti").union(merged_df)
    labels = toxic[~np.isin(ids, duplicate_ids)]
    return deduplicated_df, int(labels.sum()) / max(len(labels), 1)


def _count_example_terms(examples_df: DataFrame) -> DataFrame:
    """Return one row per example and term, with the term's count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts, vocabulary = count_terms(batch["text"])
            rows = batch.select(["id", "toxic"]).take(counts.row)
            rows = rows.append_column("term", vocabulary.take(counts.column))
            yield rows.append_column("count", pa.array(counts.value))

    return examples_df.mapInArrow(
        count_partition, "id BIGINT, toxic INT, term STRING, count BIGINT"
    )


def _select_vocabulary(
    counts_df: DataFrame, base_rate: float, max_terms: int, scratch_dir: str
) -> DataFrame:
    """Select the terms that best indicate toxicity, plus the empty stem.

    A term's strength is the Wilson lower bound on the toxic rate of examples containing it at least
    once or at least twice, whichever is higher, and must exceed the base rate. The threshold is not
    relative to other terms, because rare languages and kinds of abuse have fewer examples and score lower.
    """

    def term_strength(min_count: int) -> Column:
        z = _WILSON_Z
        total = expr(f"count_if(count >= {min_count})")
        toxic = expr(f"count_if(count >= {min_count} AND toxic = 1)")
        margin = z * sqrt(try_divide(toxic * (total - toxic), total) + z**2 / 4)
        exceeds_min_lift = (
            toxic * (1 - base_rate) > (total - toxic) * _MIN_LIFT * base_rate
        )
        return when(exceeds_min_lift, (toxic + z**2 / 2 - margin) / (total + z**2))

    strengths_df = (
        counts_df.groupBy("term")
        .agg(greatest(term_strength(1), term_strength(2)).alias("strength"))
        .filter((col("strength") > base_rate) & (col("term") != _ANY_WORD))
    )
    top_terms_df = stage(
        strengths_df.orderBy(desc("strength"), "term").limit(max_terms - 1), scratch_dir
    )
    return top_terms_df.select("term").union(
        counts_df.sparkSession.range(1).select(lit(_ANY_WORD))
    )


def _compute_weighted_votes(
    nearest: SparseMatrix, labels: np.ndarray, texts: int
) -> np.ndarray:
    """Return the toxic fraction of each text's neighbours, weighted by similarity / distance."""
    weights = nearest.value / (1 - nearest.value + _DISTANCE_SMOOTHING)
    toxic_weight = np.bincount(nearest.row, weights * labels[nearest.column], texts)
    return toxic_weight / (np.bincount(nearest.row, weights, texts) + _PRIOR_WEIGHT)


def _logistic(votes: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((coefficients[0] + coefficients[1] * votes) / 2)


def _fit_calibration(
    votes: np.ndarray, labels: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope of a logistic regression on the votes using Newton's method.

    Examples are reweighted to the class balance in ``label_counts``. Two pseudo-examples, a clean one
    with vote 0 and a toxic one with vote 1, keep the coefficients finite under perfect separation.
    """
    sample_counts = np.bincount(labels, minlength=2)
    weights = (
        label_counts
        / max(label_counts.sum(), 1)
        * len(labels)
        / np.maximum(sample_counts, 1)
    )[labels]
    votes = np.append(votes, [0, 1])
    weights = np.append(weights, [1, 1])
    targets = np.append(labels, [0.1, 0.9])
    features = np.stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    while True:
        probs = _logistic(votes, coefficients)
        hessian = (features * weights * probs * (1 - probs)) @ features.T
        step = np.linalg.solve(hessian, features @ (weights * (targets - probs)))
        coefficients += step / (1 + np.abs(step).sum() / 2)
        if np.abs(step).max() < 1e-8:
            return coefficients
