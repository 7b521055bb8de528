"""Score document quality with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented by hashed word features, hashed word-shape features and repetition counts,
weighted by inverse document frequency (IDF) over the whole corpus. A truncated SVD of the labelled
vectors defines the latent space. The labelled vectors are broadcast, and every document is compared
against all of them in an exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    as_bytes,
    iter_chunks,
    hash_strings,
    map_texts,
    broadcast_with_class,
    split_words,
)
from orderloom.llm.rows import limit_distinct_examples, sample_labelled_docs

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 9

WORD_FEATURES = 1536
SHAPE_FEATURES = 510
# One feature counts consecutive duplicate words; the other counts repeated bigrams.
REPETITION_FEATURES = 2
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES + REPETITION_FEATURES

# Word shapes collapse each run of these character classes to one symbol and keep other characters.
SHAPE_REPLACEMENTS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}

# Number of cosine similarities a task holds in memory at a time.
BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class NeighbourModel:
    """k-NN quality model based on cosine similarity.

    `projection` maps term vectors to the latent space, and `vectors` holds the L2-normalized
    embeddings of the training examples.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(term_vectors(texts) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = self.embed(texts)
        block_size = max(BLOCK_CELLS // len(self.labels), 1)
        blocks = (
            embeddings[start : start + block_size]
            for start in range(0, len(texts), block_size)
        )
        return np.concatenate([self._vote(block @ self.vectors.T) for block in blocks])

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        row_indices, neighbour_indices = np.nonzero(
            (similarities >= kth_similarity) & (similarities > 0)
        )
        weights = similarities[row_indices, neighbour_indices]
        total_weight = np.bincount(row_indices, weights, len(similarities))
        positive_weight = np.bincount(
            row_indices, weights * self.labels[neighbour_indices], len(similarities)
        )
        prior = np.full(len(similarities), self.labels.mean(dtype=float))
        return np.divide(
            positive_weight, total_weight, out=prior, where=total_weight > 0
        )


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> NeighbourModel:
    """Fit a k-NN model to the `quality` column of `labels`, using up to `max_examples` documents.

    Examples are sampled by id hash. The limit bounds the model size regardless of corpus size.
    """

    def serialize_term_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(
            [vector.tobytes() for vector in term_vectors(texts).astype("<f2")]
        )

    terms = map_texts(
        F.make_valid_utf8("text"), serialize_term_vectors, "binary"
    ).alias("terms")
    sample_df = sample_labelled_docs(docs, labels, max_examples).select(
        "doc_id", "label", terms
    )
    examples = limit_distinct_examples(sample_df, max_examples).toArrow()
    idf = _compute_idf(docs)
    vectors = np.frombuffer(b"".join(as_bytes(examples["terms"])), "<f2").reshape(
        -1, NUM_FEATURES
    )
    tfidf = _l2_normalize(vectors * idf)
    basis = _top_singular_vectors(tfidf, dimensions)
    train_labels = examples["label"].to_numpy().astype(np.float32)
    return NeighbourModel(
        idf[:, None] * basis, _l2_normalize(tfidf @ basis), train_labels, neighbours
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the cosine-weighted mean label of its neighbours.

    The score depends only on the text. All neighbours tied at rank k are included. A text with no
    similar examples, such as an empty one, gets the mean label, or 0.5 if the model has no examples.
    """
    broadcast_model = broadcast_with_class(docs.sparkSession, model)
    text = F.make_valid_utf8("text")
    score = map_texts(
        text, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.select("doc_id", score.alias("score"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalized vector of square-rooted term counts for each text."""
    words, vocabulary = split_words(texts)
    shapes = vocabulary
    for pattern, replacement in SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_buckets = hash_strings(pc.utf8_lower(vocabulary)) % WORD_FEATURES
    shape_buckets = hash_strings(shapes) % SHAPE_FEATURES + WORD_FEATURES
    doc_indices, word_ids = words.owners, words.values.astype(np.int64)
    counts = sum(
        np.bincount(
            doc_indices * NUM_FEATURES + buckets.astype(np.int64)[word_ids],
            minlength=len(texts) * NUM_FEATURES,
        )
        for buckets in (word_buckets, shape_buckets)
    ).reshape(-1, NUM_FEATURES)

    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    doc_indices, first_ids, second_ids = (
        doc_indices[bigram_starts],
        word_ids[bigram_starts],
        word_ids[bigram_starts + 1],
    )
    bigram_keys = np.sort(
        (first_ids * len(vocabulary) + second_ids) * len(texts) + doc_indices
    )
    duplicate_keys = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]]
    counts[:, -2] = np.bincount(
        doc_indices[first_ids == second_ids], minlength=len(texts)
    )
    counts[:, -1] = np.bincount(duplicate_keys % len(texts), minlength=len(texts))
    return _l2_normalize(np.sqrt(counts, dtype=np.float32))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(NUM_FEATURES, np.int64)
        doc_count = 0
        for batch in iter_chunks(batches):
            doc_freq += np.count_nonzero(term_vectors(batch["text"]), axis=0)
            doc_count += len(batch)
        columns = {
            "slot": np.arange(NUM_FEATURES),
            "holding": doc_freq,
            "total": np.full(NUM_FEATURES, doc_count),
        }
        yield pa.record_batch(columns)

    weights_df = (
        docs.select(F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_doc_frequencies, "slot long, holding long, total long")
        .groupBy("slot")
        .agg(1 + F.ln((F.sum("total") + 1) / (F.sum("holding") + 1)))
    )
    idf = np.ones(NUM_FEATURES, np.float32)
    for feature_index, weight in weights_df.collect():
        idf[feature_index] = weight
    return idf


def _top_singular_vectors(matrix: np.ndarray, count: int) -> np.ndarray:
    """Return the top `count` right singular vectors as columns, using seeded subspace iteration."""
    subspace = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, count + 16), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    projected = matrix @ subspace
    return subspace @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, -count:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
