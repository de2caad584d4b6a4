"""Cluster an unlabeled corpus into topics, for use as a dimension in data mixing.

Each document is represented by the set of hash buckets of its words, weighted by inverse document frequency (IDF).
These vectors are clustered with spherical k-means (Dhillon and Modha, "Concept Decompositions for Large Sparse Text
Data Using Clustering", 2001). Every iteration uses all distinct vectors in the corpus. Only the per-topic sums are
collected to the driver, and they are integers, so the topics do not depend on partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.llm.terms import NORMALIZATION_TABLE
from vicinage.llm.texts import text_bytes, text_slices
from vicinage.session import checkpoint, cores

_BUCKET, _BUCKET_BITS = np.dtype("<u2"), 14
NUM_BUCKETS = 1 << _BUCKET_BITS

# Words are stemmed by truncating to their leading bytes, then bucketed with multiplicative hashing.
_STEM_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The fixed-point weight that a document with unit norm contributes to its topic's sums.
_FIXED_POINT_SCALE = 1 << 20

# Convergence tolerance: stop when an iteration's relative gain in total cosine similarity falls below this.
_MIN_GAIN = 0.01

_BATCH_BYTES = 1 << 20


def _buckets(texts: list[bytes]) -> list[bytes]:
    joined = b" ".join([b"", *texts, b" " * _STEM_BYTES]).translate(NORMALIZATION_TABLE)
    in_word = np.frombuffer(joined, np.uint8) > ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    # Read the bytes at each word's start as one integer, then shift out any bytes past the end of the word.
    prefixes = np.ndarray(len(joined) - _STEM_BYTES, ">u8", joined, strides=1)[starts]
    stems = prefixes >> (8 * np.maximum(starts + _STEM_BYTES - ends, 0)).astype(
        np.uint64
    )
    bucket_ids = (stems * _GOLDEN_RATIO >> 64 - _BUCKET_BITS).astype(_BUCKET)
    bounds = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts[:-1]]))
    return [
        np.append(ids[:1], ids[1:][ids[1:] != ids[:-1]]).tobytes()
        for ids in map(np.sort, np.split(bucket_ids, bounds))
    ]


def word_buckets() -> Column:
    """Hash the words of the full ``text`` to distinct two-byte bucket ids. Words with the same stem share a bucket."""

    @F.arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].to_pylist()
            for batch_slice in text_slices(texts, _BATCH_BYTES)
        )
        return pa.array(
            [doc_buckets for batch in batches for doc_buckets in _buckets(batch)],
            pa.binary(),
        )

    return hash_words(text_bytes())


def _iter_bucket_batches(buckets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-document bucket counts and flattened bucket ids of each batch. Documents must be non-empty."""
    for batch_slice in text_slices(buckets, _BATCH_BYTES):
        bucket_ids = np.frombuffer(
            b"".join(buckets[batch_slice].to_numpy(False)), _BUCKET
        ).astype(np.int64)
        yield pc.binary_length(
            buckets[batch_slice]
        ).to_numpy() // _BUCKET.itemsize, bucket_ids


@dataclass(frozen=True, eq=False)
class TopicModel:
    # Indexed by topic and bucket: the bucket's contribution to a document's inner product with the topic centroid.
    affinities: np.ndarray

    def nearest(self, sizes: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        starts = sizes.cumsum() - sizes
        return np.argmax(
            [
                np.add.reduceat(affinity.take(bucket_ids), starts)
                for affinity in self.affinities
            ],
            axis=0,
        )

    def topic(self, buckets: Column) -> Column:
        """Return the index of the nearest topic (the lowest on a tie), or null for a text without words."""

        @F.arrow_udf("int")
        def nearest_topic(buckets: pa.Array) -> pa.Array:
            has_words = pc.binary_length(buckets).to_numpy() > 0
            topics = np.zeros(len(buckets), np.int32)
            assignments = [
                self.nearest(*batch)
                for batch in _iter_bucket_batches(buckets.filter(has_words))
            ]
            topics[has_words] = np.concatenate([[], *assignments])
            return pa.array(topics, mask=~has_words)

        return nearest_topic(buckets)


def _sum_bucket_weights(
    vectors: DataFrame,
    num_topics: int,
    assign_fn: Callable[[np.ndarray, np.ndarray], tuple],
) -> np.ndarray:
    """Sum document weights by topic and bucket. ``assign_fn`` returns each document's topic and weight."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_topics * NUM_BUCKETS, np.int64)
        for sizes, bucket_ids in (
            entries
            for batch in batches
            for entries in _iter_bucket_batches(batch["buckets"])
        ):
            topic_ids, weights = (
                np.repeat(values, sizes) for values in assign_fn(sizes, bucket_ids)
            )
            totals += np.bincount(
                topic_ids * NUM_BUCKETS + bucket_ids, weights, len(totals)
            ).astype(np.int64)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    sums = (
        vectors.mapInArrow(sum_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), num_topics * NUM_BUCKETS
    ).reshape(num_topics, NUM_BUCKETS)


def fit_topics(docs: DataFrame, buckets: Column, count: int) -> TopicModel:
    """Fit a model with at most ``count`` topics to the documents' ``word_buckets``.

    Documents with the same words are deduplicated so that heavy duplication cannot claim a topic, and long and short
    texts are weighted equally. Texts without words are skipped; if no text has words, the model has a single topic.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    vectors = checkpoint(
        docs.select(buckets.alias("buckets")).where("length(buckets) > 0").distinct()
    )
    # Each task emits a full set of partial sums, so cap the partition count at the number of cores.
    vectors = vectors.coalesce(cores(docs.sparkSession))
    seeds = vectors.orderBy(F.xxhash64("buckets"), "buckets").take(count)
    if len(seeds) < 2:
        return TopicModel(np.zeros((1, NUM_BUCKETS), np.float32))
    (doc_frequencies,) = _sum_bucket_weights(
        vectors, 1, lambda sizes, _: (np.zeros_like(sizes), np.ones_like(sizes))
    )
    squared_idf = np.log((vectors.count() + 2) / (doc_frequencies + 1)) ** 2

    def assign_topics(
        sizes: np.ndarray, bucket_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_norms = np.sqrt(
            np.add.reduceat(squared_idf[bucket_ids], sizes.cumsum() - sizes)
        )
        return model.nearest(sizes, bucket_ids), np.ceil(
            _FIXED_POINT_SCALE / np.maximum(doc_norms, 1)
        )

    sums = np.array(
        [
            np.bincount(np.frombuffer(seed, _BUCKET), None, NUM_BUCKETS)
            for (seed,) in seeds
        ]
    )
    prev_objective = 0.0
    while True:
        topic_norms = np.sqrt(sums**2 @ squared_idf)
        model = TopicModel(
            (squared_idf * sums / np.maximum(topic_norms, 1e-9)[:, None]).astype(
                np.float32
            )
        )
        # A topic's norm is its documents' summed cosine similarity to the centroid. The total never decreases.
        if topic_norms.sum() < (1 + _MIN_GAIN) * prev_objective:
            return model
        sums = _sum_bucket_weights(vectors, len(seeds), assign_topics)
        prev_objective = topic_norms.sum()
