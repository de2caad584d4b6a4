"""Ranked lexical search: BM25 in integer arithmetic, implemented as a maximum inner product search.

A document is a vector of *impacts*, one per term, and a query is a vector of term weights. Spark computes the corpus
statistics and joins bounded blocks of queries and documents. Within a block the search follows LEMP (Teflioudi,
Gemulla and Mykytiuk, "Fast Retrieval of Large Entries in a Matrix Product", 2015):

1. The impact vectors are sorted by norm and split into buckets, which a query visits in descending norm order.
2. By Cauchy-Schwarz no score exceeds the product of the two norms, so the query stops at the first bucket whose
   maximum norm is too small to reach the current k-th best score.
3. Within a bucket only the postings of the query's *focus* coordinates are read. The other coordinates are bounded by
   the bucket's maximum impact for each and by the document's residual norm.
4. Documents that these bounds do not prune are scored in integer arithmetic, so the ranking is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.llm.texts import ddl_to_arrow_schema, split_batches, text_bytes
from vicinage.operators.blocks import join_blocks, prepare
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    top_per_group,
)
from vicinage.session import checkpoint_with_metrics

_COUNTED = "id long, length long, terms array<binary>, counts array<int>"

# Terms consist of ASCII letters, digits and any non-ASCII characters. Only A to Z are lower-cased.
_FOLDED = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

# A bucket ends where norms fall below this fraction of its maximum, subject to these limits on its document count.
_BUCKET_SPREAD = 0.8
_LEAST_BUCKET = 512
_LARGEST_BUCKET = 8_192

# Bounds are computed in doubles and widened by this factor to allow for rounding error.
_SLACK = 1 + 1e-6


def _count_terms(texts: pa.Array, vocabulary: pa.Array | None) -> list[pa.Array]:
    """Return each text's total term count, its distinct in-vocabulary terms, and their term frequencies."""
    normalized = pa.array(
        [text.as_py().translate(_FOLDED).strip() or None for text in texts],
        pa.large_binary(),
    )
    tokenized = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    tokens = tokenized.flatten().view(pa.large_binary()).cast(pa.binary())
    if vocabulary is None:
        vocabulary = tokens.unique()
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    rows = pc.list_parent_indices(tokenized).to_numpy()
    pairs, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    list_values = vocabulary.take(pairs & 0xFFFFFFFF), counts.astype(np.int32)
    return [
        np.bincount(rows, minlength=len(texts)),
        *(pa.ListArray.from_arrays(offsets, values) for values in list_values),
    ]


def _extract_term_counts(
    rows: DataFrame, id_column: str, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return ``id``, ``length``, and the in-vocabulary ``terms`` with their ``counts``, dropping rows with no terms."""
    schema = ddl_to_arrow_schema(_COUNTED)
    broadcast_vocabulary = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["id"], *_count_terms(batch["text"], broadcast_vocabulary.value)],
                schema=schema,
            )

    texts = rows.select(F.col(id_column).cast("long").alias("id"), text_bytes())
    return texts.mapInArrow(count_partition_terms, _COUNTED).where("length > 0")


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + size)."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)


def _kth_highest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else 0


class Bucket:
    """Impact vectors with similar norms, stored as postings sorted by term and then by document."""

    def __init__(
        self,
        rows: np.ndarray,
        norms: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        self.rows, self.norms = rows, norms
        keys = terms << 32 | np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = impacts[order]
        self._terms, self._starts, self._sizes = np.unique(
            self._keys >> 32, return_index=True, return_counts=True
        )
        self._greatest = np.maximum.reduceat(self._impacts, self._starts)

    def survivors(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float, k: int
    ) -> np.ndarray:
        """Return the indices of documents whose score upper bound reaches both ``threshold`` and the top ``k``."""
        term_indices = np.searchsorted(self._terms, terms).clip(
            max=len(self._terms) - 1
        )
        in_bucket = self._terms[term_indices] == terms
        term_indices = term_indices[in_bucket]
        weights = weights[in_bucket].astype(float)
        order = np.argsort(weights * self._greatest[term_indices])
        term_indices = term_indices[order]
        weights = weights[order]

        # Skip the lowest-contributing coordinates while their combined upper bound is at most half the threshold.
        prefix_bounds = np.cumulative_sum(
            weights * self._greatest[term_indices], include_initial=True
        )
        prefix_norms = np.sqrt(np.cumulative_sum(weights**2, include_initial=True))
        num_skipped = (
            np.searchsorted(
                np.minimum(prefix_bounds, prefix_norms * self.norms[0]),
                threshold / 2,
                "right",
            )
            - 1
        )

        sizes = self._sizes[term_indices[num_skipped:]]
        postings = _expand_ranges(self._starts[term_indices[num_skipped:]], sizes)
        doc_indices = self._keys[postings] & 0xFFFFFFFF
        impacts = self._impacts[postings].astype(float)
        partial_scores = np.bincount(
            doc_indices,
            impacts * np.repeat(weights[num_skipped:], sizes),
            len(self.rows),
        )
        residual_norms = np.sqrt(
            _SLACK * self.norms**2
            - np.bincount(doc_indices, impacts**2, len(self.rows))
        )
        upper_bounds = partial_scores + np.minimum(
            prefix_bounds[num_skipped], prefix_norms[num_skipped] * residual_norms
        )
        return np.flatnonzero(
            _SLACK * upper_bounds >= max(threshold, _kth_highest(partial_scores, k))
        )

    def scores(
        self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, processing documents in chunks to bound memory use for long queries."""
        scores = []
        for chunk in np.array_split(
            documents, 1 + len(documents) * len(terms) // (1 << 20)
        ):
            lookup_keys = terms[:, None] << 32 | chunk
            positions = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            scores.append(
                weights
                @ np.where(
                    self._keys[positions] == lookup_keys, self._impacts[positions], 0
                )
            )
        return np.concatenate(scores)


class NormBuckets:
    """A block of non-empty impact vectors, bucketed by descending norm. Counts documents ``visited`` and ``scored``."""

    def __init__(
        self,
        ranks: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        """``sizes`` is the number of ``terms`` and ``impacts`` entries per document. Ties go to the lower rank."""
        self._ranks = ranks
        self.visited = 0
        self.scored = 0
        starts = sizes.cumsum() - sizes
        norms = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts))
        order, boundaries = np.argsort(-norms), [0]
        while (start := boundaries[-1]) < len(order):
            num_similar = np.count_nonzero(
                norms[order[start:]] >= _BUCKET_SPREAD * norms[order[start]]
            )
            boundaries.append(
                start + min(max(num_similar, _LEAST_BUCKET), _LARGEST_BUCKET)
            )
        self._buckets = []
        for rows in (order[start:stop] for start, stop in pairwise(boundaries)):
            entries = _expand_ranges(starts[rows], sizes[rows])
            self._buckets.append(
                Bucket(rows, norms[rows], sizes[rows], terms[entries], impacts[entries])
            )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and scores of the top ``k`` documents that score above 0. Weights must be non-negative."""
        rows = scores = np.empty(0, np.int64)
        query_norm = np.linalg.norm(weights.astype(float))
        threshold = 1
        for bucket in self._buckets:
            if _SLACK * query_norm * bucket.norms[0] < threshold:
                break
            candidates = bucket.survivors(terms, weights, threshold, k)
            self.visited, self.scored = self.visited + len(
                bucket.rows
            ), self.scored + len(candidates)
            rows = np.append(rows, bucket.rows[candidates])
            scores = np.append(scores, bucket.scores(candidates, terms, weights))
            top_k = np.lexsort((self._ranks[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            threshold = max(threshold, _kth_highest(scores, k))
        return rows, scores


def _match_top_k(
    queries: pa.RecordBatch, docs: pa.RecordBatch, k: int
) -> Iterator[tuple]:
    encoded = docs["terms"].flatten().dictionary_encode()
    index = NormBuckets(
        pc.rank(docs["doc_id"]).to_numpy(),
        pc.list_value_length(docs["terms"]).to_numpy(),
        encoded.indices.to_numpy().astype(np.int64),
        docs["impacts"].flatten().to_numpy(),
    )
    terms = (
        pc.index_in(queries["terms"].flatten(), encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    weights = queries["weights"].flatten().to_numpy()
    sizes = pc.list_value_length(queries["terms"]).to_numpy()
    for query_index, entries in enumerate(
        np.split(np.arange(len(terms)), sizes.cumsum()[:-1])
    ):
        matched_entries = entries[terms[entries] >= 0]
        rows, scores = index.search(terms[matched_entries], weights[matched_entries], k)
        yield np.full(len(rows), query_index), rows, scores


def _query_vectors(queries: DataFrame, corpus: DataFrame, documents: int) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with ``weights`` of IDF times query term frequency."""
    doc_frequencies = (
        corpus.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf_expr = (
        f"floor(1000 * ln({2 * documents + 2}D / double(2 * count + 1))) as rarity"
    )
    idf, size = checkpoint_with_size(doc_frequencies.selectExpr("term", idf_expr))
    query_terms = queries.selectExpr(
        "id as query_id", "inline(arrays_zip(terms, counts)) as (term, repeats)"
    )
    by_query_term = broadcast_or_salted_join(
        query_terms, idf, ["term"], size=size
    ).groupBy("query_id", "term")
    by_query = by_query_term.agg(F.expr("sum(rarity * repeats) as weight")).groupBy(
        "query_id"
    )
    vectors = by_query.agg(F.expr("collect_list(struct(term, weight)) as entries"))
    return vectors.selectExpr(
        "query_id", "entries.term as terms", "entries.weight as weights"
    )


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    saturation_tenths: int = 12,
    length_percent: int = 25,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` has an integer ``query_id`` and a ``text``. Given N documents with L terms in total, a term with
    document frequency df has the IDF weight floor(1000 ln((2N + 2) / (2 df + 1))). In a document of n terms, a term
    with frequency tf has the impact
    10⁹ tf div (1000 tf + ``saturation_tenths`` m), where m = 100 - ``length_percent`` + ``length_percent`` n N div L.
    The score is the sum of weight times impact over the query's terms, including repeats.

    Texts are never truncated. A null or empty text has no terms, so it is excluded from the corpus statistics and never
    matches. Ties go to the smaller ``doc_id``, with nulls last. Every row of ``docs`` is a document, including
    duplicates. Queries are deduplicated, and different texts with the same id (including null) are merged into one
    query. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or saturation_tenths < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "k must be at least 1, saturation_tenths at least 0, and length_percent from 0 to 100"
        )
    query_terms = prepare(
        _extract_term_counts(queries.select("query_id", "text").distinct(), "query_id")
    )
    # If the queries are small enough to broadcast, so is their vocabulary, and documents can drop all other terms.
    vocabulary = (
        None
        if query_terms.small is None
        else pc.list_flatten(query_terms.small["terms"]).cast(pa.binary()).unique()
    )
    corpus, metrics = checkpoint_with_metrics(
        _extract_term_counts(docs, "doc_id", vocabulary),
        documents=F.count("*"),
        terms=F.coalesce(F.sum("length"), F.lit(1)),
    )

    relative_length = f"cast(length as decimal(20)) * {length_percent * metrics['documents']}L div {metrics['terms']}L"
    length_norm = F.expr(
        f"{saturation_tenths} * ({100 - length_percent} + {relative_length})"
    )
    impacts_expr = "zip_with(counts, dampings, (tf, damping) -> 1000000000L * tf div (1000L * tf + damping)) as impacts"
    with_length_norm = corpus.where("size(terms) > 0").withColumn(
        "dampings", F.array_repeat(length_norm, F.size("counts"))
    )
    doc_vectors = with_length_norm.selectExpr(
        "id as doc_id", "terms", impacts_expr, "0 as corpus"
    )

    query_vectors = prepare(
        _query_vectors(query_terms.frame, corpus, metrics["documents"]).withColumn(
            "corpus", F.lit(0)
        )
    )
    hits = join_blocks(
        query_vectors,
        doc_vectors,
        ["corpus"],
        partial(_match_top_k, k=k),
        ["query_id"],
        ["doc_id"],
        "score long",
    )
    top_hits = top_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
    return top_hits.select("query_id", "rank", "doc_id", "score")
