"""Quantize saved collections into compact codes and search using those codes."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import HNSW, Catalog
from vicinage.functions.distance import l2_distance
from vicinage.operators.cells import CELL
from vicinage.operators.codes import (
    decoded_vector,
    code_indices,
    decode,
    fit_codebooks,
    rerank,
    shortlists,
)
from vicinage.operators.skew import filter_by_keys
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint, checkpoint_with_metrics
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import CELLS, CODEBOOKS, CODES


def compress(namespace: Namespace, names: Iterable[str] | None = None) -> None:
    """Train and save codebooks for the named collections (default: all HNSW ones), and encode their vectors.

    Later writes are encoded with the same codebooks; compress again if the vector distribution drifts. A collection
    without usable vectors has no training data and is left unchanged.
    """
    catalog = namespace.catalog
    catalog = (
        catalog.where(lambda spec: spec.index_type == HNSW)
        if names is None
        else catalog.only(names)
    )
    codebooks = fit_codebooks(catalog.usable(namespace.records(catalog)))
    codebooks, metrics = checkpoint_with_metrics(
        codebooks, names=F.collect_set("collection_name")
    )
    with namespace.atomic():
        namespace.replace_table(CODEBOOKS, codebooks, metrics["names"])
        namespace.derive(CODES, metrics["names"])


def compression_errors(namespace: Namespace) -> DataFrame:
    """Return each encoded record's ``code`` indices, ``decoded`` vector and reconstruction ``squared_error``."""
    catalog = namespace.having(CODES)
    originals = catalog.usable(namespace.records(catalog)).select(
        *RECORD_KEYS, decoded_vector().alias("original")
    )
    # Decode after the join, so that it shuffles the compact codes rather than a second vector.
    decoded = decode(
        namespace.table(CODES, catalog).join(originals, RECORD_KEYS),
        namespace.table(CODEBOOKS, catalog),
    )
    error = l2_distance(F.col("original"), F.col("decoded")).alias("squared_error")
    return decoded.select(*RECORD_KEYS, code_indices().alias("code"), "decoded", error)


def _cells_for_codes(codes: DataFrame, cells: DataFrame) -> DataFrame:
    """Rescale cell statistics to the given codes, assuming each cell's mean squared error is unchanged."""
    code_counts = (
        codes.groupBy(*CELL).agg(F.expr("count(code) as held")).where("held > 0")
    )
    scaled_stats = {
        "squared_error": F.expr("squared_error * held / record_count"),
        "record_count": F.col("held"),
    }
    return checkpoint(
        cells.join(code_counts, CELL).withColumns(scaled_stats).drop("held")
    )


def _find_candidates(
    namespace: Namespace,
    catalog: Catalog,
    queries: DataFrame,
    id_cols: Sequence[str],
    among: DataFrame | None,
) -> DataFrame:
    """Return the candidates for each query. The collections must be either all indexed or all unindexed."""
    codes = namespace.table(CODES, catalog)
    cells = None
    if among is not None:
        codes = filter_by_keys(codes, among.select(*RECORD_KEYS), is_even=True)
    if namespace.having(CELLS, catalog):
        # Cells store their record counts, so codes outside the probed cells do not need to be read.
        cells = (
            namespace.cells(catalog)
            if among is None
            else _cells_for_codes(codes, namespace.cells(catalog))
        )
        sizes = cells.groupBy("collection_name").sum("record_count")
    else:
        sizes = codes.groupBy("collection_name").agg(F.count("code"))
    return shortlists(
        queries,
        codes,
        namespace.table(CODEBOOKS, catalog),
        catalog,
        dict(sizes.collect()),
        id_cols,
        cells,
    )


def search_codes(
    namespace: Namespace,
    queries: DataFrame,
    id_cols: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Search compressed collections, returning each query's hits and the number of full vectors it ``scored``.

    Candidates come from the saved codes, restricted to the best-ranked cells if there is also an index, and to the
    keys in ``among`` if given. Their full vectors are then looked up by key for reranking.
    """
    compressed = namespace.having(CODES)
    indexed = namespace.indexed
    candidate_dfs = []
    queries, metrics = checkpoint_with_metrics(
        compressed.attach(queries), names=F.collect_set("collection_name")
    )
    for has_cells in (False, True):
        if subset := compressed.only(sorted(metrics["names"])).where(
            lambda spec: (spec.name in indexed) == has_cells
        ):
            candidate_dfs.append(
                _find_candidates(namespace, subset, queries, id_cols, among)
            )
    empty_df = queries.select(
        *id_cols, "collection_name", F.lit("").alias("record_key")
    ).limit(0)
    candidates, records = namespace.look_up(
        reduce(DataFrame.unionByName, candidate_dfs, empty_df)
    )
    return rerank(candidates, queries, records, id_cols)
