"""Create collections directly, from a command script, or from other collections."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.functions.attributes import attr
from vicinage.functions.distance import COSINE, IP, L2
from vicinage.functions.vectors import is_zero, l2_normalize
from vicinage.jobs.writes import upsert
from vicinage.operators import commands
from vicinage.operators.projection import fit_projections, project, reduced_dim
from vicinage.operators.upserts import RECORD_KEYS, as_patches
from vicinage.operators.vector_sums import mean_vectors
from vicinage.sources.namespace import Namespace


def recreate_collections(
    namespace: Namespace, catalog: Catalog, records: DataFrame | None = None
) -> Namespace:
    """Create the catalog's collections, dropping any with the same names, and load ``records`` into them.

    If the drop leaves the namespace empty, its quarantines are cleared too.
    """
    with namespace.atomic():
        namespace.drop(*catalog)
        if not namespace.catalog:
            namespace.clear_quarantines()
        namespace.create(*catalog.values())
        if records is not None:
            namespace.replace_records(
                catalog.listed(records.drop("cell", "centre_distance")), catalog
            )
    return namespace


def verify_catalog(namespace: Namespace, catalog: Catalog) -> None:
    """Raise unless every collection in the catalog exists in the namespace with matching parameters."""
    missing = catalog.frame.join(
        namespace.names(), "collection_name", "left_anti"
    ).select("collection_name")
    params = catalog.frame.selectExpr(
        "collection_name", "explode(params) as (property, property_value)"
    )
    custom_params = params.where(
        "property not in ('dim', 'index_type', 'metric', 'data_count')"
    )
    mismatch = missing.union(
        custom_params.subtract(namespace.describe()).select("collection_name")
    ).first()
    if mismatch:
        raise RuntimeError(
            f"collection {mismatch.collection_name!r} was not saved as it was created"
        )


def run_script(namespace: Namespace, script: DataFrame) -> DataFrame:
    """Apply CREATE and DROP commands in ``command_id`` order, skipping rejected ones, and return all outcomes."""
    outcomes = commands.with_outcomes(script, namespace.catalog)
    dropped, created = commands.compute_catalog_changes(outcomes, namespace.catalog)
    with namespace.atomic():
        namespace.drop(*dropped)
        namespace.create(*created.values())
    return outcomes


def merge_collection(namespace: Namespace, source: str, target: str) -> DataFrame:
    """Upsert all fields of the ``source`` collection's records into ``target`` and return the affected records."""
    if namespace.catalog[source].dim != namespace.catalog[target].dim:
        raise ValueError(f"{source!r} and {target!r} differ in dimension")
    copies = namespace.records([source]).select(
        F.lit(target).alias("collection_name"), "record_key", "vector", "attrs"
    )
    return upsert(namespace, as_patches(copies))


def copy_as_inner_product(
    target: Namespace, catalog: Catalog, records: DataFrame
) -> None:
    """Copy the COSINE collections as IP collections of normalized vectors, giving the same ranking at lower cost."""
    cosine = catalog.where(lambda spec: spec.metric == COSINE)
    normalized = cosine.listed(records).withColumn(
        "vector", F.when(~is_zero(), l2_normalize(F.col("vector")))
    )
    with target.atomic():
        recreate_collections(
            target,
            Catalog(
                target.spark, (replace(spec, metric=IP) for spec in cosine.values())
            ),
        )
        target.replace_records(normalized, cosine)


def save_centroids(
    target: Namespace, catalog: Catalog, records: DataFrame, attribute: str
) -> None:
    """Group by collection and attribute value, and save each group's mean vector and ``record_count`` as a record."""
    keyed_vectors = catalog.valid(records).select(
        "collection_name", attr(attribute).alias("record_key"), "vector"
    )
    centroids = mean_vectors(
        keyed_vectors.where("record_key is not null"), RECORD_KEYS
    ).selectExpr(
        *RECORD_KEYS,
        "mean as vector",
        "map('record_count', string(record_count)) as attrs",
    )
    with target.atomic():
        recreate_collections(target, catalog).replace_records(centroids, catalog)


def save_reduced(
    target: Namespace, catalog: Catalog, records: DataFrame, shrink: int
) -> None:
    """Copy the L2 collections' valid vectors, projected to ``dim / shrink`` dimensions, with their attributes.

    The ``projections`` report stores the means and components; pass it to ``project`` to transform queries to match.
    """
    euclidean = catalog.where(lambda spec: spec.metric == L2)
    valid_records = euclidean.valid(records).select(*RECORD_KEYS, "vector", "attrs")
    reduced = Catalog(
        target.spark,
        (
            replace(spec, dim=reduced_dim(spec.dim, shrink))
            for spec in euclidean.values()
        ),
    )
    with target.atomic():
        recreate_collections(target, reduced)
        projections = target.save_report(
            "projections", fit_projections(valid_records, shrink)
        )
        target.replace_records(project(valid_records, projections), reduced)
