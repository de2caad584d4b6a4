"""Parquet tables partitioned by collection and key hash, so that reads and writes by key can prune partitions.

Each of a collection's tables has an immutable *base* and a set of *changes*, which hold the current rows of every key
written since. An upsert rewrites only the change partitions that contain its keys. It never rewrites the base, and a
key is stored in at most two directories regardless of the number of upserts.

A bucket ID is a 1 bit followed by a prefix of the hash: bucket 1 holds all keys, 2 and 3 hold half each, and so on.
The prefix length depends on the table's size at write time, so growing change buckets split when they are rewritten.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.catalog import (
    Catalog,
    CollectionSpec,
    in_collections,
    isin_expr,
    with_collection_value,
)
from vicinage.operators.lookups import collect_pushdown_keys
from vicinage.operators.skew import filter_by_keys, total_bytes
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import empty_dataframe, checkpoint_with_metrics
from vicinage.sources.files import Folder
from vicinage.sources.manifest import Manifest
from vicinage.sources.tables import Table

BASE, CHANGES = "base", "changes"

# At most 65,536 buckets per collection. This bounds the manifest size and every bucket list collected to the driver.
_MAX_BUCKET_BITS = 16
_ROOT_BUCKET = 1

# Estimated size of a record, excluding its vector.
_ROW_OVERHEAD_BYTES = 256


class KeySet(NamedTuple):
    """Record keys to read or write."""

    frame: DataFrame
    size: int
    """Size of ``frame`` in bytes."""
    buckets: Mapping[str, set[int]]
    """IDs of the buckets, at every prefix length, that contain any of the keys, per collection."""
    few: list[str] | None = None
    """The key values, if there are few enough for predicate pushdown."""

    def select(self, df: DataFrame) -> DataFrame:
        """Filter a stored table to the rows that match these keys."""
        return filter_by_keys(df, self.frame, size=self.size, is_even=True)


class WriteBatch(NamedTuple):
    """Keys to write, with per-collection ``counts``, ``sizes`` in bytes and the number of ``new`` keys."""

    keys: KeySet
    counts: Counter
    sizes: Counter
    new: Counter


def _new_manifest_entry(base_folders: list[str]) -> dict:
    """Create a table's manifest entry. Both totals count a key each time it is written, so they are upper bounds."""
    return {BASE: base_folders, CHANGES: [], "changed_keys": 0, "changed_bytes": 0}


def _with_bucket(df: DataFrame, bucket_bits: Mapping[str, int]) -> DataFrame:
    if not any(bucket_bits.values()):
        return df.withColumn("_bucket", F.lit(_ROOT_BUCKET))
    leaf_bucket = f"int(pmod(xxhash64(record_key), {1 << _MAX_BUCKET_BITS})) + {1 << _MAX_BUCKET_BITS}"
    bucket = F.expr(
        f"shiftright({leaf_bucket}, {_MAX_BUCKET_BITS} - coalesce(_bits, 0))"
    )
    return (
        with_collection_value(df, "_bits", "int", bucket_bits)
        .withColumn("_bucket", bucket)
        .drop("_bits")
    )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition(".")[2] or _ROOT_BUCKET)


def _bucket_and_ancestors(bucket: int) -> set[int]:
    return {bucket >> shift for shift in range(bucket.bit_length())}


def _get_bucket_bits(folders: Iterable[str]) -> int:
    return max(map(_parse_bucket_id, folders), default=_ROOT_BUCKET).bit_length() - 1


class BucketedTables:
    """Reads and writes the tables of a namespace's collections. Writes must run inside ``Manifest.change()``."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: Manifest):
        self._spark = spark
        self._folder = folder
        self._manifest = manifest
        self.made: dict[str, list[str]] = defaultdict(list)
        """Directories written by this instance, per collection."""

    def _tables(self, name: str) -> dict[str, dict]:
        return self._manifest.state["collections"][name]["tables"]

    def has(self, table: Table, name: str) -> bool:
        """Return whether the table exists in the collection, even if it is empty."""
        return table.name in self._tables(name)

    def forget(self, table: Table, names: Iterable[str]) -> None:
        for name in names:
            self._tables(name).pop(table.name, None)

    def all_folders(self, name: str) -> list[str]:
        return [
            folder
            for entry in list(self._tables(name).values())
            for folder in entry[BASE] + entry[CHANGES]
        ]

    def folders(
        self, table: Table, layer: str, names: Iterable[str], keys: KeySet | None = None
    ) -> list[str]:
        """List the ``BASE`` or ``CHANGES`` directories, pruned to those that may contain ``keys`` if given."""
        candidates = (
            (name, folder)
            for name in names
            for folder in self._tables(name).get(table.name, {}).get(layer, [])
        )
        return [
            folder
            for name, folder in candidates
            if keys is None or _parse_bucket_id(folder) in keys.buckets.get(name, ())
        ]

    def last_write(self, table: Table, name: str) -> int:
        """Return the sequence number of the latest write in a collection's table, or 0 if it is empty."""
        folders = self.folders(table, BASE, [name]) + self.folders(
            table, CHANGES, [name]
        )
        return max(
            (int(folder.split("/")[1].partition("-")[0]) for folder in folders),
            default=0,
        )

    def bits_for(self, spec: CollectionSpec, num_records: int) -> int:
        num_buckets = math.ceil(
            num_records
            * (4 * spec.dim + _ROW_OVERHEAD_BYTES)
            / settings.BUCKET_BYTES.get(self._spark)
        )
        return min(max(num_buckets - 1, 0).bit_length(), _MAX_BUCKET_BITS)

    # Key sets

    def _in_saved_buckets(self, df: DataFrame, names: Iterable[str]) -> DataFrame:
        bucket_bits = {name: _get_bucket_bits(self.all_folders(name)) for name in names}
        return _with_bucket(df.where(in_collections(bucket_bits)), bucket_bits)

    def _buckets(self, keys_df: DataFrame, names: Iterable[str]) -> dict[str, set[int]]:
        buckets = {name: {_ROOT_BUCKET} for name in names}
        if bucketed_names := [
            name for name in buckets if _get_bucket_bits(self.all_folders(name))
        ]:
            key_buckets_df = (
                self._in_saved_buckets(keys_df, bucketed_names)
                .select("collection_name", "_bucket")
                .distinct()
            )
            for name, bucket in key_buckets_df.collect():
                buckets[name] |= _bucket_and_ancestors(bucket)
        return buckets

    def listed_keys(self, keys: list[str], catalog: Catalog) -> KeySet:
        """Build a key set with the given keys for every collection in the catalog."""
        columns = [[name for name in catalog for _ in keys], keys * len(catalog)]
        arrow_table = pa.table(
            [pa.array(column, pa.large_string()) for column in columns], RECORD_KEYS
        )
        keys_df = self._spark.createDataFrame(arrow_table)
        return KeySet(
            keys_df, arrow_table.nbytes, self._buckets(keys_df, catalog), keys
        )

    def asked_keys(self, df: DataFrame, catalog: Catalog) -> tuple[DataFrame, KeySet]:
        """Checkpoint a DataFrame that references records and return it with its key set."""
        collection_names = F.collect_set(
            F.when(in_collections(catalog), F.col("collection_name"))
        )
        key_bytes = total_bytes(df.select(*RECORD_KEYS))
        df, metrics = checkpoint_with_metrics(
            df, rows=F.count("*"), size=key_bytes, touched=collection_names
        )
        buckets = self._buckets(df, metrics["touched"])
        return df, KeySet(
            df.select(*RECORD_KEYS),
            metrics["size"],
            buckets,
            collect_pushdown_keys(df, metrics["rows"]),
        )

    def batch_of(self, df: DataFrame, catalog: Catalog, is_new: Column) -> WriteBatch:
        """Build a write batch from the rows that belong to the catalog's collections."""
        aggregates = (
            F.count("*"),
            total_bytes(df.select(*RECORD_KEYS)),
            F.count_if(is_new),
        )
        bucket_stats_df = (
            self._in_saved_buckets(df, catalog)
            .groupBy("collection_name", "_bucket")
            .agg(*aggregates)
        )
        buckets = defaultdict(set)
        counts = Counter()
        sizes = Counter()
        new_counts = Counter()
        for name, bucket, *values in bucket_stats_df.collect():
            buckets[name] |= _bucket_and_ancestors(bucket)
            for totals, value in zip((counts, sizes, new_counts), values):
                totals[name] += value
        return WriteBatch(
            KeySet(catalog.attach(df).select(*RECORD_KEYS), sizes.total(), buckets),
            counts,
            sizes,
            new_counts,
        )

    # Reads and writes

    def read(
        self, table: Table, layer: str, names: Iterable[str], keys: KeySet | None = None
    ) -> DataFrame:
        folders = self.folders(table, layer, names, keys)
        if not folders:
            return empty_dataframe(self._spark, table.schema)
        df = self._spark.read.schema(table.schema).parquet(
            *(self._folder / folder for folder in folders)
        )
        return (
            df
            if keys is None or keys.few is None
            else df.where(isin_expr("record_key", keys.few))
        )

    def with_changes(
        self,
        table: Table,
        base_df: DataFrame,
        catalog: Catalog,
        keys: KeySet | None = None,
    ) -> DataFrame:
        """Merge on read: return the changes plus the rows of ``base_df`` that they do not override.

        If ``keys`` is given, the result is only correct for those keys, and the caller must filter to them.
        """
        changed_names = [
            name for name in catalog if self.folders(table, CHANGES, [name], keys)
        ]
        if not changed_names:
            return base_df
        changes_df = self.read(table, CHANGES, changed_names, keys)
        key_bytes = sum(
            self._tables(name)[table.name]["changed_bytes"] for name in changed_names
        )
        changed_keys_df = (
            changes_df.select(*RECORD_KEYS)
            if table.is_unique
            else changes_df.select(*RECORD_KEYS).distinct()
        )
        if keys is not None and keys.size < key_bytes:
            # The full set of changed keys soon exceeds the broadcast threshold, which would cause the base to be
            # scanned twice and partly shuffled.
            changed_keys_df = keys.select(changed_keys_df)
            key_bytes = keys.size
        return filter_by_keys(
            base_df, changed_keys_df, "left_anti", key_bytes, is_even=True
        ).unionByName(changes_df)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        catalog: Catalog,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, bucketing the rows if per-collection record ``counts`` are given."""
        bucket_bits = {
            name: self.bits_for(catalog[name], count)
            for name, count in (counts or {}).items()
            if name in catalog
        }
        written_folders = self._write(table, df, catalog, bucket_bits)
        for name in catalog:
            self._tables(name)[table.name] = _new_manifest_entry(written_folders[name])

    def put(
        self, table: Table, df: DataFrame, catalog: Catalog, batch: WriteBatch
    ) -> None:
        """Upsert ``df``, which must have a row for every key in the batch. The first write becomes the base."""
        df = table.conform(df)
        keys = batch.keys
        bucket_bits = {}
        if stale_folders := set(self.folders(table, CHANGES, catalog, keys)):
            existing_df = self.read(table, CHANGES, catalog, keys)
            df = df.unionByName(
                filter_by_keys(
                    existing_df, keys.frame, "left_anti", keys.size, is_even=True
                )
            )
        for name, spec in catalog.items():
            entry = self._tables(name).setdefault(table.name, _new_manifest_entry([]))
            stored_count = (
                self._manifest.state["collections"][name]["data_count"] or math.inf
            )
            changed_count = (
                min(entry["changed_keys"], stored_count) + batch.counts[name]
            )
            bucket_bits[name] = max(
                self.bits_for(spec, changed_count), _get_bucket_bits(entry[CHANGES])
            )
        for name, folders in self._write(table, df, catalog, bucket_bits).items():
            entry = self._tables(name)[table.name]
            if entry[BASE]:
                entry[CHANGES] = [
                    folder for folder in entry[CHANGES] if folder not in stale_folders
                ] + folders
                entry["changed_keys"] += batch.counts[name]
                entry["changed_bytes"] += batch.sizes[name]
            else:
                entry[BASE] = folders

    def _write(
        self,
        table: Table,
        df: DataFrame,
        catalog: Catalog,
        bucket_bits: Mapping[str, int],
    ) -> dict[str, list[str]]:
        """Write ``df`` to new directories and return them per collection.

        Rebalancing splits large partitions into multiple files.
        """
        output_dir = f"{table.name}/{self._manifest.next_write()[1]}"
        bucketed_df = _with_bucket(
            catalog.attach(table.conform(df), "folder"), bucket_bits
        ).withColumns(
            {
                "folder": F.expr(
                    f"concat_ws('.', folder, nullif(_bucket, {_ROOT_BUCKET}))"
                ),
                "_run": F.expr(table.run),
            }
        )
        sorted_df = bucketed_df.hint(
            "rebalance", "folder", "_run"
        ).sortWithinPartitions("folder", *table.order)
        writer = (
            sorted_df.drop("_bucket", "_run")
            .write.partitionBy("folder")
            .options(**table.options)
        )
        writer.parquet(self._folder / output_dir)

        collection_by_prefix = {
            f"folder={spec.folder}": name for name, spec in catalog.items()
        }
        written_folders = defaultdict(list)
        for folder in sorted(self._folder.names_in(output_dir)):
            if (name := collection_by_prefix.get(folder.partition(".")[0])) is not None:
                written_folders[name].append(f"{output_dir}/{folder}")
                self.made[name].append(f"{output_dir}/{folder}")
        return written_folders
