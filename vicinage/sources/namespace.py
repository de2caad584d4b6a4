"""Namespace storage: collections persisted as Parquet folders under a single root path.

::

    _manifest/0000000007.json                        settings, record counts, and the list of active folders
    records/<write>/folder=<collection>.<bucket>/    full records, bucketed by key (see ``buckets``)
    <table>/<write>/folder=<collection>.<bucket>/    cells, codes, postings and other auxiliary tables (see ``tables``)
    reports/<name>/<write>/                          quarantined rows, ledgers, hits and other job results

Assumes a single writer. Readers get snapshot isolation: later writes do not affect an existing DataFrame.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinage.catalog import (
    Catalog,
    CollectionSpec,
    in_collections,
    with_collection_value,
)
from vicinage.functions.patterns import matches
from vicinage.operators.cells import CELL, Partition
from vicinage.operators.codes import encode
from vicinage.operators.postings import attribute_postings, key_postings
from vicinage.operators.profiles import describe
from vicinage.operators.pruning import prune_to_groups
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import distinct_rows
from vicinage.session import empty_dataframe, checkpoint_with_metrics
from vicinage.sources import tables
from vicinage.sources.buckets import BASE, BucketedTables, KeySet
from vicinage.sources.files import Folder
from vicinage.sources.manifest import Manifest
from vicinage.sources.tables import CELLS, KEY_CELLS, RECORDS, RECORDS_IN_CELLS, Table

# These tables are derived from each record independently, so every write updates them incrementally.
_DERIVED_TABLES = (tables.ATTRIBUTE_POSTINGS, tables.KEY_POSTINGS, tables.CODES)


def partition_by_collection(df: DataFrame, catalog: Catalog) -> DataFrameWriter:
    """Return a writer partitioned by collection. Rebalancing splits large collections and avoids small files."""
    return (
        catalog.attach(df, "folder")
        .hint("rebalance", "folder")
        .write.partitionBy("folder")
    )


class Namespace:
    """Reads and writes the collections and reports under a path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = Manifest(self.folder)
        self._catalog = Catalog(spark, [])
        self._tables = BucketedTables(spark, self.folder, self._manifest)
        self._dropped: set[str] = set()

    @property
    def _collections(self) -> dict[str, dict]:
        return self._manifest.state["collections"]

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it fails."""
        with self._manifest.change():
            yield
        if not self._manifest.changing:
            self._remove_dropped()

    @contextmanager
    def meanwhile(self, write_fn: Callable[[], object]) -> Iterator[None]:
        """Run ``write_fn`` concurrently with the block and commit both atomically. They must write different tables."""
        with self.atomic(), ThreadPoolExecutor(1) as pool:
            future = pool.submit(inheritable_thread_target(self.spark)(write_fn))
            yield
            future.result()

    # Collections

    @property
    def catalog(self) -> Catalog:
        specs = [
            CollectionSpec(**entry["spec"]) for entry in self._collections.values()
        ]
        if specs != list(self._catalog.values()):
            self._catalog = Catalog(self.spark, specs)
        return self._catalog

    @property
    def collection_ids(self) -> dict[str, str]:
        """Unique IDs by collection name. A collection that is dropped and recreated gets a new ID."""
        return {name: entry["id"] for name, entry in self._collections.items()}

    def create(self, *specs: CollectionSpec) -> None:
        """Create empty collections. Raises ``ValueError`` if a name is already in use."""
        with self.atomic():
            for spec in specs:
                if spec.name in self._collections:
                    raise ValueError(f"collection {spec.name!r} exists")
                initial_state = {"data_count": 0, "tables": {}}
                self._collections[spec.name] = {
                    "id": uuid.uuid4().hex,
                    "spec": asdict(spec),
                    **initial_state,
                }

    def drop(self, *names: str) -> int:
        """Drop collections along with their records and indexes, and return the number dropped.

        Files written by this instance are deleted. Older files are only dereferenced; see ``unused_folders``.
        """
        with self.atomic():
            dropped_names = [
                name for name in names if self._collections.pop(name, None)
            ]
            self._dropped.update(dropped_names)
        return len(dropped_names)

    def set_params(self, name: str, params: dict[str, object]) -> None:
        """Add or update a collection's parameters."""
        spec = self.catalog[name]
        with self.atomic():
            self._collections[name]["spec"] = asdict(
                replace(spec, params={**spec.params, **params})
            )

    def names(self, pattern: str = "*") -> DataFrame:
        """Return the collection names that match a wildcard pattern."""
        return self.catalog.frame.select("collection_name").where(
            matches(F.col("collection_name"), pattern)
        )

    def record_counts(self, names: Iterable[str]) -> dict[str, int]:
        return {name: self._collections[name]["data_count"] for name in names}

    def collections(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return each collection's settings and ``data_count``. Counts are updated on write, so no scan is needed."""
        selected = self._chosen(names)
        return with_collection_value(
            selected.frame, "data_count", "bigint", self.record_counts(selected)
        )

    def describe(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the collections' settings, parameters and ``data_count`` as string key-value pairs."""
        return describe(self.collections(names))

    # Records

    def records(
        self, names: Iterable[str] | None = None, keys: list[str] | None = None
    ) -> DataFrame:
        """Read the records of the given collections (default: all). Stored vectors are either valid or null.

        If ``keys`` is given, the scan is pruned to the parts of the files that contain those keys.
        """
        selected = self._chosen(names)
        return self._current(
            RECORDS,
            selected,
            None if keys is None else self._tables.listed_keys(keys, selected),
        )

    def look_up(
        self, df: DataFrame, table: Table = RECORDS
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized ``df`` and the table rows matching its record keys. Only their buckets are read."""
        df, keys = self._tables.asked_keys(df, self.catalog)
        return df, keys.select(self._current(table, self._chosen(keys.buckets), keys))

    def is_empty(self, names: Iterable[str] | None = None) -> bool:
        return not self._tables.folders(RECORDS, BASE, self._chosen(names))

    def put_records(self, records: DataFrame, is_new: Column | None = None) -> None:
        """Upsert full records by key, and update codes and postings for the collections that have them.

        Pass ``is_new`` to skip the key lookup that is otherwise needed to maintain the record counts.
        """
        if is_new is None:
            records, existing_df = self.look_up(records)
            records = records.join(
                existing_df.select(*RECORD_KEYS, F.lit(True).alias("_stored")),
                RECORD_KEYS,
                "left",
            )
            is_new = F.isnull("_stored")
        batch = self._tables.batch_of(records, self.catalog, is_new)
        affected = self._chosen(batch.counts)
        with self.atomic(), ExitStack() as stack:
            for table, derived_df, targets in self._derived(
                RECORDS.conform(records), affected
            ):
                stack.enter_context(
                    self.meanwhile(
                        partial(self._tables.put, table, derived_df, targets, batch)
                    )
                )
            self._tables.put(
                RECORDS_IN_CELLS if "cell" in records.columns else RECORDS,
                records,
                affected,
                batch,
            )
            for name, inserted_count in batch.new.items():
                self._collections[name]["data_count"] += inserted_count

    def replace_records(
        self,
        records: DataFrame,
        names: Iterable[str] | None = None,
        in_cells: bool = False,
    ) -> None:
        """Overwrite the records of the given collections (default: all).

        Records are bucketed by key, or clustered by ``cell`` if ``in_cells`` is set. In that case, large collections
        also get a bucketed key-to-cell lookup table.
        """
        selected = self._chosen(names)

        def update_counts(df: DataFrame) -> None:
            counts = dict(
                selected.attach(df).groupBy("collection_name").count().collect()
            )
            for name in selected:
                self._collections[name]["data_count"] = counts.get(name, 0)

        with self.atomic():
            self._tables.forget(KEY_CELLS, selected)
            if in_cells:
                self._tables.replace(RECORDS_IN_CELLS, records, selected)
                update_counts(self.records(selected))
                counts = self.record_counts(selected)
                if large_collections := selected.where(
                    lambda spec: self._tables.bits_for(spec, counts[spec.name]) > 0
                ):
                    self.replace_table(
                        KEY_CELLS, self.records(large_collections), large_collections
                    )
            else:
                update_counts(records)
                self.replace_table(RECORDS, records, selected)
            for table in _DERIVED_TABLES:
                if targets := self.having(table, selected):
                    self.derive(table, targets)

    def compact(self, names: Iterable[str] | None = None) -> None:
        """Rewrite collections in full, leaving no deltas to merge on read. Compaction never runs automatically."""
        selected = self._chosen(names)
        indexed = self.indexed
        with self.atomic():
            for in_cells in (False, True):
                if target_names := [
                    name for name in selected if (name in indexed) == in_cells
                ]:
                    self.replace_records(
                        self.records(target_names), target_names, in_cells
                    )

    # Auxiliary tables

    def having(self, table: Table, names: Iterable[str] | None = None) -> Catalog:
        """Filter the given collections (default: all) to those that have ``table``."""
        return self._chosen(names).where(
            lambda spec: self._tables.has(table, spec.name)
        )

    def lagging(self, table: Table, names: Iterable[str] | None = None) -> Catalog:
        """Return the collections whose ``table`` exists but may be stale relative to their records. Reads no rows."""
        last_write = self._tables.last_write
        return self.having(table, names).where(
            lambda spec: not 0
            < last_write(RECORDS, spec.name)
            < last_write(table, spec.name)
        )

    def table(self, table: Table, names: Iterable[str] | None = None) -> DataFrame:
        return self._current(table, self._chosen(names))

    def replace_table(
        self, table: Table, df: DataFrame, names: Iterable[str] | None = None
    ) -> None:
        """Overwrite a table's rows for the given collections (default: all)."""
        selected = self._chosen(names)
        counts = self.record_counts(selected) if "record_key" in table.columns else None
        with self.atomic():
            self._tables.replace(table, df, selected, counts)

    def put_rows(self, table: Table, df: DataFrame) -> None:
        """Upsert rows into a table, replacing all existing rows with the same keys."""
        batch = self._tables.batch_of(df, self.catalog, F.lit(False))
        with self.atomic():
            self._tables.put(table, df, self._chosen(batch.counts), batch)

    def derive(self, table: Table, names: Iterable[str]) -> None:
        """Build codes or postings from the records. Subsequent writes keep them up to date."""
        selected = self._chosen(names)
        with self.atomic():
            self._tables.replace(
                table,
                self._derived_rows(table, self.records(selected), selected),
                selected,
            )

    @property
    def indexed(self) -> Catalog:
        """The collections that have an approximate index."""
        return self.having(CELLS)

    def index(self, names: Iterable[str] | None = None) -> Partition:
        """Load the index cells and their records. A filter on ``cell`` is pushed down to the file scan."""
        selected = self.indexed if names is None else self._chosen(names)
        return Partition(
            self.records(selected).where("cell is not null"), self.cells(selected)
        )

    def cells(self, names: Iterable[str] | None = None) -> DataFrame:
        return self.table(CELLS, names)

    def replace_cells(self, cells: DataFrame, names: Iterable[str]) -> None:
        self.replace_table(CELLS, cells, names)

    # Job results

    def report(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a saved report. If it does not exist and ``schema`` is given, return an empty DataFrame."""
        reports = self._manifest.state["reports"]
        if name not in reports and schema:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(StructType.fromJson(reports[name]["schema"]))
        df = reader.parquet(
            *(self.folder / folder for folder in reports[name]["folders"])
        )
        return distinct_rows(df) if reports[name].get("is_quarantine") else df

    def save_report(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to a report, and return the newly written rows read back from storage."""
        with self.atomic():
            folder = f"reports/{name}/{self._manifest.next_write()[1]}"
            df.write.parquet(self.folder / folder)
            saved_df = self.spark.read.schema(df.schema).parquet(self.folder / folder)
            reports = self._manifest.state["reports"]
            existing_folders = (
                reports[name]["folders"] if append and name in reports else []
            )
            if existing_folders and saved_df.isEmpty():
                self.folder.remove(folder)
                return empty_dataframe(self.spark, saved_df.schema)
            reports[name] = {
                "schema": df.schema.jsonValue(),
                "folders": [*existing_folders, folder],
            }
        return saved_df

    def forget_report(self, name: str) -> None:
        """Remove a report from the manifest, if present, without deleting its files; see ``unused_folders``."""
        with self.atomic():
            self._manifest.state["reports"].pop(name, None)

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to a report. Rows are deduplicated on read, so appends never scan existing data."""
        with self.atomic():
            self.save_report(name, rejected_df, append=True)
            self._manifest.state["reports"][name]["is_quarantine"] = True

    def clear_quarantines(self) -> None:
        """Remove all quarantine reports from the manifest without deleting their files; see ``unused_folders``."""
        with self.atomic():
            reports = self._manifest.state["reports"]
            for name in [
                name for name, report in reports.items() if report.get("is_quarantine")
            ]:
                del reports[name]

    def progress(self, job_name: str, default: int = -1) -> int:
        """Return the ID of the job's last committed batch."""
        return self._manifest.state["progress"].get(job_name, default)

    def set_progress(self, job_name: str, batch_id: int) -> None:
        with self.atomic():
            self._manifest.state["progress"][job_name] = batch_id

    # Files

    def unused_folders(self) -> list[str]:
        """List data folders that the manifest no longer references, for an external retention job to delete."""
        return [self.folder / folder for folder in self._unused()]

    def left_behind(self, dropped: Catalog) -> list[tuple[str, str, int]]:
        """Return the collection name, path and size in bytes of each orphaned folder of the dropped collections."""
        owners = {f"folder={spec.folder}": name for name, spec in dropped.items()}
        unused = (
            (owners.get(folder.rpartition("/")[2].partition(".")[0]), folder)
            for folder in self._unused()
        )
        return [
            (name, self.folder / folder, self.folder.size_of(folder))
            for name, folder in unused
            if name is not None
        ]

    def _unused(self) -> list[str]:
        paths = [*(table.name for table in tables.TABLES), "reports"]
        for _ in range(2):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.folder.names_in(parent)
            ]
        return sorted(
            folder
            for folder in set(paths) - self._current_folders()
            if not folder.endswith("_SUCCESS")
        )

    def _current_folders(self) -> set[str]:
        folder_lists = [self._tables.all_folders(name) for name in self._collections]
        folder_lists += [
            report["folders"] for report in self._manifest.state["reports"].values()
        ]
        return {folder for folders in folder_lists for folder in folders}

    def _remove_dropped(self) -> None:
        created_folders = {
            folder for name in self._dropped for folder in self._tables.made[name]
        }
        for folder in created_folders - self._current_folders():
            self.folder.remove(folder)
        self._dropped.clear()

    def _chosen(self, names: Iterable[str] | None) -> Catalog:
        return self.catalog if names is None else self.catalog.only(names)

    def _current(
        self, table: Table, catalog: Catalog, keys: KeySet | None = None
    ) -> DataFrame:
        """Read a table's current rows. ``keys`` prunes the scan, but the result may still include other keys."""
        clustered = (
            self.having(KEY_CELLS, catalog)
            if table is RECORDS and keys is not None
            else []
        )
        base_df = self._tables.read(
            table, BASE, [name for name in catalog if name not in clustered], keys
        )
        if clustered:
            base_df = base_df.unionByName(self._from_cells(clustered, keys))
        return self._tables.with_changes(table, base_df, catalog, keys)

    def _from_cells(self, catalog: Catalog, keys: KeySet) -> DataFrame:
        """Read records clustered by cell, pruned to the cells that contain any of the keys."""
        cells_df = keys.select(self._tables.read(KEY_CELLS, BASE, catalog, keys))
        null_cell_collections = F.expr(
            "collect_set(if(cell is null, collection_name, null))"
        )
        cells_df, metrics = checkpoint_with_metrics(
            cells_df.select(*CELL).distinct(), cellless=null_cell_collections
        )
        base_df = self._tables.read(RECORDS, BASE, catalog, keys)
        return prune_to_groups(base_df, cells_df.dropna()).union(
            base_df.where(F.isnull("cell") & in_collections(metrics["cellless"]))
        )

    def _derived(
        self, records: DataFrame, catalog: Catalog
    ) -> Iterator[tuple[Table, DataFrame, Catalog]]:
        for table in _DERIVED_TABLES:
            if targets := self.having(table, catalog):
                yield table, self._derived_rows(table, records, targets), targets

    def _derived_rows(
        self, table: Table, records: DataFrame, catalog: Catalog
    ) -> DataFrame:
        if table is tables.CODES:
            return encode(records, self.table(tables.CODEBOOKS, catalog), catalog)
        return (
            key_postings(records)
            if table is tables.KEY_POSTINGS
            else attribute_postings(records)
        )
