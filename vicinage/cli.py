"""Vector collections and similarity search on Apache Spark."""

import argparse
import inspect
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vicinage.catalog import FLAT, INDEX_TYPES, CollectionSpec
from vicinage.collection import Collection, SavedCollection
from vicinage.functions.distance import L2, METRICS
from vicinage.jobs import (
    compression,
    daily,
    indexes,
    links,
    loads,
    scanning,
    transfer,
    writes,
)
from vicinage.plans import all_plans
from vicinage.session import get_session
from vicinage.sources.inputs import SCHEMAS, read_table
from vicinage.sources.namespace import Namespace
from vicinage.sources.text_files import read_text
from vicinage.streaming.ingest import import_stream, upsert_stream
from vicinage.streaming.replay import read_file_stream
from vicinage.streaming.search import answer_stream
from vicinage.streaming.sink import start

# What ``watch`` can follow: the job, the table that its files hold, and their format.
_STREAMS = {
    "writes": (upsert_stream, "field_writes", "parquet"),
    "lines": (import_stream, "vector_lines", "json"),
    "requests": (answer_stream, "knn_requests", "parquet"),
}


def _create(namespace: Namespace, args: Arguments) -> DataFrame:
    """Create an empty collection."""
    namespace.create(
        CollectionSpec(
            args.name, args.dim, args.index_type, args.metric, dict(args.param)
        )
    )
    return namespace.describe([args.name])


def _drop(namespace: Namespace, args: Arguments) -> None:
    """Drop collections, and print the folders that they leave in storage; a missing name is no error."""
    leaving = namespace.catalog.where(lambda spec: spec.name in args.names)
    dropped = namespace.drop(*leaving)
    for _, folder, size in namespace.left_behind(leaving):
        print(f"left behind: {folder} ({size} bytes)")
    print(f"dropped {dropped}")


def _retire(namespace: Namespace, args: Arguments) -> DataFrame:
    """Archive the collections that match a wildcard pattern to a new folder, check the archive, and drop them."""
    return transfer.archive_and_drop(namespace, args.pattern, args.path)


def _list(namespace: Namespace, args: Arguments) -> DataFrame:
    """List the collections, or those that match a wildcard pattern."""
    return namespace.names(args.pattern)


def _describe(namespace: Namespace, args: Arguments) -> DataFrame:
    """Show settings, parameters and record counts."""
    return namespace.describe(args.names or None)


def _load(namespace: Namespace, args: Arguments) -> DataFrame:
    """Bulk-load matrix rows, skipping loads that have finished before."""
    loads.resume_loads(namespace, read_table(namespace.spark, "matrix_rows", args.path))
    return loads.ledger(namespace)


def _upsert(namespace: Namespace, args: Arguments) -> None:
    """Apply a log of field writes."""
    writes.apply_writes(
        namespace, read_table(namespace.spark, "field_writes", args.path)
    )


def _import(namespace: Namespace, args: Arguments) -> DataFrame:
    """Import vectors from JSON-lines files of vector text."""
    lines = read_text(namespace.spark, SCHEMAS["vector_lines"], args.path)
    checked = writes.import_lines(namespace, lines, args.lenient)
    return checked.fillna("accepted", ["reason"]).groupBy("reason").count()


def _export(namespace: Namespace, args: Arguments) -> None:
    """Export all vectors as text to a new folder, with a subfolder per collection."""
    transfer.export_vectors(namespace.catalog, namespace.records(), args.path)


def _backup(namespace: Namespace, args: Arguments) -> None:
    """Back up all collections as text files in a new folder."""
    transfer.back_up(namespace.catalog, namespace.records(), args.path)


def _restore(namespace: Namespace, args: Arguments) -> None:
    """Restore the collections of a backup."""
    transfer.restore(namespace, args.path)


def _index(namespace: Namespace, args: Arguments) -> None:
    """Build the approximate indexes of the HNSW collections."""
    indexes.build_indexes(namespace, args.names or None)


def _compress(namespace: Namespace, args: Arguments) -> None:
    """Learn short codes for the HNSW collections, which later searches go by."""
    compression.compress(namespace, args.names or None)


def _postings(namespace: Namespace, args: Arguments) -> None:
    """Index keys and attributes, so that scans by pattern or condition need not read the records."""
    scanning.build_postings(namespace, args.names or None)


def _link(namespace: Namespace, args: Arguments) -> DataFrame:
    """Link each record of the HNSW collections to near neighbours, or mend the links after writes."""
    return links.current_neighbours(namespace, args.names or None)


def _maintain(namespace: Namespace, _: Arguments) -> DataFrame:
    """Check the indexes, and rebuild those that writes have made stale."""
    return indexes.rebuild_stale_indexes(namespace)


def _compact(namespace: Namespace, args: Arguments) -> None:
    """Rewrite collections with their changes merged in, and print the folders that are no longer used."""
    namespace.compact(args.names or None)
    print(*namespace.unused_folders(), sep="\n")


def _search(namespace: Namespace, args: Arguments) -> DataFrame:
    """Answer a table of nearest-neighbour requests."""
    return indexes.answer_requests(
        namespace, read_table(namespace.spark, "knn_requests", args.path), args.exact
    )


def _find(namespace: Namespace, args: Arguments) -> DataFrame:
    """Answer a table of nearest-neighbour requests among the records that pass a key pattern and conditions."""
    keys = scanning.matching_keys(namespace, args.pattern, args.condition)
    return indexes.answer_filtered_requests(
        namespace, read_table(namespace.spark, "knn_requests", args.path), keys
    )


def _scan(namespace: Namespace, args: Arguments) -> DataFrame:
    """List the keys that pass a pattern, a radius and a filter."""
    radius = (_vector(args.radius[0]), float(args.radius[1])) if args.radius else None
    return SavedCollection(namespace, args.name).scan(
        args.pattern, radius, args.where, args.condition
    )


def _scans(namespace: Namespace, args: Arguments) -> DataFrame:
    """Run a table of scans."""
    return scanning.scan_saved_records(
        namespace,
        read_table(namespace.spark, "saved_scans", args.path),
        in_detail=False,
    )


def _days(namespace: Namespace, args: Arguments) -> DataFrame:
    """Day by day, merge a log of writes and answer a log of lookups."""
    logs = {"field_writes": args.writes, "lookup_requests": args.lookups}
    return daily.run_daily_batches(
        namespace,
        *(read_table(namespace.spark, *log) for log in logs.items()),
        args.resume,
    )


def _get(namespace: Namespace, args: Arguments) -> DataFrame:
    """Fetch all fields of records, or the named ones."""
    collection = SavedCollection(namespace, args.name)
    return (
        collection.get_fields(args.keys, args.field)
        if args.field
        else collection.get_records(args.keys)
    )


def _watch(namespace: Namespace, args: Arguments) -> None:
    """Apply the writes or lines, or answer the requests, that appear in a folder."""
    job, table, file_format = _STREAMS[args.kind]
    writer = job(
        namespace,
        read_file_stream(namespace.spark, SCHEMAS[table], args.path, file_format),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    start(namespace.spark, writer.trigger(**trigger)).awaitTermination()


def _report(namespace: Namespace, args: Arguments) -> DataFrame:
    """Read a saved result, such as hits, ledger or rejected_writes."""
    return namespace.report(args.name)


def _nearest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the rows of a Parquet file that are nearest to one vector."""
    spec = CollectionSpec("file", args.dim, metric=args.metric)
    return Collection.from_parquet(spark, args.path, spec, args.key, args.column).knn(
        args.query, args.k
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a plan over a folder of input tables."""
    return all_plans()[args.plan](
        spark, args.data_dir, **({"target": args.target} if args.target else {})
    )


def _vector(text: str) -> list[float]:
    return [float(number) for number in text.strip("[]").split(",")]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vicinage", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, *positional: str, **options) -> Callable:
        sub = commands.add_parser(
            handler.__name__[1:],
            help=handler.__doc__,
            description=handler.__doc__,
            **options,
        )
        sub.set_defaults(handler=handler)
        for name in positional:
            sub.add_argument(name)
        if inspect.signature(handler).return_annotation is DataFrame:
            sub.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead of showing it",
            )
        return sub.add_argument

    argument = command(_create, "namespace", "name")
    argument("--dim", type=int, required=True)
    argument("--index-type", choices=INDEX_TYPES, default=FLAT)
    argument("--metric", choices=METRICS, default=L2)
    argument("--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
    command(_drop, "namespace")("names", nargs="+")
    command(_list, "namespace")("pattern", nargs="?", default="*")
    for handler in (_describe, _index, _compress, _postings, _link, _compact):
        command(handler, "namespace")("names", nargs="*")
    for handler in (_load, _upsert, _scans, _export, _backup, _restore):
        command(handler, "namespace", "path")
    command(_import, "namespace", "path")(
        "--lenient", action="store_true", help="skip tokens that are no floats"
    )
    command(_retire, "namespace", "pattern", "path")
    command(_search, "namespace", "path")(
        "--exact", action="store_true", help="be exact even with an index"
    )
    argument = command(_find, "namespace", "path")
    argument("--pattern")
    argument(
        "--condition",
        nargs=3,
        action="append",
        default=[],
        metavar=("ATTR", "OP", "OPERAND"),
    )
    argument = command(_scan, "namespace", "name")
    argument("--pattern")
    argument("--radius", nargs=2, metavar=("VECTOR", "MAX_DIST"))
    argument("--where", help="a Spark SQL predicate, such as \"attrs.state = 'live'\"")
    argument(
        "--condition",
        nargs=3,
        action="append",
        default=[],
        metavar=("ATTR", "OP", "OPERAND"),
    )
    command(_days, "namespace", "writes", "lookups")(
        "--resume", action="store_true", help="go on with a stopped run"
    )
    argument = command(_get, "namespace", "name")
    argument("keys", nargs="+")
    argument("--field", action="append")
    argument = command(_watch, "namespace", "path")
    argument("--kind", choices=_STREAMS, required=True)
    argument(
        "--every",
        help="keep running, with this pause such as '1 minute'; by default stop when caught up",
    )
    command(_maintain, "namespace")
    command(_report, "namespace", "name")

    argument = command(_nearest, "path")
    argument("query", type=_vector, help="such as [0.5,1]")
    argument("-k", type=int, default=10)
    argument("--dim", type=int, required=True)
    argument("--metric", choices=METRICS, default=L2)
    argument("--key", default="vec_id bigint", help="the key column and its type")
    argument("--column", default="embedding", help="the vector column")

    summaries = "\n".join(
        f"{name:28}{plan.__doc__.splitlines()[0]}" for name, plan in all_plans().items()
    )
    argument = command(
        _run, epilog=summaries, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    argument("plan", choices=all_plans(), metavar="plan")
    argument("data_dir")
    argument("--target", help="where a plan that saves something puts it")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        getattr(args, "target", None)
        and "target" not in inspect.signature(all_plans()[args.plan]).parameters
    ):
        parser.error(f"{args.plan} saves nothing; use --output for its result")
    spark = SparkSession.getActiveSession() or get_session()
    result = args.handler(
        Namespace(spark, args.namespace) if "namespace" in args else spark, args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=100)
