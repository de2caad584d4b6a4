"""Evaluate a script of CREATE, DROP and LIST commands against a catalog without executing it sequentially.

A collection exists after a valid CREATE and does not exist after a DROP, regardless of its previous state. Each
command's outcome therefore follows from the most recent such command for the same collection name.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vicinage.catalog import INDEX_TYPES, Catalog
from vicinage.functions.distance import METRICS
from vicinage.functions.patterns import matches_translated, translate_column
from vicinage.operators import ordering
from vicinage.session import checkpoint

_IS_VALID = f"collection_name != '' and dim >= 1 and index_type in {INDEX_TYPES} and metric in {METRICS}"
_IS_APPLIED = "outcome in ('created', 'dropped')"


def _collection_window() -> WindowSpec:
    return Window.partitionBy("collection_name").orderBy("command_id")


def with_outcomes(commands: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate commands and add ``outcome``: created, exists, invalid, dropped, missing, or null for other verbs."""
    commands = catalog.attach(
        commands.dropDuplicates(["command_id"]), "folder", keep_unlisted=True
    )
    exists_after = F.expr(
        f"case when verb = 'DROP' then false when verb = 'CREATE' and {_IS_VALID} then true end"
    )
    existed_before = F.last(exists_after, ignorenulls=True).over(
        _collection_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = f"""case when verb = 'DROP' then if(_in_use, 'dropped', 'missing')
        when verb = 'CREATE' and {_IS_VALID} then if(_in_use, 'exists', 'created')
        when verb = 'CREATE' then 'invalid' end"""
    with_state = commands.withColumn(
        "_in_use", F.coalesce(existed_before, F.col("folder").isNotNull())
    )
    return checkpoint(
        with_state.withColumn("outcome", F.expr(outcome)).drop("_in_use", "folder")
    )


def compute_catalog_changes(
    outcomes: DataFrame, catalog: Catalog
) -> tuple[list[str], Catalog]:
    """Return the existing collections that the script drops, and those it creates and does not later drop."""
    dropped = catalog.attach(
        outcomes.where("outcome = 'dropped'").select("collection_name")
    ).distinct()
    changes = outcomes.where(_IS_APPLIED).withColumn(
        "_next", F.lead("outcome").over(_collection_window())
    )
    created = Catalog.from_frame(changes.where("outcome = 'created' and _next is null"))
    return [row.collection_name for row in dropped.collect()], created


def build_replies(outcomes: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each CREATE and DROP with its ``reply`` (1 if applied) and the resulting ``collection_count``."""
    count_delta = F.expr(
        "case outcome when 'created' then 1 when 'dropped' then -1 else 0 end"
    )
    changes = outcomes.where("outcome is not null").select(
        "command_id", "collection_name", "outcome"
    )
    running_totals = ordering.with_running_aggregate(
        changes, [], ["command_id"], ordering.SUM, count_delta, "_growth"
    )
    return running_totals.select(
        *changes.columns,
        F.abs(count_delta).alias("reply"),
        (F.col("_growth") + len(catalog)).alias("collection_count"),
    )


def build_listings(outcomes: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``command_id`` and ``collection_name`` for each matching collection that exists when a LIST runs."""
    script = outcomes.select(
        "command_id", "verb", "collection_name", "name_pattern", "outcome"
    )
    is_list = F.expr("int(verb <=> 'LIST')")
    script = checkpoint(
        ordering.with_running_aggregate(
            script, [], ["command_id"], ordering.SUM, is_list, "lists"
        )
    )
    list_commands = script.where("verb = 'LIST'").select(
        "lists",
        "command_id",
        translate_column(F.coalesce("name_pattern", F.lit("*"))).alias("pattern"),
    )

    # A collection is visible to the LIST commands whose sequence numbers fall between its CREATE and its DROP.
    initial_state = catalog.frame.selectExpr(
        "collection_name", "'created' as outcome", "0L as lists"
    )
    events = script.where(_IS_APPLIED).unionByName(
        initial_state, allowMissingColumns=True
    )
    intervals = events.withColumn(
        "last", F.lead("lists", 1, list_commands.count()).over(_collection_window())
    )
    visible = intervals.where("outcome = 'created' and lists < last").selectExpr(
        "collection_name", "explode(sequence(lists + 1, last)) as lists"
    )
    matches = visible.join(list_commands, "lists").where(
        matches_translated(F.col("collection_name"), F.col("pattern"))
    )
    return matches.select("command_id", "collection_name")
