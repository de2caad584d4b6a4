"""Inverted indexes: narrow, sorted postings tables that let scans select keys without reading the records.

Parquet cannot push down predicates on map entries or patterns like ``*abc*``. Instead, each attribute is indexed as a
separate row with its text and numeric values, and each key as one row per trigram. The options of an entire table of
scans can then be combined into a single pushdown filter. ``scans`` must be the output of ``check_scans``. Every record
has at least one row in each table, so a newer version always supersedes an older one.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vicinage.catalog import isin_sql
from vicinage.functions.attributes import parse_number, matches_condition
from vicinage.functions.patterns import key_trigrams, pattern_trigrams_column
from vicinage.operators.pruning import (
    MAX_FILTER_BRANCHES,
    MAX_FILTER_VALUES,
    prune_to_groups,
)
from vicinage.operators.scans import SCAN_KEYS, passes_pattern
from vicinage.operators.skew import broadcast_or_salted_join, checkpoint_with_size
from vicinage.operators.upserts import RECORD_KEYS

_ATTRIBUTE = ["collection_name", "attr"]
_TRIGRAM = ["collection_name", "trigram"]

# Longer values are indexed by their SHA-256 digest, which has 64 characters and so cannot equal an unhashed value.
_LONGEST_TEXT = 63

# Postings size is quadratic in key length, so longer keys get one posting under a sentinel that every pattern reads.
_LONGEST_KEY, _LONG_KEYS = 256, 0


def _normalize_posting_text(text: Column) -> Column:
    return F.when(F.octet_length(text) > _LONGEST_TEXT, F.sha2(text, 256)).otherwise(
        text
    )


def _normalize_posting_number(number: Column) -> Column:
    """Normalize -0.0 to 0.0, because Parquet filters treat -0.0 as less than 0.0."""
    return number + F.lit(0.0)


def attribute_postings(records: DataFrame) -> DataFrame:
    entries = records.select(
        *RECORD_KEYS, F.explode_outer("attrs").alias("attr", "value")
    )
    text = _normalize_posting_text(F.col("value"))
    number = _normalize_posting_number(parse_number(F.col("value")))
    return entries.select(
        *RECORD_KEYS, "attr", text.alias("text"), number.alias("number")
    )


def key_postings(records: DataFrame) -> DataFrame:
    hashes = F.array_distinct(
        F.transform(key_trigrams(F.col("record_key")), lambda trigram: F.hash(trigram))
    )
    trigrams = F.when(
        F.length("record_key") > _LONGEST_KEY, F.array(F.lit(_LONG_KEYS))
    ).otherwise(hashes)
    return records.select(*RECORD_KEYS, F.explode(trigrams).alias("trigram"))


def _merge_conditions_sql(conditions: Sequence[Row]) -> str:
    """Merge all conditions on one attribute into a compact SQL predicate."""
    eq_values, ne_values = (
        [cond.operand for cond in conditions if cond.op == op] for op in ("=", "!=")
    )
    upper_bounds, lower_bounds = (
        [cond.bound for cond in conditions if cond.op.startswith(sign)] for sign in "<>"
    )
    if len(ne_values) > 1:
        return "true"
    predicates = [isin_sql("text", eq_values)]
    predicates += [f"not {isin_sql('text', ne_values)}"] if ne_values else []
    predicates += [f"number <= double('{max(upper_bounds)}')"] if upper_bounds else []
    predicates += [f"number >= double('{min(lower_bounds)}')"] if lower_bounds else []
    return " or ".join(predicates)


def _build_pushdown_filter(conditions: DataFrame) -> str:
    """Build a pushdown filter for the postings that may satisfy any of the conditions.

    If the scans reference too many attributes for one filter, attributes are merged across collections and, if needed,
    bucketed into name ranges. The text operands in each bucket are then covered by a single min/max range.
    """
    conditions = conditions.select(*_ATTRIBUTE, "op", "operand", "bound").distinct()
    by_attribute = defaultdict(list)
    for cond in (condition_rows := conditions.take(MAX_FILTER_VALUES + 1)):
        by_attribute[cond.collection_name, cond.attr].append(cond)
    if (
        len(condition_rows) <= MAX_FILTER_VALUES
        and len(by_attribute) <= MAX_FILTER_BRANCHES
    ):
        branches = [
            f"{isin_sql('collection_name', [name])} and {isin_sql('attr', [attr])} and ({_merge_conditions_sql(attr_conditions)})"
            for (name, attr), attr_conditions in by_attribute.items()
        ]
        return " or ".join(branches) or "false"

    bucket = F.ntile(MAX_FILTER_BRANCHES).over(
        Window.partitionBy(F.isnull("attr")).orderBy("attr")
    )
    ranges = (
        conditions.join(
            conditions.select("attr").distinct().withColumn("part", bucket), "attr"
        )
        .groupBy("part")
        .agg(
            *(F.expr(f"hex({agg_func}(attr))") for agg_func in ("min", "max")),
            F.expr("bool_or(op = '!=')"),
            *(
                F.expr(
                    f"hex(coalesce({agg_func}(operand) filter (where op = '='), ''))"
                )
                for agg_func in ("min", "max")
            ),
            F.expr("coalesce(max(bound) filter (where op like '<%'), double('-inf'))"),
            F.expr("coalesce(min(bound) filter (where op like '>%'), double('inf'))"),
        )
    )
    branches = [
        f"""attr >= string(X'{min_attr}') and attr <= string(X'{max_attr}')
            and ({has_not_equal} or text >= string(X'{min_text}') and text <= string(X'{max_text}')
            or number <= double('{upper_bound}') or number >= double('{lower_bound}'))"""
        for _, min_attr, max_attr, has_not_equal, min_text, max_text, upper_bound, lower_bound in ranges.collect()
    ]
    return " or ".join(branches)


def select_by_conditions(scans: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``scan_id`` and key for each record matching a scan's pattern and all its conditions (one or more)."""
    exploded = scans.select(
        *SCAN_KEYS,
        "_pattern",
        F.size("_conditions").alias("needed"),
        F.inline("_conditions"),
    )
    is_numeric = F.col("op").isin("<", "<=", ">", ">=")
    operands = {
        "operand": F.when(
            F.col("op").isin("=", "!="), _normalize_posting_text(F.col("operand"))
        ),
        "bound": F.when(is_numeric, _normalize_posting_number(F.col("number"))),
    }
    conditions = exploded.withColumns(operands).where(
        "attr is not null and (operand is not null or bound is not null)"
    )
    conditions, size = checkpoint_with_size(conditions.drop("number"))
    joined = broadcast_or_salted_join(
        postings.where(_build_pushdown_filter(conditions)),
        conditions,
        _ATTRIBUTE,
        size=size,
    )
    matched = joined.where(
        matches_condition(*map(F.col, ["op", "text", "number", "operand", "bound"]))
    )
    match_counts = (
        matched.where(passes_pattern(F.col("_pattern")))
        .groupBy(*SCAN_KEYS, "record_key", "needed")
        .count()
    )
    return match_counts.where("count = needed").select(*SCAN_KEYS, "record_key")


def with_rarest_trigram(scans: DataFrame, trigram_counts: DataFrame) -> DataFrame:
    """Add the least frequent ``trigram`` in each scan's pattern and the number of keys containing it (``holders``).

    Both are null if the pattern has no trigram. Stale counts affect performance but not correctness.
    """
    scan_trigrams = scans.select(
        *SCAN_KEYS, F.explode(pattern_trigrams_column("key_pattern")).alias("trigram")
    )
    scan_trigrams, size = checkpoint_with_size(
        scan_trigrams.withColumn("trigram", F.hash("trigram"))
    )
    matched = broadcast_or_salted_join(
        prune_to_groups(trigram_counts, scan_trigrams.select(*_TRIGRAM)),
        scan_trigrams,
        _TRIGRAM,
        size=size,
    )
    grouped = matched.unionByName(scan_trigrams, allowMissingColumns=True).groupBy(
        "scan_id", "trigram"
    )
    frequencies = grouped.agg(F.expr("coalesce(max(count), 0) as holders"))
    rarest = frequencies.groupBy("scan_id").agg(
        F.expr("min(struct(holders, trigram)) as rarest")
    )
    return scans.join(rarest.select("scan_id", "rarest.*"), "scan_id", "left")


def select_by_pattern(scans: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``scan_id`` and key for each record matching a scan's pattern. Each scan must have a ``trigram``."""
    lookup_trigrams = F.expr(
        f"explode(array_distinct(array(trigram, {_LONG_KEYS}))) as trigram"
    )
    scan_trigrams, size = checkpoint_with_size(
        scans.select(*SCAN_KEYS, "_pattern", lookup_trigrams)
    )
    joined = broadcast_or_salted_join(
        prune_to_groups(postings, scan_trigrams.select(*_TRIGRAM)),
        scan_trigrams,
        _TRIGRAM,
        size=size,
    )
    return joined.where(passes_pattern(F.col("_pattern"))).select(
        *SCAN_KEYS, "record_key"
    )
