"""Convert writes of any kind into patches, and upsert patches into records.

A *patch* is one row per record with the fields to set: ``vector`` (null keeps the stored value) and ``attrs``.
Patches from a sequenced ``source``, such as a write log, also carry each field's sequence number in ``field_seqs``.
Records store those numbers per source, so a late or duplicate write never overwrites a newer one, even across batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.functions.vector_text import VECTOR_FIELD, canonical_text
from vicinage.operators.skew import checkpoint_with_size, filter_by_keys
from vicinage.operators.validation import IS_VECTOR_WRITE, accepted

RECORD_KEYS = ["collection_name", "record_key"]
FIELD_KEYS = [*RECORD_KEYS, "field_name"]

_PATCH_DEFAULTS = {
    "vector": "cast(null as array<float>)",
    "attrs": "cast(map() as map<string, string>)",
    "field_seqs": "cast(map() as map<string, bigint>)",
    "source": "''",
}


def as_patches(df: DataFrame) -> DataFrame:
    """Convert rows, unique per record, to patches. Without ``field_seqs`` they always overwrite stored values."""
    exprs = [
        name if name in df.columns else f"{default} as {name}"
        for name, default in _PATCH_DEFAULTS.items()
    ]
    return df.selectExpr(*RECORD_KEYS, *exprs)


def _as_sequenced_patches(df: DataFrame, source: str | None) -> DataFrame:
    return as_patches(
        df.withColumn("source", F.lit(source)) if source else df.drop("field_seqs")
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate accepted field writes, keeping the one with the highest ``seq`` for each field."""
    payload = (
        f"struct(seq, if({IS_VECTOR_WRITE}, null, field_value) as field_value, vector)"
    )
    return (
        writes.groupBy(*FIELD_KEYS)
        .agg(F.expr(f"max_by({payload}, seq) as latest"))
        .select(*FIELD_KEYS, "latest.*")
    )


def build_field_patches(writes: DataFrame, source: str | None = None) -> DataFrame:
    """Build patches from accepted field writes. Without a ``source``, ``seq`` only orders writes within this batch."""
    fields = (
        get_latest_writes(writes)
        .groupBy(*RECORD_KEYS)
        .agg(
            F.expr("first(vector, true) as vector"),
            F.expr(
                "map_from_entries(collect_list(if(vector is null, struct(field_name, field_value), null))) as attrs"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(field_name, seq))) as field_seqs"
            ),
        )
    )
    return _as_sequenced_patches(fields, source)


def build_vector_patches(
    df: DataFrame, seq_col: str, source: str | None = None
) -> DataFrame:
    """Build patches that set each record's vector from its row with the highest ``seq_col`` value."""
    latest = df.groupBy(*RECORD_KEYS).agg(
        F.expr(f"max_by(vector, {seq_col}) as vector"),
        F.expr(f"map('{VECTOR_FIELD}', max({seq_col})) as field_seqs"),
    )
    return _as_sequenced_patches(latest, source)


def build_attribute_patches(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Build patches that set one attribute. The input must have one row per record."""
    return as_patches(
        df.select(
            *RECORD_KEYS, F.create_map(F.lit(name), value.cast("string")).alias("attrs")
        )
    )


def apply_patches(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Merge patches into records and return only the upserted records.

    ``added`` counts a record's new fields, and ``moved`` flags a changed vector. ``stored`` is null for a new
    record; otherwise it holds the previous state: ``had_vector``, ``cell`` and ``centre_distance``.
    """
    stored = records.select(*RECORD_KEYS, F.struct(*records.columns).alias("stored"))

    def should_overwrite(field: str) -> str:
        return f"coalesce(field_seqs[{field}] > stored.field_seqs[concat(source, ':', {field})], true)"

    vector_expr = f"if(vector is not null and {should_overwrite(repr(VECTOR_FIELD))}, vector, stored.vector)"
    return patches.join(stored, RECORD_KEYS, "left").selectExpr(
        *RECORD_KEYS,
        f"{vector_expr} as vector",
        f"{vector_expr} is distinct from stored.vector as moved",
        f"""map_zip_with(coalesce(stored.attrs, map()), attrs,
            (name, old, new) -> if({should_overwrite("name")}, coalesce(new, old), coalesce(old, new))) as attrs""",
        """map_zip_with(coalesce(stored.field_seqs, map()),
            transform_keys(field_seqs, (name, seq) -> concat(source, ':', name)),
            (name, old, new) -> greatest(old, new)) as field_seqs""",
        """int(vector is not null and stored.vector is null)
            + size(array_except(map_keys(attrs), coalesce(map_keys(stored.attrs), array()))) as added""",
        """if(stored is null, null,
            struct(stored.vector is not null as had_vector, stored.cell, stored.centre_distance)) as stored""",
    )


def compact_log(writes: DataFrame) -> DataFrame:
    """Compact accepted field writes to the latest full log row per field, with a count of ``superseded`` writes."""
    value_cols = [
        name
        for name in writes.columns
        if name not in (*FIELD_KEYS, "vector", "superseded")
    ]
    return (
        writes.drop("vector")
        .dropDuplicates(["seq"])
        .groupBy(*FIELD_KEYS)
        .agg(
            F.max_by(F.struct(*value_cols), "seq").alias("latest"),
            F.expr("count(*) - 1 as superseded"),
        )
        .select(*FIELD_KEYS, "latest.*", "superseded")
    )


def count_replies(checked_writes: DataFrame, records: DataFrame) -> DataFrame:
    """Count the ``added`` fields, ``overwritten`` fields and ``rejected`` writes for each ``call_id``."""
    writes, size = checkpoint_with_size(
        checked_writes.select("seq", "call_id", *FIELD_KEYS, "reason").distinct()
    )
    first_writes = (
        accepted(writes)
        .groupBy(*FIELD_KEYS)
        .agg(F.expr("min_by(call_id, seq) as call_id"))
    )
    fields_expr = f"if(vector is null, map_keys(attrs), array_append(map_keys(attrs), '{VECTOR_FIELD}')) as stored_fields"
    stored = filter_by_keys(records, writes.select(*RECORD_KEYS), size=size).selectExpr(
        *RECORD_KEYS, fields_expr
    )
    new_fields = first_writes.join(stored, RECORD_KEYS, "left").where(
        "array_contains(stored_fields, field_name) is not true"
    )
    counts = writes.selectExpr(
        "call_id", "0 as added", "int(reason is null) as valid", "1 as sent"
    ).unionByName(
        new_fields.selectExpr("call_id", "1 as added", "0 as valid", "0 as sent")
    )
    return counts.groupBy("call_id").agg(
        F.expr("sum(added) as added"),
        F.expr("sum(valid - added) as overwritten"),
        F.expr("sum(sent - valid) as rejected"),
    )


def compute_net_changes(writes: DataFrame, records: DataFrame) -> DataFrame:
    """Return the fields with a net change after the accepted writes, with ``seq``, ``old_value`` and ``new_value``."""
    latest, size = checkpoint_with_size(get_latest_writes(writes))
    stored = filter_by_keys(records, latest.select(*RECORD_KEYS), size=size).selectExpr(
        *RECORD_KEYS, "attrs", "vector as old_vector"
    )
    old_vector_text = canonical_text(F.expr(f"if({IS_VECTOR_WRITE}, old_vector, null)"))
    values = latest.join(stored, RECORD_KEYS, "left").select(
        *FIELD_KEYS,
        "seq",
        F.coalesce(old_vector_text, F.expr("attrs[field_name]")).alias("old_value"),
        F.coalesce(canonical_text("vector"), F.col("field_value")).alias("new_value"),
    )
    return values.where("old_value is distinct from new_value")
