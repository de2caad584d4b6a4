"""Point-in-time reads over the stored records and a write log.

At a given timestamp, a field takes its value from the highest-``seq`` write logged so far, or else from the stored
record. Reads are never joined to all the writes of their record, which would be quadratic for a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.functions.vector_text import canonical_text
from vicinage.operators import ordering
from vicinage.operators.lookups import get_fields
from vicinage.operators.neighbours import nearest
from vicinage.operators.skew import fits_broadcast, checkpoint_with_size, filter_by_keys
from vicinage.operators.upserts import FIELD_KEYS, RECORD_KEYS
from vicinage.operators.validation import IS_VECTOR_WRITE
from vicinage.session import checkpoint

_ALWAYS, _FOREVER = -(2**63), 2**63 - 1


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, independent of the session time zone."""
    return F.expr(
        f"bigint(cast({timestamp_col} - timestamp_ntz '1970-01-01' as decimal(25, 6)) * 1000000)"
    )


def fields_as_of(
    lookups: DataFrame, writes: DataFrame, records: DataFrame
) -> DataFrame:
    """Run ``get_fields`` as of each lookup's ``requested_at``. ``seq`` identifies the accepted write that set the value.

    Reads and writes are unioned into one timeline per field, and the latest write is forward-filled.
    """
    reads = get_fields(lookups, records).withColumnRenamed("requested_at", "moment")
    write_struct = f"struct(seq, if({IS_VECTOR_WRITE}, null, field_value) as field_value, vector) as written"
    changes = filter_by_keys(writes, lookups.select(*RECORD_KEYS)).selectExpr(
        *FIELD_KEYS, "logged_at as moment", "seq", write_struct
    )
    timeline = checkpoint(reads.unionByName(changes, allowMissingColumns=True))
    # Writes have no lookup_id and nulls sort first, so a read sees writes with the same timestamp.
    order_by = ["moment", "lookup_id", "field_pos", "seq"]
    filled = ordering.with_running_aggregate(
        timeline, FIELD_KEYS, order_by, ordering.MAX, F.col("written"), "latest"
    )
    value = F.coalesce(
        canonical_text("latest.vector"), "latest.field_value", "field_value"
    )
    return filled.where("lookup_id is not null").select(
        "lookup_id", "field_pos", "field_name", value.alias("field_value"), "latest.seq"
    )


def vector_versions(writes: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's vector history (SCD Type 2), with ``valid_from`` and ``valid_until`` in microseconds.

    A write is valid from its arrival until a higher ``seq`` first arrives. If one arrived earlier, it is never valid.
    """
    valid_from = to_microseconds("logged_at").alias("valid_from")
    vector_writes = checkpoint(
        writes.where(IS_VECTOR_WRITE).select(*RECORD_KEYS, "seq", "vector", valid_from)
    )
    # A duplicate row gets an empty validity interval, so no separate deduplication step is needed.
    write_versions = ordering.with_running_aggregate(
        vector_writes,
        RECORD_KEYS,
        [F.desc("seq")],
        ordering.MIN,
        F.col("valid_from"),
        "valid_until",
        include_current=False,
    )
    first_writes, size = checkpoint_with_size(
        vector_writes.groupBy(*RECORD_KEYS).agg(
            F.min("valid_from").alias("valid_until")
        )
    )
    stored = records.select(*RECORD_KEYS, "vector", F.lit(_ALWAYS).alias("valid_from"))
    if fits_broadcast(first_writes, size):
        stored = stored.join(F.broadcast(first_writes), RECORD_KEYS, "left")
    else:
        stored = checkpoint(stored.join(first_writes, RECORD_KEYS, "left"))
    valid_until = F.coalesce("valid_until", F.lit(_FOREVER))
    return (
        stored.unionByName(write_versions.drop("seq"))
        .withColumn("valid_until", valid_until)
        .where("valid_from < valid_until")
    )


def nearest_as_of(
    requests: DataFrame, writes: DataFrame, records: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each request's ``topk`` nearest records as of its ``requested_at``, using one join for all timestamps."""
    queries = requests.where("requested_at is not null").withColumn(
        "as_of", to_microseconds("requested_at")
    )
    return nearest(
        queries,
        catalog.usable(vector_versions(writes, records)),
        ["request_id"],
        as_of=True,
    )
