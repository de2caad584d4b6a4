"""Element-wise means of vectors per group, with partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are summed in slices of this many scalar SUM columns. This lets one code-generated hash aggregate
# handle any mix of vector lengths, with a sixteenth of the rows that exploding every element would produce.
_SLICE_WIDTH = 16


def mean_vectors(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``record_count`` and the element-wise ``mean`` of ``vector`` in double precision."""
    slice_mean_exprs = ", ".join(
        f"sum(double(get(vector, _at + {i}))) / count(*)" for i in range(_SLICE_WIDTH)
    )
    slices = (
        df.withColumn(
            "_at", F.expr(f"explode(sequence(0, size(vector) - 1, {_SLICE_WIDTH}))")
        )
        .groupBy(*group_cols, "_at")
        .agg(
            F.expr(f"array({slice_mean_exprs}) as _means"),
            F.expr("count(*) as record_count"),
        )
    )
    mean_expr = "array_compact(flatten(sort_array(collect_list(struct(_at, _means)))._means)) as mean"
    return slices.groupBy(*group_cols).agg(
        F.expr("max(record_count) as record_count"), F.expr(mean_expr)
    )
