"""Column expressions for the L2, IP and COSINE distance metrics. Smaller values always mean closer vectors.

Floats are widened to doubles and summed from left to right. The block scorer in
``vicinage.operators.scoring`` does the same, so both produce identical distances.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

L2, IP, COSINE = "L2", "IP", "COSINE"
METRICS = (L2, IP, COSINE)


def _total(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return _total(F.zip_with(a, b, lambda x, y: x.cast("double") * y))


def l2_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance."""
    return _total(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    )


def ip_distance(a: Column, b: Column) -> Column:
    """Return the negated inner product."""
    return F.lit(0.0) - dot(a, b)


def cosine_distance(a: Column, b: Column) -> Column:
    """Return one minus the cosine similarity, clamped to [0, 2], or null if either vector is zero."""
    unclamped = F.lit(1.0) - F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
    # Bind the value to a lambda variable to avoid recomputing the sums in each branch.
    return F.transform(
        F.array(unclamped), lambda d: F.when(d < 0, 0.0).when(d > 2, 2.0).otherwise(d)
    )[0]


_DISTANCE_FUNCTIONS = {L2: l2_distance, IP: ip_distance, COSINE: cosine_distance}


def distance(metric: str, a: Column, b: Column) -> Column:
    return _DISTANCE_FUNCTIONS[metric](a, b)


def distance_by_metric(metric: Column, a: Column, b: Column) -> Column:
    """Return the distance using each row's own metric."""
    non_l2_distance = F.when(metric == IP, ip_distance(a, b)).otherwise(
        cosine_distance(a, b)
    )
    return F.when(metric == L2, l2_distance(a, b)).otherwise(non_l2_distance)
