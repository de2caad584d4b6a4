"""Vector validation and basic vector arithmetic.

A vector is *valid* if it matches its collection's dimension and all elements are finite. A valid vector is
*usable* for search unless the metric is COSINE and it is a zero vector, which has no direction.

The checks read the ``vector`` column and, unless passed explicit values, the ``dim`` and ``metric`` columns added by
``Catalog.attach``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vicinage.functions.distance import COSINE, dot

# Three codegen loops are faster than one interpreted lambda. They return null, not false, if an element is null.
_IS_FINITE_SQL = """((array_contains(vector, float('nan')) or array_contains(vector, float('inf'))
    or array_contains(vector, float('-inf'))) <=> false)"""
_IS_ZERO_SQL = "(not exists(vector, element -> element != 0))"


def is_zero() -> Column:
    return F.expr(_IS_ZERO_SQL)


def is_valid(dim: int | None = None) -> Column:
    return F.expr(f"size(vector) = {dim or 'dim'} and {_IS_FINITE_SQL}")


def is_usable(dim: int | None = None, metric: str | None = None) -> Column:
    is_cosine = metric == COSINE if metric else f"metric = '{COSINE}'"
    return F.expr(
        f"size(vector) = {dim or 'dim'} and {_IS_FINITE_SQL} and not ({is_cosine} and {_IS_ZERO_SQL})"
    )


def vector_validation_error(for_search: bool = False) -> Column:
    """Return the reason the vector is invalid (or unusable, with ``for_search``), or null if it passes."""
    zero_cosine_clause = (
        f"when metric = '{COSINE}' and {_IS_ZERO_SQL} then 'zero_cosine'"
        if for_search
        else ""
    )
    return F.expr(
        f"""case when vector is null then 'no_vector' when size(vector) != dim then 'wrong_dim'
        when not {_IS_FINITE_SQL} then 'not_finite' {zero_cosine_clause} end"""
    )


def fingerprint() -> dict[str, Column]:
    """Return two independent 64-bit hashes of the vector, used to detect duplicates without comparing arrays."""
    return {
        "_print_a": F.expr("xxhash64(1, vector)"),
        "_print_b": F.expr("xxhash64(2, vector)"),
    }


def l2_normalize(vector: Column) -> Column:
    """Divide a non-zero vector by its L2 norm in double precision, then cast back to floats."""
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.size(vector))
    return F.zip_with(
        vector, norms, lambda element, norm: (element / norm).cast("float")
    )


def is_close(a: Column, b: Column, tolerance: float) -> Column:
    """Return whether two vectors differ by less than the tolerance in every element."""
    return (
        F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y)))
        < tolerance
    )
