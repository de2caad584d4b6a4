"""Read and write JSON Lines files.

Unlike CSV, this format distinguishes nulls from empty strings and escapes line breaks, so any key round-trips and
large files remain splittable.
"""

from pyspark.sql import DataFrame, SparkSession

# Fail on malformed lines instead of returning null rows, and lift the string length limit.
TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}


def write_text(df: DataFrame, path: str) -> None:
    df.write.options(**TEXT_OPTIONS).json(path)


def read_text(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Recursively read a folder of JSON Lines files."""
    return (
        spark.read.schema(schema)
        .options(**TEXT_OPTIONS, recursiveFileLookup=True)
        .json(path)
    )
