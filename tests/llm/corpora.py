"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row document digest item keep_id group_size place fingerprint component component_id text_hash cell draw
    probability sampled tokens topic score votes target kind value start end words spans ids part host path rule verdict
    address payload sha1 record_id chunk_no data id terms weights tile vector _salt _label""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMNS, "odd.`name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "an ber co dul em fa gri ho is jul ka lo mer no pa qui ros ta ur vel".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, a duplicate row and an ID with two texts."""
    return [
        (901, None, None, None, None),
        (902, "", "en", "web", 0),
        (903, " \t\n\x0b\x0c\r", "en", None, 6),
        (904, random_text(904, 220_000), None, "web", 1),
        (905, "Ünï cödé\u00a0TEXT 𝒳 İ", "de", "web", 1),
        (906, random_text(906, 70), "fr", "news", 1),
        (906, random_text(906, 70), "fr", "news", 1),
        (907, random_text(907, 60), "fr", "news", 1),
        (907, random_text(908, 60), "es", "news", 1),
        (None, random_text(906, 70), "en", "news", 1),
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("benchmark", "documents", "embeddings", "labels", "pages"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir, f'{table}.parquet')}'"
        )
    rows = connection.sql(sql).fetchall()
    assert rows
    return sort_rows(rows)
