"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage. All stages except the last return input rows unchanged,
preserving extra columns regardless of their names. Every stage treats null text as empty, processes long text without
truncation, and returns an empty table for empty input.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from vicinage.llm import recipe
from vicinage.llm.exact_dedup import drop_exact_duplicates
from vicinage.llm.simhash import drop_near_duplicates
from vicinage.llm.toxicity import drop_toxic
from vicinage.session import checkpoint, get_session, new_temp_path
from vicinage.sources.files import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and the labels in ``sf_dir``, then drop the documents it flags.

    Predictions depend only on the text, so duplicate rows get the same result and nulls in other columns are ignored.
    """
    return drop_toxic(docs, recipe.toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ID. Null IDs sort last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates. Null IDs sort last."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the recipe's weights for learned topics, languages and sources.

    Documents with a null source or language keep their token share. Rows with the same ID use the same random draw.
    """
    stats_df = recipe.with_mixing_stats(docs)
    return (
        recipe.calibrate_mixture(checkpoint(stats_df.drop("row")))
        .sample(stats_df.drop("tokens"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the pieces with their IDs and sequence positions."""
    return recipe.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _resolve_attempt_dir(folder: Folder, stage: str) -> str:
    """Return the subdirectory with a stage's completed output, or an unused one. Partial output is left untouched."""
    names = (stage if attempt == 1 else f"{stage}-{attempt}" for attempt in count(1))
    return next(
        name
        for name in names
        if folder.exists(f"{name}/_SUCCESS") or not folder.exists(name)
    )


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output as Parquet under ``target``.

    Stages already completed there by a previous run on the same tables are skipped.
    """
    output_dir = Folder(spark, target or new_temp_path(spark, "corpus"))
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(attempt_dir := _resolve_attempt_dir(output_dir, name)):
            stage(spark, docs, sf_dir).write.parquet(output_dir / attempt_dir)
        docs = spark.read.parquet(output_dir / attempt_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target",
        help="gets one Parquet table per stage; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.target)
