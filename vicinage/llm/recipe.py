"""Operator configuration shared by the queries and the corpus pipeline."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.llm.mixing import Margin, Mixture, calibrate, tempered_margin
from vicinage.llm.packing import pack_documents
from vicinage.llm.texts import ddl_to_arrow_schema, batch_of
from vicinage.llm.tokenizing import SharedEncoder
from vicinage.llm.topics import fit_topics, word_buckets
from vicinage.llm.toxicity import ToxicityModel, fit_toxicity
from vicinage.llm.url_filter import RULES_SCHEMA

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

PASSAGE_WORDS = 50

# Sample half the tokens, split evenly across sources, upweighting less common languages and topics.
KEEP_FRACTION = 0.5
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.165, "fr": 0.165, "es": 0.12}
TOPICS = 12

# This tokenizer drops whitespace and its tokens never cross word boundaries, so it can be applied word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
BEST_FIT_END_ID = 0

QUANTIZATION_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5

SEARCH_HITS = 20

EMBEDDING_DIM = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches([batch_of(URL_RULES, ddl_to_arrow_schema(RULES_SCHEMA))])
    )


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for model evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_mixing_stats(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct plus the mixing columns. ``tokens`` matches its packed token count."""
    tokens = (
        SharedEncoder(docs.sparkSession, tokenizer_path(), by_word=True).token_count()
        + 1
    )
    stat_columns = tokens.alias("tokens"), word_buckets().alias("buckets")
    return docs.select(
        F.struct("*").alias("row"), "doc_id", "lang", "source", *stat_columns
    )


def margins(
    docs: DataFrame, tokens: Column | None = None, buckets: Column | None = None
) -> list[Margin]:
    """Build the topic (fitted on ``docs``), language and source margins. Source is last, so it is met most closely."""
    buckets = word_buckets() if buckets is None else buckets
    topic = fit_topics(docs, buckets, TOPICS).topic(buckets)
    topics = Margin("topic", topic, {str(topic_id): 1 for topic_id in range(TOPICS)})
    languages = Margin("lang", F.col("lang"), LANGUAGE_WEIGHTS)
    return [
        tempered_margin(docs, topics, languages, KEEP_FRACTION, tokens),
        languages,
        Margin("source", F.col("source")),
    ]


def calibrate_mixture(stats: DataFrame) -> Mixture:
    """Calibrate the mixture from checkpointed ``with_mixing_stats`` output, to avoid rereading the text."""
    return calibrate(
        stats,
        margins(stats, F.col("tokens"), F.col("buckets")),
        KEEP_FRACTION,
        F.col("tokens"),
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack_documents(
        docs, tokenizer_path(tokenizer_dir), END_ID, SEQUENCE_TOKENS, by_word=True
    )
