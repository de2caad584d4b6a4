"""Queries that run each corpus operator on a directory of tables, replacing large outputs with hashes."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.llm import recipe
from vicinage.llm.best_fit import tokenize_and_split, place_pieces
from vicinage.llm.clustering import cluster_vectors, quantize_vectors
from vicinage.llm.exact_dedup import exact_duplicate_groups
from vicinage.llm.lexical_search import ranked_search
from vicinage.llm.pii import PII_KINDS, find_personal_data
from vicinage.llm.recipe import read_table
from vicinage.llm.simhash import near_duplicate_groups
from vicinage.llm.substrings import remove_duplicate_spans
from vicinage.llm.texts import DOCUMENT_KEYS, text_hash
from vicinage.llm.top_k import quantize, top_k
from vicinage.llm.toxicity import THRESHOLD, score_toxicity
from vicinage.llm.url_filter import filter_urls
from vicinage.llm.warc import (
    chunk_pages,
    read_archives,
    summarize_records,
    write_archives,
)
from vicinage.session import checkpoint, new_temp_path


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's validated PII counts by kind, a hash of those spans, and all spans as a string."""
    docs = read_table(spark, sf_dir, "documents")
    is_base = ~F.col("learned")
    span = F.concat_ws(":", "kind", "start", "end").alias("span")

    def concat_spans(condition: Column) -> Column:
        entry = F.struct(
            "start", F.array_position(F.lit(PII_KINDS), F.col("kind")), span
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, entry)))["span"], ","
        )

    counts = [
        F.count_if(is_base & (F.col("kind") == kind)).alias(f"n_{kind}")
        for kind in PII_KINDS
    ]
    by_document = find_personal_data(docs).groupBy(
        F.struct(*DOCUMENT_KEYS).alias("document")
    )
    pii_stats = by_document.agg(
        *counts,
        concat_spans(is_base).alias("base"),
        concat_spans(F.lit(True)).alias("spans"),
    )
    all_docs = docs.select(F.struct("doc_id", text_hash()).alias("document")).join(
        pii_stats, "document", "left"
    )
    columns = [
        *(f"n_{kind}" for kind in PII_KINDS),
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
    ]
    return all_docs.fillna(0).fillna("").select("document.doc_id", *columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = recipe.toxicity_model(docs, sf_dir)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model).select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )
    return scores.withColumn("converged", F.lit(model.label_model.converged))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule or alias."""
    return filter_urls(
        read_table(spark, sf_dir, "pages"), recipe.url_rules(spark)
    ).drop("url")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id kept from that group."""
    groups = exact_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = recipe.pack(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that duplicate a passage of an earlier document, and hash the remaining text."""
    cleaned = remove_duplicate_spans(
        read_table(spark, sf_dir, "documents"), recipe.PASSAGE_WORDS
    )
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document is sampled and its probability, calibrated by topic, language and source."""
    doc_stats = checkpoint(
        recipe.with_mixing_stats(read_table(spark, sf_dir, "documents")).drop("row")
    )
    mixture = recipe.calibrate_mixture(doc_stats)
    return mixture.plan(doc_stats, F.col("tokens")).withColumn(
        "unmet_share", F.lit(max(mixture.unmet.values()))
    )


def archive_round_trip(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and summarize each record."""
    archive_dir = target or new_temp_path(spark, "archives")
    write_archives(chunk_pages(read_table(spark, sf_dir, "pages")), archive_dir)
    records = summarize_records(read_archives(spark, archive_dir))
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id refers_to",
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product after quantization."""
    vectors = quantize(
        read_table(spark, sf_dir, "embeddings"),
        "vec_id",
        "embedding",
        recipe.QUANTIZATION_SCALE,
    )
    queries = vectors.where(F.col("id") % recipe.QUERY_EVERY == 0)
    return top_k(
        queries, vectors, recipe.NEIGHBOURS, exclude_self=True
    ).withColumnRenamed("id", "vec_id")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical relevance for each benchmark item."""
    items = read_table(spark, sf_dir, "benchmark").selectExpr(
        "item_id as query_id", "text"
    )
    hits = ranked_search(
        read_table(spark, sf_dir, "documents"), items, recipe.SEARCH_HITS
    )
    return hits.withColumnRenamed("query_id", "item_id")


def best_fit_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position after best-fit packing, with a checksum of its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    capacity = recipe.SEQUENCE_TOKENS
    pieces = tokenize_and_split(
        docs, recipe.tokenizer_path(), recipe.BEST_FIT_END_ID, capacity, by_word=True
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's cluster and distance, with the cluster inertia, total inertia and centroid hash."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = quantize_vectors(
        embeddings,
        "vec_id",
        "embedding",
        recipe.EMBEDDING_DIM,
        recipe.QUANTIZATION_SCALE,
    )
    clustering = cluster_vectors(
        vectors, recipe.CLUSTERS, recipe.CLUSTER_ROUNDS, recipe.CLUSTER_SEED
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    summary_columns = {
        "cluster_inertia": F.get(
            F.lit(clustering.inertias).cast("array<long>"), "cluster"
        ),
        "inertia": F.lit(clustering.inertia).cast("long"),
        "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
    }
    return clustering.members.withColumnRenamed("id", "vec_id").withColumns(
        summary_columns
    )
