"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some value lies within half of r of both. Each distinct
fingerprint therefore emits every value in its half-radius Hamming ball, and a shuffle groups equal values. The
collisions are deduplicated, verified and merged into connected components. Bucket size is bounded by the size of the
ball (65 for r = 2), so duplicates cannot cause skew.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage.llm.components import connected_components
from vicinage.llm.texts import DOCUMENT_KEYS, text_bytes, text_hash, iter_word_chunks
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    filter_by_keys,
)
from vicinage.session import checkpoint

_SEED = 42

# At distance 4, the half-radius Hamming ball has 2,081 values; the next radius has 43,745.
MAX_DISTANCE = 4


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )
    return (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    carryover = []
    for chunk in iter_word_chunks(text.lower()):
        words = carryover + chunk
        shingles = list(
            map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        )
        bit_counts += _bit_counts(shingles)
        num_shingles += len(shingles)
        carryover = words[len(shingles) :]
    if carryover and not num_shingles:
        bit_counts = _bit_counts([b" ".join(carryover)])
        num_shingles = 1
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` by a bitwise majority vote over the XXH64 hashes of its word shingles.

    ASCII letters are lowercased first. All shingles are used regardless of text length, and ties resolve to 0. A text
    shorter than a shingle is treated as one shingle; a null text or one without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    return simhash(text_bytes())


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all 64-bit masks with at most ``radius`` bits set."""
    flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Instead of all pairs, a bucket emits one edge from each member to its hub, the member nearest the bucket key. If
    two members are within range via that key, both are within range of the hub, so connectivity is preserved.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    masked = fingerprints.select(
        "fingerprint",
        F.explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("mask"),
    )
    variants = masked.selectExpr("fingerprint ^ mask as variant", "mask")
    bucket_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    hub = F.first("mask").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collisions = variants.withColumn("hub", hub).where("mask != hub")
    endpoints = "variant ^ mask, variant ^ hub"
    pairs = collisions.selectExpr(
        f"least({endpoints}) as a", f"greatest({endpoints}) as b"
    ).distinct()
    return pairs.where(f"bit_count(a ^ b) <= {max_distance}")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = checkpoint(
        docs.select(
            "doc_id", text_hash(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.expr("min(doc_id) first"), F.expr("count(*) rows")
        )
    )
    labels = connected_components(hamming_ball_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )

    # Most fingerprints belong to a single document and have no edges, so leave them out of the lookup table.
    duplicates = distinct.join(labels, "fingerprint", "left").where(
        "component is not null or rows > 1"
    )
    members = checkpoint(
        duplicates.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) as component"
        )
    )
    min_ids, size = checkpoint_with_size(
        members.groupBy("component").agg(F.min("first").alias("lowest"))
    )
    labeled = broadcast_or_salted_join(
        members, min_ids, ["component"], size=size
    ).select("fingerprint", "lowest")
    component_lookup, size = checkpoint_with_size(labeled)
    joined = broadcast_or_salted_join(
        hashed, component_lookup, ["fingerprint"], "left", size
    )
    return joined.withColumn("component_id", F.coalesce("lowest", "doc_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group) for each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, including empty and null
    texts. Duplicate rows get the same result. ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns regardless of their names.

    Rows tied for the smallest id, such as duplicate rows, count as one document and are all kept.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).where(
        "not doc_id <=> component_id"
    )
    duplicate_keys, size = checkpoint_with_size(
        duplicates.select(F.struct(*DOCUMENT_KEYS).alias("document"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", text_hash()).alias("document")
    )
    return filter_by_keys(keyed_docs, duplicate_keys, "left_anti", size).select("row.*")
