"""Detect personal data (PII) by bootstrapping from seed entities, using only DataFrame operations.

The seeds are validated e-mail addresses, IP addresses, card numbers and phone numbers. Adjacent words yield context
patterns such as ``call me _``. Patterns and the identifiers they match form a bipartite graph, which is scored
iteratively (Agichtein and Gravano, "Snowball", 2000): a pattern is trusted if most of its identifiers are known to be
of one kind. Trusted patterns propagate that kind to their other identifiers, which may qualify further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage.llm.texts import DOCUMENT_KEYS, text_hash, text_or_empty
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    prefilter_by_keys,
)
from vicinage.session import checkpoint

# The regex for each seed kind. Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows
# on arbitrarily long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = list(SEED_PATTERNS)

# Candidate identifiers: letters and digits joined by punctuation, or space-separated digit groups. Each must contain
# a digit, an "@" or a bracketed "at".
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9._%+@-])(?=[A-Za-z._%+-]*+(?:[0-9@]|\([0-9]|[\[(]at[\])]))"
    r"[+(]?[A-Za-z0-9]++(?:(?:[._%+@:/()\[\]-]{1,2}+|(?<=[0-9])\)? \(?(?=[0-9]))[A-Za-z0-9]++)*+"
)
_IDENTIFIER_HINT_PATTERN = r"[0-9@]|[\[(]at[\])]"

# Matches up to the end of the second word, regardless of word length or separators.
_TWO_WORDS_PATTERN = r"^(?:\P{L}*+\p{L}++){1,2}"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern. Confidence decays with each hop from the seeds, so propagation terminates."""

    # Minimum number of distinct known identifiers of one kind that the pattern must match.
    min_support: int = 3
    # Minimum value of their summed confidence / (all distinct identifiers the pattern matches + 1).
    min_confidence: float = 0.6
    # Minimum fraction of the phrase's occurrences that are next to an identifier. This rules out "of the _".
    min_cue_rate: float = 0.05
    min_identifier_chars: int = 6


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), checksum_term
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column, min_chars: int) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(F.length(value) >= min_chars)
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return every regex match with the length of the preceding gap and its context patterns."""
    text = F.col("text")

    def search(kind: str | None, regex: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(regex), 0).alias("values")
        gaps = F.split(text, regex).alias("gaps")
        return F.when(
            text.rlike(regex),
            F.struct(F.lit(kind).cast("string").alias("kind"), values, gaps),
        )

    texts = docs.select("doc_id", text_hash(), text_or_empty().alias("text")).where(
        text.rlike(_IDENTIFIER_HINT_PATTERN)
    )
    searches = F.array(
        *(
            search(kind, regex)
            for kind, regex in [*SEED_PATTERNS.items(), (None, _IDENTIFIER_PATTERN)]
        )
    )
    results = texts.select(*DOCUMENT_KEYS, F.inline(searches)).withColumn(
        "next", F.slice("gaps", 2, F.size("values"))
    )
    matches = results.selectExpr(
        *DOCUMENT_KEYS,
        "kind",
        "posexplode(arrays_zip(values, gaps, next)) as (place, hit)",
    )

    before = F.reverse(
        _extract_words(
            F.reverse(F.regexp_extract(F.reverse("hit.gaps"), _TWO_WORDS_PATTERN, 0))
        )
    ).alias("before")
    after = _extract_words(F.regexp_extract("hit.next", _TWO_WORDS_PATTERN, 0)).alias(
        "after"
    )
    patterns = """array_compact(array(
        get(before, 0) || ' _', get(before, 1) || ' ' || get(before, 0) || ' _',
        '_ ' || get(after, 0), '_ ' || get(after, 0) || ' ' || get(after, 1))) as patterns"""
    with_context = matches.where("hit.values is not null").select("*", before, after)
    return with_context.selectExpr(
        *DOCUMENT_KEYS,
        "kind",
        "place",
        "hit.values as value",
        "length(hit.gaps) as gap",
        patterns,
    )


def _extract_mentions(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return seed mentions with their ``kind``, plus identifiers that overlap no seed, which have a null kind."""
    window = Window.partitionBy(*DOCUMENT_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(F.col("gap") + F.length("value")).over(
        window.partitionBy(*DOCUMENT_KEYS, "kind").orderBy("place")
    )
    matches = (
        _extract_matches(docs)
        .distinct()
        .repartition(*DOCUMENT_KEYS)
        .withColumn("end", end)
    )
    valid = matches.where(_is_valid(F.col("kind"), F.col("value"), min_chars))
    spans = valid.withColumn("start", F.col("end") - F.length("value"))

    is_seed = F.col("kind").isNotNull()
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        window.orderBy("start", ~is_seed)
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    mentions = spans.withColumn("is_free", is_seed | ~overlaps_seed).where("is_free")
    return mentions.select(*DOCUMENT_KEYS, "kind", "start", "end", "value", "patterns")


def _phrase_counts(docs: DataFrame, phrases: DataFrame, size: int) -> DataFrame:
    """Count corpus occurrences of the hashed unigrams and bigrams. The prefilter may let a few others through."""
    words = docs.select(_extract_words(text_or_empty()).alias("words")).withColumn(
        "next", F.slice("words", 2, F.size("words"))
    )
    pairs = words.selectExpr("inline(arrays_zip(words, next)) as (word, following)")
    ngrams = pairs.selectExpr(
        "stack(2, xxhash64(word), nvl2(following, xxhash64(word, following), null)) as phrase"
    )
    return (
        prefilter_by_keys(ngrams, phrases, size)
        .groupBy("phrase")
        .agg(F.count("*").alias("occurrences"))
    )


def _pattern_graph(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return edges from each sufficiently specific ``pattern`` to its values, with their count as ``instances``."""
    edges = (
        mentions.select("value", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .count()
    )
    totals = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    words = _extract_words(F.col("pattern"))
    hashed = totals.withColumn("phrase", F.xxhash64(F.get(words, 0), F.get(words, 1)))
    supported, size = checkpoint_with_size(
        hashed.where(F.col("instances") >= bootstrap.min_support)
    )
    if size:
        with_counts = supported.join(
            _phrase_counts(docs, supported.select("phrase"), size), "phrase"
        )
        supported, size = checkpoint_with_size(
            with_counts.where(f"mentions >= {bootstrap.min_cue_rate} * occurrences")
        )
    return broadcast_or_salted_join(
        edges.drop("count"),
        supported.select("pattern", "instances"),
        ["pattern"],
        size=size,
    )


def _most_confident_kind(candidates: DataFrame, key: str) -> DataFrame:
    best_per_key = candidates.groupBy(key).agg(
        F.max(F.struct("confidence", "kind")).alias("claim")
    )
    return best_per_key.select(key, "claim.kind", "claim.confidence")


def _propagate_from_seeds(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, int]:
    """Return the ``kind`` and ``confidence`` of each seed or discovered ``value``, and the size of that table."""
    graph, is_growing = checkpoint_with_size(graph)
    known, size = checkpoint_with_size(
        _most_confident_kind(seeds.withColumn("confidence", F.lit(1.0)), "value")
    )
    while is_growing:
        evidence = broadcast_or_salted_join(graph, known, ["value"], size=size).groupBy(
            "pattern", "kind", "instances"
        )
        # Decimal sums are order-independent, so results are deterministic for patterns at the threshold.
        confidence = "double(sum(cast(confidence as decimal(10, 9)))) / (instances + 1) as confidence"
        scored = evidence.agg(F.expr(confidence), F.count("*").alias("support"))
        is_trusted = (F.col("support") >= bootstrap.min_support) & (
            F.col("confidence") >= bootstrap.min_confidence
        )
        trusted, trusted_size = checkpoint_with_size(
            _most_confident_kind(scored.where(is_trusted), "pattern")
        )

        extracted = _most_confident_kind(
            broadcast_or_salted_join(graph, trusted, ["pattern"], size=trusted_size),
            "value",
        )
        previous_size = size
        known, size = checkpoint_with_size(
            known.unionByName(extracted.join(known, "value", "left_anti"))
        )
        is_growing = size > previous_size
    return known, size


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``value`` and ``confidence``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans of the four built-in kinds are the leftmost
    regex matches that pass validation; different kinds may overlap. ``learned`` spans overlap none of these and mark
    every mention of a discovered identifier. ``seeds`` may add known entities (``kind``, ``value``) of any kind, such
    as a few customer numbers. Ties on confidence go to the kind that sorts last alphabetically.

    Texts are searched in full regardless of length; null or empty texts have no spans. Duplicate rows count once, and
    null ids are treated like any other. Seeds with nulls and other columns are ignored. Empty input returns no rows.
    """
    mentions = checkpoint(_extract_mentions(docs, bootstrap.min_identifier_chars))
    validated = mentions.where("kind is not null").drop("patterns")
    entities = validated.select("kind", "value")
    if seeds is not None:
        entities = entities.unionByName(seeds.select("kind", "value").dropna())
    known, size = _propagate_from_seeds(
        _pattern_graph(docs, mentions, bootstrap), entities, bootstrap
    )

    learned = broadcast_or_salted_join(
        mentions.where("kind is null").drop("kind", "patterns"),
        known,
        ["value"],
        size=size,
    )
    seed_spans = validated.withColumns(
        {"confidence": F.lit(1.0), "learned": F.lit(False)}
    )
    return seed_spans.unionByName(learned.withColumn("learned", F.lit(True)))
