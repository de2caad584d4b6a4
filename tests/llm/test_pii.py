"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.frames import frame, physical_plan
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries
from vicinage.llm.pii import BootstrapConfig, find_personal_data

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def learned(spans) -> dict[str, str]:
    return {span.value: span.kind for span in spans.where("learned").collect()}


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@._-+ ()1a𝒳é\n", "a@b.c", "10.0.0.255", "256", "00"]
    fragments += ["4111111111111111", "4111 1111", "+1 (555) 010-9999"]
    rows = [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(800)
    ] + edge_case_documents()
    rows += [
        (1000, "a@b.c_d@e.f"),
        (1001, "+30569309025904"),
        (1001, "+30569309025904"),
        (None, "x@y.z"),
    ]
    rows += [
        (1002, "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000001.2.3.4 99999999999.2.3.4")
    ]
    spans = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    expected = {
        (row[0], *span, row[1][span[1] : span[2]])
        for row in rows
        for span in reference_spans(row[1])
    }
    assert collect_sorted_tuples(
        spans.where("not learned").select("doc_id", "kind", "start", "end", "value")
    ) == sort_rows(expected)
    assert {kind for _, kind, *_ in expected} == set(PII_PATTERNS)
    assert "Python" not in physical_plan(spans)


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_backtracking(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@" + "b." * 150_000,
        "+1" + "(" * 300_000,
    ]
    rows = [(n, f"{run}; me@example.org") for n, run in enumerate(runs)] + [
        (9, "x@y.z " * 20_000)
    ]
    counts = find_personal_data(documents(spark, rows)).groupBy("doc_id").count()
    assert collect_sorted_tuples(counts) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
        (9, 20_000),
    ]


def contact_notes() -> list[tuple]:
    notes = [f"please call me at +1 202 555 01{n:02d}" for n in range(40)]
    notes += [f"call me at 555-017{n}" for n in range(6)]
    notes += [f"my pager is 555-017{n}" for n in range(6)] + ["my pager is 0800-555-99"]
    notes += [f"write to user{n}@example.org" for n in range(8)] + [
        "write to kim[at]example[dot]org"
    ]
    notes += [f"one of the 192.0.2.{n}" for n in range(9)] + [
        "one of the 2024-01-31",
        "one of the lot " * 400,
    ]
    notes += [f"customer code KD-77{n}00" for n in range(6)] + ["release 3.14.159"]
    return [
        (n, f"{random_text(n, 5)}. {note}. {'z' * (n + 1)}")
        for n, note in enumerate(notes)
    ]


def test_bootstrapping_iteratively_learns_new_identifiers_from_seeds(spark, any_limits):
    seeds = [("customer", f"KD-77{n}00") for n in range(5)] + [(None, "3.14.159")]
    spans = find_personal_data(
        documents(spark, contact_notes()),
        frame(spark, "kind string, value string", seeds),
    )
    assert learned(spans) == {
        **{f"555-017{n}": "phone" for n in range(6)},
        "0800-555-99": "phone",
        "kim[at]example[dot]org": "email",
        **{f"KD-77{n}00": "customer" for n in range(6)},
    }
    texts, confidence = dict(contact_notes()), {}
    for span in spans.collect():
        assert texts[span.doc_id][span.start : span.end] == span.value
        confidence[span.value] = span.confidence
    assert (
        confidence["0800-555-99"]
        < confidence["555-0170"]
        < confidence["+1 202 555 0100"]
        == 1
    )


def reference_bootstrap(
    notes: list[list[str]], config: BootstrapConfig
) -> dict[str, tuple[float, str]]:
    """Map each detected identifier to (confidence, kind). Each note is two words, an identifier, then more words."""
    values_by_pattern = defaultdict(list)
    phrase_counts = Counter()
    for first, second, value, *rest in notes:
        phrase_counts.update(
            [first, second, *rest, *map(" ".join, pairwise([first, second, *rest]))]
        )
        for pattern in (
            f"{second} _",
            f"{first} {second} _",
            f"_ {rest[0]}",
            f"_ {rest[0]} {rest[1]}",
        ):
            values_by_pattern[pattern].append(value)
    graph = [
        set(matches)
        for cue, matches in values_by_pattern.items()
        if len(matches) >= config.min_cue_rate * phrase_counts[cue.strip("_ ")]
    ]
    known = {
        note[2]: (1.0, kind) for note in notes for kind, *_ in reference_spans(note[2])
    }
    while True:
        candidates = defaultdict(list)
        for values, kind in (
            (values, kind) for values in graph for kind in PII_PATTERNS
        ):
            support_scores = [
                known[value][0]
                for value in values & known.keys()
                if known[value][1] == kind
            ]
            if (
                len(support_scores) >= config.min_support
                and (confidence := sum(support_scores) / (len(values) + 1))
                >= config.min_confidence
            ):
                for value in values - known.keys():
                    candidates[value].append((confidence, kind))
        if not candidates:
            return known
        known |= {value: max(predictions) for value, predictions in candidates.items()}


def test_bootstrapping_matches_reference_on_random_notes(spark):
    rng = random.Random(1)
    config = BootstrapConfig(min_confidence=0.593, min_cue_rate=0.3)
    notes = []
    cues = [
        (cue, rng.choice(["u{}@example.org", "192.0.2.{}"]), rng.random())
        for cue in random_text(0, 60).split()
    ]
    for note_id in range(900):
        cue, template, seed_rate = rng.choice(cues)
        value = (
            template.format(rng.randrange(200))
            if rng.random() < seed_rate
            else f"ID-70{rng.randrange(10, 80)}"
        )
        notes.append(
            [
                rng.choice(["see", "ask", "use"]),
                cue,
                value,
                *random_text(note_id, 4).split(),
            ]
        )
    spans = find_personal_data(
        documents(spark, [(n, " ".join(note)) for n, note in enumerate(notes)]),
        bootstrap=config,
    )
    actual = {span.value: span for span in spans.collect()}
    expected = reference_bootstrap(notes, config)
    assert {value: span.kind for value, span in actual.items()} == {
        value: kind for value, (_, kind) in expected.items()
    }
    assert [actual[value].confidence for value in expected] == pytest.approx(
        [confidence for confidence, _ in expected.values()]
    )
    assert 10 < sum(span.learned for span in actual.values()) < 70


def test_cue_words_match_in_full_regardless_of_length_or_distance(spark):
    long_word, separator = "rückruf" * 30, "." * 200
    values = [*(f"+1 202 555 01{n:02d}" for n in range(8)), "555-0170"]
    notes = [f"hotline {separator} {value}" for value in values] + [
        f"a{long_word} 192.0.2.{n}" for n in range(8)
    ]
    notes += [f"a{long_word} node-0017", f"b{long_word} node-0018"]
    spans = find_personal_data(documents(spark, list(enumerate(notes))))
    assert learned(spans) == {"555-0170": "phone", "node-0017": "ip"}


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_and_does_not_flag_clean_documents(spark, data_dir):
    expected = []
    for doc_id, text in run_reference_sql(
        data_dir, "SELECT doc_id, text FROM documents"
    ):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_tuples(queries.personal_data(spark, data_dir)) == sort_rows(
        expected
    )
