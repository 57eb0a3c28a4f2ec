"""Test base PII spans against reference regexes, and the spans added by weak supervision. All PII is synthetic."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np

from playlake.llm import queries
from playlake.llm.pii.model import estimate_reliabilities
from playlake.llm.pii.spans import find_candidate_spans, find_personal_data
from tests.compare import physical_plan
from tests.llm.brute_force import BASE_PATTERNS, find_base_pii_spans
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

PII_FRAGMENTS = [
    *"..@@ -+()0😀\n",
    *"a b.c x@y.z 1.2.3.4 255 256 007".split(),
    "4111 1111 1111 1111",
    "+1 (415) 555",
]


def collect_base_spans(spark, rows):
    result = find_personal_data(documents(spark, rows)).collect()
    return Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.base))
        for row in result
    )


def test_base_spans_in_fuzzed_text_and_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        *((doc_id, "".join(rng.choices(PII_FRAGMENTS, k=40))) for doc_id in range(600)),
        *make_edge_case_rows(),
    ]
    expected = Counter(
        (doc_id, tuple(find_base_pii_spans(text))) for doc_id, text in rows
    )
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_PATTERNS)
    assert collect_base_spans(spark, rows) == expected


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    long_texts = [
        "a" * 200_000 + " @ dot ",
        "7" * 200_000,
        "1-" * 100_000,
        "+1" + " " * 200_000,
        "Ab " * 70_000,
    ]
    long_email = "a@" + "b." * 100_000 + "c"
    many_emails = "x@y.z " * 10_000
    expected = [(0, ())] * len(long_texts) + [
        (1, (("email", 0, len(long_email)),)),
        (2, tuple(find_base_pii_spans(many_emails))),
    ]
    assert collect_base_spans(
        spark, [*((0, text) for text in long_texts), (1, long_email), (2, many_emails)]
    ) == Counter(expected)


def test_labeling_functions_add_spans_without_false_positives(spark):
    positives = {
        "Please call (415) 555-2671 today.": ("localphone", "(415) 555-2671"),
        "Write to jo.bloggs [at] gmail [dot] com now.": (
            "spelledemail",
            "jo.bloggs [at] gmail [dot] com",
        ),
        "My SSN is 219-09-9999, sadly.": ("account", "219-09-9999"),
        "Pay to IBAN DE89 3704 0044 0532 0130 00 please.": (
            "account",
            "DE89 3704 0044 0532 0130 00",
        ),
        "Set password=b7db7aa4a5fcc78305 here.": ("secret", "b7db7aa4a5fcc78305"),
        "They were born on 1984-03-07 at home.": ("birthdate", "1984-03-07"),
        "The cook lives at 221B Baker Street now.": ("address", "221B Baker Street"),
        "Dear Maria Okonkwo, hello.": ("person", "Maria Okonkwo"),
        "Pay by card 4111 1111 1111 1111 only.": ("card", "4111 1111 1111 1111"),
    }
    negatives = [
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 for that.",
        "Your order 219-09-9999 has left, ISBN 978-3-16-148410-0.",
        "It came out on 1984-03-07 under the General Public License.",
        "Use password=000000000a as a stand-in, or version 300.1.2.3.",
        generate_text(1, 200),
    ]
    texts = [*positives, *negatives] * 5
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    actual = {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in result
    }
    assert actual == {
        text: [positives[text]] if text in positives else [] for text in texts
    }


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracy, true_labels, -true_labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert np.allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        accuracy,
        atol=0.02,
    )


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_personal_data_query(spark, small_dir):
    plan = physical_plan(
        find_candidate_spans(queries.read_table(spark, small_dir, "documents"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    result = queries.personal_data(spark, small_dir)
    expected = Counter()
    spans_by_doc = {}
    for doc_id, text in read_stored_rows(small_dir):
        spans = find_base_pii_spans(text)
        spans_by_doc[doc_id] = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        expected[
            (
                doc_id,
                *counts,
                sha256(",".join(spans_by_doc[doc_id]).encode()).hexdigest(),
            )
        ] += 1
    assert collect_multiset(result.drop("spans")) == expected
    assert all(
        set(spans_by_doc[row.doc_id]) <= set(row.spans.split(","))
        for row in result.collect()
    )
