"""Test PII detection against reference regular expressions. All names and numbers are synthetic."""

import hashlib
import random
import re

from reelmart.llm import queries
from reelmart.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.co",
    "x.y+z@mail-1.example.org",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    " ",
    "\n",
    "(",
    ")",
    "1.2.3.4",
    "255.0.00255.0",
    "256.1.1.1",
    "4111 1111 1111 1111",
    "4111111111111112",
    "0",
    "12",
    "+1 (555) 010-0199",
    "+4111111111111111",
    "+378282246310005",
    "word",
    "a@b",
    "é",
    "😀",
]


def reference_pii_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (regex, is_valid)) in enumerate(RULES.items())
        if kind != "email" or "@" in text
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_seed_spans_match_reference_rules(spark, mixed_rows, tmp_path):
    rng = random.Random(0)
    fuzz_rows = [(5000 + n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(600)]
    rows = mixed_rows + fuzz_rows + fuzz_rows[:5] + [(None, "a@b.co")]
    expected = []
    for doc_id, text in rows:
        seeds = reference_pii_spans(text or "")
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in seeds)
        counts = ([seed[0] for seed in seeds].count(kind) for kind in RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    result = queries.personal_data(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    seeds_only = [
        (
            *row[:6],
            ",".join(span for span in row.spans.split(",") if "identifier" not in span),
        )
        for row in result
    ]
    assert_rows_equal(seeds_only, expected)


def test_trusted_patterns_discover_identifiers_iteratively(spark):
    texts = [
        f"Reach me at user{n}@example.org {generate_text(n, 2)}" for n in range(60)
    ]
    texts += [
        f"Reach me at AB-{7000 + n} {generate_text(n + 100, 2)}" for n in range(12)
    ]
    # This pattern matches no seeds, only the first pattern's identifiers plus one new identifier.
    texts += [
        f"{generate_text(n, 1)} member number AB-{7000 + n} {generate_text(n + 200, 2)}"
        for n in range(13)
    ]
    # Duplicates of a single seed are not enough to make a pattern trusted.
    texts += ["Order code a@b.co shipped"] * 40 + ["Order code ZZ-123456 shipped"]
    docs_df = create_documents_df(spark, enumerate(texts))

    def find_identifiers(steps, min_confidence=0.6):
        rows = find_personal_data(
            docs_df, BootstrapConfig(min_confidence, steps=steps)
        ).collect()
        spans = ((row.doc_id, span) for row in rows for span in row.spans)
        return {
            texts[doc_id][span.start : span.end]
            for doc_id, span in spans
            if span.kind == "identifier"
        }

    assert find_identifiers(1) == {f"AB-{7000 + n}" for n in range(12)}
    assert find_identifiers(3) == {f"AB-{7000 + n}" for n in range(13)}
    # At this threshold, iteration 2 finds nothing new but raises the scores iteration 3 depends on.
    assert find_identifiers(3, min_confidence=0.7) == {
        f"AB-{7000 + n}" for n in range(13)
    }


def test_bootstrapping_continues_while_scores_increase(spark):
    # Synthetic addresses and numbers. The second pattern is not trusted until iteration 4.
    texts = [f"Reach me at user{n}@example.org" for n in range(60)]
    texts += [f"Reach me at AB-{7000 + n}" for n in range(15)]
    texts += [f"Member number AB-{7000 + n}" for n in range(16)]
    masked_df = mask_personal_data(create_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        masked_df.filter("doc_id >= 75").select("text"),
        [("Member number [IDENTIFIER]",)] * 16,
    )


def test_masking_replaces_only_pii_spans(spark):
    filler = "😀 é\n" * 700
    masked_texts = {
        "a@b.co": "[EMAIL]",
        f"{filler}1.2.3.4,{filler} x@y.org!": f"{filler}[IP],{filler} [EMAIL]!",
        "Call +378282246310005 now": "Call [PHONE] now",
        "1.2.3.4@5.6.7.8 and 4111-1111-1111-1111": "[EMAIL] and [CARD]",
        "9.9.9.9; " * 5_000: "[IP]; " * 5_000,
    }
    non_pii_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a." * 100_000 + "1",
        "version 2.0 of 1999",
    ]
    rows = make_edge_case_documents() + [
        *enumerate([*masked_texts, *non_pii_texts], 100),
        (100, "a@b.co"),
        (None, "a@b.co"),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [(doc_id, masked_texts.get(text, text)) for doc_id, text in rows]
    assert_rows_equal(
        masked_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )
