"""Tests for license scanning against brute-force block-template matching. Notices are synthetic."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest

from reelmart.llm.license_notices import Template
from reelmart.llm.licenses import NO_DELIMITER, match_blocks, scan_licenses
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_candidate_filters_preserve_all_matching_blocks(spark, threshold):
    rng = random.Random(0)

    def sample_words(count):
        return rng.choices("abcde", [8, 4, 2, 1, 1], k=count)

    template_words = [sample_words(rng.randint(2, 9)) for _ in range(25)]
    blocks = [[sample_words(rng.randint(1, 25)) for _ in range(3)] for _ in range(100)]
    expected = [
        (doc_id, block_idx, template_idx, "label", float(containment))
        for doc_id, doc_blocks in enumerate(blocks)
        for block_idx, block in enumerate(doc_blocks)
        for template_idx, bigrams in enumerate(
            set(pairwise(words)) for words in template_words
        )
        if (containment := Fraction(len(bigrams & set(pairwise(block))), len(bigrams)))
        >= Fraction(str(threshold))
    ]
    docs_df = create_documents_df(
        spark, enumerate(".\n".join(map(" ".join, doc_blocks)) for doc_blocks in blocks)
    )
    templates = [
        Template("label", "family", " ".join(words)) for words in template_words
    ]
    assert_rows_equal(match_blocks(docs_df, templates, threshold), expected)


def test_classifies_license_notices(spark):
    expected = {
        "Licensed under the GNU General\n * Public License,\n * version 3.": ["gpl-3"],
        "Under the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "Released under the BSD license.": [],
        "Shared as CC BY-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-sa",
        ],
        "All of the rights were reserved.": [],
        "That is all.\nRights reserved for later.": [],
        "Licensed under the Apache License, Version 2.0": ["apache-2"],
        "This is free and unencumbered software released into the wide world": [
            "unlicense"
        ],
    }
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(expected.values())
    assert [row.score for row in rows] == [1, 1, 0, 1, 0, 0, 1, 0.8]


def test_matches_multi_paragraph_license_without_block_delimiter(spark):
    clauses = [generate_text(n, 30) for n in range(3)]
    template = Template("house-rules", "house", "\n\n".join(clauses))
    docs_df = create_documents_df(
        spark,
        [(1, f"{generate_text(9)}\n\n{template.text}"), (2, clauses[0]), (3, None)],
    )
    rows = (
        scan_licenses(docs_df, [template], block_end=NO_DELIMITER)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == [["house-rules"], [], []]


def test_rejects_template_with_fewer_than_two_words(spark):
    with pytest.raises(ValueError, match="at least two words"):
        match_blocks(create_documents_df(spark, []), [Template("mit", "mit", "MIT!")])
