"""Tests for benchmark decontamination against brute-force alignment of all item-document pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.benchmark_index import BenchmarkIndex, Matching
from reelmart.llm.cgk import compute_edit_distances
from reelmart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from reelmart.llm.tables import read_table
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df


def fewest_edits(item, passage):
    costs = [0] * (len(passage) + 1)
    for word in item:
        row = [costs[0] + 1]
        for pos, passage_word in enumerate(passage):
            row.append(
                min(
                    costs[pos] + (word != passage_word), costs[pos + 1] + 1, row[-1] + 1
                )
            )
        costs = row
    return min(costs)


def apply_random_edits(words, num_edits, rng):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return words


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_edit_distance_matches_reference(item, passage):
    assert compute_edit_distances(np.array([item]), np.array([passage])) == [
        fewest_edits(item, passage)
    ]


def test_near_duplicate_search_meets_target_recall_without_false_positives():
    rng = random.Random(0)
    items = [generate_text(n, rng.randint(8, 70)).split() for n in range(20)]
    texts = []
    for n in range(400):
        item = items[n % len(items)]
        edited_item = apply_random_edits(item, len(item) // 5 + 3 * (n % 7 == 0), rng)
        texts.append(
            [
                *generate_text(n + 100, n % 3 * 8).split(),
                *edited_item,
                *generate_text(n + 900, n % 2 * 8).split(),
            ]
        )
    ground_truth = {
        (row, item_idx): distance
        for row, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if 2 * len(set(item) & set(text)) > len(set(item))
        and (distance := fewest_edits(item, text)) <= len(item) // 5
    }
    index = BenchmarkIndex.build(pa.array(map(" ".join, items)), Matching())
    matches = index.search(pa.array(map(" ".join, texts))).tolist()
    assert all(ground_truth[row, item] <= distance for row, item, distance in matches)
    assert len(matches) >= 0.95 * len(ground_truth) > 300


@pytest.mark.parametrize("taken, put", [(1, 0), (0, 1), (1, 1)])
def test_finds_item_with_one_edited_span_at_any_position(taken, put):
    # Synthetic items, deliberately corrupted, both with and without surrounding text.
    items = [generate_text(n, n).split() for n in (5, 9, 15, 21, 30, 41, 50, 59)]
    texts, expected = [], set()
    for item_idx, item in enumerate(items):
        span_len = len(item) // 5
        for pos in range(len(item) - taken * span_len + 1):
            edited_item = " ".join(
                item[:pos]
                + ["other"] * (put * span_len)
                + item[pos + taken * span_len :]
            )
            for text in (
                edited_item,
                f"{generate_text(pos + 100, 20)} {edited_item} {generate_text(pos + 200, 20)}",
            ):
                expected.add((len(texts), item_idx))
                texts.append(text)
    index = BenchmarkIndex.build(pa.array(map(" ".join, items)), Matching())
    assert {
        (row, item) for row, item, _ in index.search(pa.array(texts)).tolist()
    } == expected


@pytest.mark.parametrize("taken, put", [(1, 0), (0, 1), (1, 1)])
def test_meets_target_recall_with_edited_span_in_each_half(taken, put):
    # Synthetic items, deliberately corrupted.
    rng = random.Random(0)
    items = [generate_text(n, rng.randint(20, 59)).split() for n in range(300)]

    def edit_random_span(words, span_len):
        pos = rng.randrange(len(words) - span_len)
        return (
            words[:pos] + ["other"] * (put * span_len) + words[pos + taken * span_len :]
        )

    texts = []
    for item in items:
        middle, span_len = len(item) // 2, len(item) // 10
        texts.append(
            " ".join(
                edit_random_span(item[:middle], span_len)
                + edit_random_span(item[middle:], span_len)
            )
        )
    index = BenchmarkIndex.build(pa.array(map(" ".join, items)), Matching())
    assert sum(
        row == item for row, item, _ in index.search(pa.array(texts))
    ) >= 0.95 * len(items)


def test_finds_injected_benchmark_passages_in_sample_data(spark, sample):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        (item_id, normalize(text))
        for item_id, text in read_table_rows(sample, "benchmark", "item_id", "text")
    ]
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        text = normalize(text)
        matched_ids = [
            str(item_id) for item_id, item_text in sorted(items) if item_text in text
        ]
        expected.append((doc_id, bool(matched_ids), ",".join(matched_ids)))
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample).drop("fewest_edits"), expected
    )


def test_finds_all_leaks_when_benchmark_is_split_into_blocks(spark):
    items = [(n, generate_text(n + 50, 20)) for n in range(6)]
    docs_df = create_documents_df(
        spark, [(n, f"{generate_text(n)} {text}") for n, text in items], 1
    )
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, items), block_bytes=400)
    assert_rows_equal(leaks_df, [(n, n, 0) for n, _ in items])


def test_flag_and_drop_combine_matches_from_all_blocks(spark):
    items = [(n, generate_text(n + 50, 20)) for n in range(4)]
    all_items_doc = (None, " ".join(text for _, text in items))
    docs_df = create_documents_df(
        spark,
        [*items, all_items_doc, all_items_doc, (9, generate_text(9)), (10, None)],
        1,
    )
    flagged_df = flag_contaminated(
        docs_df, create_benchmark_df(spark, items), block_bytes=300
    )
    assert_rows_equal(
        flagged_df.selectExpr(
            "doc_id", "contaminated", "string(item_ids)", "fewest_edits"
        ),
        [(n, True, f"[{n}]", 0) for n, _ in items]
        + [(None, True, "[0, 1, 2, 3]", 0)] * 2
        + [(9, False, "[]", None), (10, False, "[]", None)],
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, items), block_bytes=300
    )
    assert_rows_equal(clean_df.select("doc_id"), [(9,), (10,)])


@pytest.mark.parametrize("operator", [find_leaks, flag_contaminated, drop_contaminated])
def test_single_block_plan_searches_once_without_shuffle(
    spark, sample, capsys, operator
):
    operator(
        read_table(spark, sample, "documents"),
        create_benchmark_df(spark, [(1, generate_text(1, 9))]),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("apply(") == 1 and "Exchange" not in plan
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "Où est la très grande bibliothèque de la ville aujourd hui"
    items = [
        (1, item),
        (1, item),
        (None, generate_text(99)),
        (2, None),
        (3, ""),
        (4, "one two"),
    ]
    quoted_item = "“OÙ est—la TRÈS grande, bibliothèque de la ville aujourd’hui?”"
    contaminated_rows = [
        (100, f"{generate_text(8, 20_000)}\n{quoted_item}"),
        (None, generate_text(99)),
        (40, item),
    ]
    # An item split across adjacent rows must not match.
    clean_rows = make_edge_case_documents() + [(101, item[:21]), (102, item[21:])]
    docs_df = create_documents_df(
        spark, clean_rows + contaminated_rows + contaminated_rows, 1
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert clean_df.schema == docs_df.schema
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)
    assert (
        drop_contaminated(docs_df, create_benchmark_df(spark, [])).count()
        == docs_df.count()
    )
