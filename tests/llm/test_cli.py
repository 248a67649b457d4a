"""Tests for the CLI and its model files. All texts and addresses are synthetic."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmart.errors import MissingInputError
from reelmart.llm import model_files
from reelmart.llm.cli import main
from reelmart.llm.context_mixing import fit_mixing_model
from reelmart.llm.digests import fingerprint_documents
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_rows_equal

BENCHMARK_TEXT = generate_text(999, 30)
HIGH_QUALITY_DOCS = [(n, generate_text(n + 100, 300)) for n in range(12)] + [
    (20, generate_text(100, 300)),
    (21, f"{generate_text(500, 200)} {BENCHMARK_TEXT}"),
    (22, f"{generate_text(501, 200)} me@example.org released under the MIT license"),
]
LOW_QUALITY_DOCS = [
    (100 + n, (generate_text(n, 2).upper() + "!! ") * 50) for n in range(8)
]


@pytest.fixture
def tables(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in HIGH_QUALITY_DOCS[:10] + LOW_QUALITY_DOCS[:6]
    ]
    pages = [(1, "http://ads.example.org/x"), (2, "http://example.com/x")]
    return write_corpus(
        tmp_path,
        documents=HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS,
        labels=labels,
        benchmark=[(1, BENCHMARK_TEXT)],
        pages=pages,
    )


def run(corpus_dir, command, *options, table="documents"):
    output_path = f"{corpus_dir}/{command}"
    assert main([command, f"{corpus_dir}/{table}.parquet", output_path, *options]) == 0
    return output_path


def read_output_rows(output_path, *columns):
    return sorted(zip(*pq.read_table(output_path).select(columns).to_pydict().values()))


def test_saved_classifier_filters_low_quality_documents(tables):
    model_path = run(tables, "fit_quality", "--labels", f"{tables}/labels.parquet")
    assert (
        read_output_rows(
            run(tables, "filter_quality", "--model", model_path), "doc_id", "text"
        )
        == HIGH_QUALITY_DOCS
    )


def test_saved_models_match_in_memory_models(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    scores_path = run(tables, "score_language", "--model", run(tables, "fit_language"))
    in_memory_scores_df = docs_df.select(
        "doc_id", fit_mixing_model(docs_df).score("text")["bits_per_byte"]
    )
    assert_rows_equal(
        in_memory_scores_df, read_output_rows(scores_path, "doc_id", "bits_per_byte")
    )
    digests_path = run(
        tables, "fingerprint", "--model", run(tables, "fit_fingerprints")
    )
    assert_rows_equal(
        fingerprint_documents(docs_df),
        read_output_rows(digests_path, "doc_id", "digest"),
    )


def test_filters_drop_only_duplicate_or_contaminated_documents(tables):
    def get_dropped_ids(*args):
        return dict(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS).keys() - dict(
            read_output_rows(run(tables, *args), "doc_id", "text")
        )

    assert get_dropped_ids("deduplicate") == {20}
    assert get_dropped_ids(
        "decontaminate", "--benchmark", f"{tables}/benchmark.parquet"
    ) == {21}


def test_scans_write_masked_text_license_labels_and_url_verdicts(tables):
    expected_masked = [
        (n, text.replace("me@example.org", "[EMAIL]"))
        for n, text in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ]
    assert read_output_rows(run(tables, "mask"), "doc_id", "text") == expected_masked
    labels = read_output_rows(run(tables, "label_licenses"), "doc_id", "labels")
    assert [row for row in labels if row[1]] == [(22, ["mit"])]
    rules_path = f"{tables}/rules.parquet"
    pq.write_table(pa.table({"verdict": ["block"], "pattern": ["||ads."]}), rules_path)
    verdicts_path = run(tables, "judge_urls", "--rules", rules_path, table="pages")
    assert read_output_rows(verdicts_path, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_sharding_and_sequence_packing_preserve_all_documents(tables):
    shards_path = run(tables, "shard", "--shards", "3")
    assert (
        read_output_rows(shards_path, "doc_id", "text")
        == HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    )
    assert set(read_output_rows(shards_path, "shard")) == {(0,), (1,), (2,)}

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences_path = run(tables, "pack_sequences", "--tokenizer", tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded = [
        (doc_id, tokenizer.decode(doc_tokens[:-1].tolist()))
        for token_ids, doc_ids, offsets in read_output_rows(
            sequences_path, "ids", "doc_ids", "offsets"
        )
        for doc_id, doc_tokens in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        )
    ]
    assert sorted(decoded) == HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS


def test_reports_existing_output_and_missing_input(tables, capsys):
    documents_path = f"{tables}/documents.parquet"
    assert main(["mask", documents_path, documents_path]) == 1
    assert main(["mask", f"{tables}/absent", f"{tables}/new"]) == 1
    stderr = capsys.readouterr().err
    assert f"{documents_path} already exists" in stderr and f"{tables}/absent" in stderr


def test_rejects_truncated_missing_or_wrong_type_model_files(spark, tmp_path):
    valid_path = tmp_path / "whole"
    truncated_path = tmp_path / "cut"
    model_files.save_entropy_ranks(spark, np.arange(5), str(valid_path))
    truncated_path.write_bytes(valid_path.read_bytes()[:-30])
    for path in (truncated_path, tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            model_files.load_entropy_ranks(spark, str(path))
    with pytest.raises(MissingInputError, match="not a complete quality model"):
        model_files.load_quality_model(spark, str(valid_path))
