"""Test the document-to-sequence pipeline end to end. All texts and addresses are synthetic."""

import corpus_pipeline
from reelmart.llm.queries import tokenize_documents
from reelmart.llm.tables import read_table
from reelmart.sources.scratch import checkpoint_result
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal


def test_pipeline_applies_all_stages(spark, tmp_path):
    high_quality_rows = [(n, generate_text(n + 100, 400)) for n in range(30)]
    low_quality_rows = [
        (100 + n, (generate_text(n, 1).upper() + "!! ") * 50) for n in range(15)
    ]
    benchmark_text = generate_text(999, 30)
    injected_rows = [
        (200, high_quality_rows[0][1]),
        (201, high_quality_rows[1][1].capitalize().replace(" ", "\n", 3)),
        (202, f"{generate_text(500)} {benchmark_text} {generate_text(501)}"),
        (203, f"{generate_text(502)} me@example.org {generate_text(503)}"),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in high_quality_rows[:25] + low_quality_rows[:10]
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=high_quality_rows + low_quality_rows + injected_rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    retained_rows = high_quality_rows + [
        (203, f"{generate_text(502)} [EMAIL] {generate_text(503)}")
    ]
    expected_df = tokenize_documents(create_documents_df(spark, retained_rows))
    assert_rows_equal(packed_df.select(*expected_df.columns), expected_df)


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=make_edge_case_documents(), labels=[(None, None), (3, 1)]
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        assert (
            checkpoint_result(stage, spark, docs_df, corpus_dir).dtypes
            == docs_df.dtypes
        )
    assert (
        packing_stage(spark, docs_df, corpus_dir).filter("piece = 0").count()
        == docs_df.count()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
