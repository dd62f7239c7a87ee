"""End-to-end tests for the corpus pipeline and the individual jobs."""

import pytest

import corpus_pipeline
from galley.llm.__main__ import main
from galley.llm.jobs import all_jobs
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    write_data_folder,
    make_document,
    generate_text,
    rows,
    table,
    with_clashing_columns,
)

JOBS = all_jobs()
ITEM = generate_text(777, 25)
EDGE_CASE_DOCUMENTS = [
    *(make_document(*entry) for entry in enumerate(EDGE_CASE_TEXTS)),
    *[make_document(50, generate_text(1))] * 2,
    make_document(51, generate_text(2), lang=None),
    make_document(52, generate_text(3), source=None),
    make_document(None, generate_text(4)),
    make_document(None, None, None, None),
]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = [
        make_document(n, generate_text(n, 400, language), language)
        for n, language in enumerate([*SYLLABLES] * 10)
    ]
    docs_with_boilerplate = [
        make_document(doc_id, f"Home | Contact\n{text}", language)
        for doc_id, text, language, *_ in clean_docs
    ]
    docs_to_drop = [
        make_document(100, "404 - 500"),
        # This document becomes a duplicate only after boilerplate removal.
        make_document(101, clean_docs[0][1]),
        make_document(
            102,
            f"{generate_text(500)} {ITEM.replace(' ', ' kari ', 1)} {generate_text(501)}",
        ),
    ]
    result = corpus_pipeline.run(
        spark,
        write_data_folder(
            tmp_path,
            documents=docs_with_boilerplate + docs_to_drop,
            benchmark=[(1, ITEM)],
        ),
    )
    assert rows(result.drop("token_ids", "n_tokens")) == [
        (*row, True) for row in clean_docs
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, tmp_path, name):
    # Six rows have no letters. Four have no words, so they form one duplicate group, and one row appears twice.
    expected_count = len(EDGE_CASE_DOCUMENTS) - {
        "language_id": 6,
        "simhash_near_dedup": 4,
    }.get(name, 0)
    docs_df = with_clashing_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_data_folder(tmp_path, benchmark=[(1, ITEM)])
    )
    assert result.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert len(result.columns) == len(docs_df.columns) + 3 * (name == "sentencepiece")
    assert [(row["key"], row["odd.name"]) for row in result.collect()] == [
        ({"key": 1}, {"odd.name": 1})
    ] * expected_count


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).collect() == []


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_empty_result_for_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_data_folder(tmp_path)).collect() == []


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_preserves_row_count_for_edge_cases(spark, tmp_path, name):
    input_dir = write_data_folder(
        tmp_path,
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (row[0], index % 2, None) for index, row in enumerate(EDGE_CASE_DOCUMENTS)
        ],
        embeddings=[
            (row[0], row[1] and [1.0, 2.0] or None, row[4])
            for row in EDGE_CASE_DOCUMENTS
        ],
        pages=[
            (row[0], row[1] and f"https://{row[1]}/{10**30}", None)
            for row in EDGE_CASE_DOCUMENTS
        ],
        benchmark=[(1, ITEM), (None, None), (2, "")],
    )
    assert len(JOBS[name](spark, input_dir).toArrow()) == len(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed tables where one source, line, text, host, label and vector each cover at least a third of the rows."""
    variants = {doc_id: doc_id * (doc_id % 3 > 0) for doc_id in range(3600)}
    texts = {
        variant: f"Home\n{generate_text(variant, 12)} {ITEM * (variant % 50 == 1)}"
        for variant in variants.values()
    }
    return write_data_folder(
        tmp_path_factory.mktemp("skewed"),
        documents=[
            make_document(n, texts[variant], source=f"site{variant % 7}")
            for n, variant in variants.items()
        ],
        labels=[(n, n % 2, 0) for n in range(100)],
        embeddings=[
            (n, [1.0, variant % 5, variant % 11], variant % 4)
            for n, variant in variants.items()
        ],
        pages=[
            (n, f"https://site{variant % 7}.test/{variant}", None)
            for n, variant in variants.items()
        ],
        benchmark=[(1, ITEM)],
    )


@pytest.mark.parametrize(
    "name", ["pipeline", "embedding_near_dedup", "sharding", "url_filter"]
)
def test_results_match_with_and_without_broadcast_joins(
    spark, skewed_dir, name, request, monkeypatch
):
    job = (JOBS | {"pipeline": corpus_pipeline.run})[name]
    with_broadcasts = rows(job(spark, skewed_dir))
    request.getfixturevalue("no_automatic_broadcast")
    request.getfixturevalue("many_tasks")
    monkeypatch.setattr("galley.operators.skew.estimated_bytes", lambda _: 2**60)
    assert_same_rows(rows(job(spark, skewed_dir)), with_broadcasts)


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("galley.llm.__main__.build_session", lambda: spark)
    main(
        [
            "line_dedup",
            write_data_folder(tmp_path, documents=[make_document(1, "kari")]),
            str(tmp_path / "out"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "a.example", "kari", 0)
    ]
