import pytest

from galley.llm.jobs import run_line_dedup
from galley.llm.line_dedup import find_boilerplate, remove_lines
from galley.sql import load_statement
from tests.comparing import assert_matches_sql, largest_task_share, physical_plan
from tests.llm.corpora import make_document, documents, rows, table


def deduplicated_rows(pages_df, **settings) -> list[tuple]:
    result = remove_lines(pages_df, find_boilerplate(pages_df, **settings)).select(
        "doc_id", "text", "lines_removed"
    )
    return [row[1:] for row in rows(result)]


def test_line_is_removed_only_from_sites_where_it_exceeds_max_ratio(spark):
    above_threshold = [
        make_document(n, f"Menu\nbody {n}" if n < 3 else f"body {n}", source="often")
        for n in range(5)
    ]
    at_threshold = [
        make_document(
            10 + n, f"Menu\nbody {n}" if n < 3 else f"body {n}", source="half"
        )
        for n in range(6)
    ]
    result = deduplicated_rows(
        table(spark, "documents", above_threshold + at_threshold),
        max_ratio=0.5,
        min_pages=2,
    )
    assert result[:5] == [(f"body {n}", int(n < 3)) for n in range(5)]
    assert result[5:] == [(page[1], 0) for page in at_threshold]


def test_ignores_surrounding_whitespace_and_preserves_blank_lines_and_order(spark):
    texts = ["Menu\n\nb\r\na\n", " Menu\t\r\n\nMenu", "Menu", "menu\n\n", None, ""]
    expected = [
        ("\nb\r\na\n", 1),
        ("", 2),
        ("", 1),
        ("menu\n\n", 0),
        (None, 0),
        ("", 0),
    ]
    assert deduplicated_rows(documents(spark, texts), min_pages=3) == expected


def test_in_page_repeats_duplicate_pages_and_null_sources_do_not_count_as_boilerplate(
    spark,
):
    duplicate_pages = [
        make_document(n // 2, "chorus\nchorus\nchorus\nchorus") for n in range(20)
    ]
    null_source_pages = [
        make_document(20 + n, f"Menu\nbody {n}", source=None) for n in range(20)
    ]
    assert deduplicated_rows(
        table(spark, "documents", duplicate_pages + null_source_pages)
    ) == [(page[1], 0) for page in duplicate_pages + null_source_pages]


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "".join(f"entry {n}\n" for n in range(100_000))
    assert deduplicated_rows(
        documents(spark, [boilerplate + suffix for suffix in "abcd"])
    ) == [(suffix, 100_000) for suffix in "abcd"]


@pytest.mark.usefixtures("many_tasks", "no_automatic_broadcast")
def test_shuffles_text_only_above_broadcast_limit_and_splits_skewed_site(spark):
    pages_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, 'hot', string(id % 99)) AS source",
        "concat('Menu\\n', id) AS text",
    )
    boilerplate = find_boilerplate(pages_df)
    assert "hashpartitioning" not in physical_plan(remove_lines(pages_df, boilerplate))
    shuffled_df = remove_lines(pages_df, boilerplate, broadcast_limit=0)
    assert shuffled_df.filter("text = string(doc_id)").count() == 9000
    assert largest_task_share(shuffled_df) < 0.3


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        run_line_dedup(spark, data_dir), load_statement("line_dedup"), data_dir
    )
