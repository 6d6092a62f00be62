import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    JUNE_2021,
    make_article,
    column,
    make_comment,
    get_final_plan,
    create_df,
    md5,
    make_post,
    rows,
    write_data_dir,
)
from threadscope import schemas
from threadscope.operators.joins import filter_time_period
from threadscope.operators.search import search_phrase
from threadscope.plans.scraping import top_commented_submissions
from threadscope.sources.loads import LoadLog
from threadscope.sources.store import (
    ARTICLE,
    COMMENT,
    SUBMISSION,
    StoredTable,
    sink_core_table,
)
from threadscope.sources.tables import Tables


def test_load_is_idempotent_and_preserves_values(spark, tmp_path, awkward_dir):
    comments_df = Tables(spark, awkward_dir).comments
    for _ in range(2):
        table = sink_core_table(comments_df, str(tmp_path), COMMENT)
    assert rows(table.read(), *comments_df.columns) == rows(comments_df)


def test_insert_derives_url_hash_surrogate_key_and_lexemes(spark, tmp_path):
    def create_df_without_keys(*articles):
        return create_df(spark, articles, schemas.ARTICLE).drop("id", "url_hash")

    first = make_article(0, "a.example/1", "The Labs")
    second = make_article(0, "a.example/2")
    sink_core_table(create_df_without_keys(first, first), str(tmp_path), ARTICLE)
    table = sink_core_table(
        create_df_without_keys(second, first), str(tmp_path), ARTICLE
    )
    expected = [(1, first["url_hash"], " _ lab "), (2, second["url_hash"], " ")]
    assert rows(table.read(), "id", "url_hash", "text_lexemes") == expected


def test_not_null_violation_aborts_entire_insert(spark, tmp_path):
    comments_df = create_df(
        spark,
        [make_comment("a", "p"), make_comment("b", "p", body=None)],
        schemas.COMMENT,
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="comment.body must not be null"
    ):
        sink_core_table(comments_df, str(tmp_path), COMMENT)
    assert StoredTable(spark, str(tmp_path), COMMENT).read().isEmpty()


def test_latest_update_supersedes_base_row_and_earlier_versions(spark, tmp_path):
    tables = Tables(
        spark,
        write_data_dir(
            tmp_path,
            articles=[make_article(1, text="old"), make_article(2, text="untouched")],
        ),
    )
    table = tables.stored(ARTICLE, str(tmp_path / "store"))
    for text in ("newer", "newest"):
        table.update(create_df(spark, [make_article(1, text=text)], schemas.ARTICLE))
    reopened = StoredTable(spark, str(tmp_path / "store"), ARTICLE)
    assert rows(reopened.read(), "id", "article_text") == [
        (1, "newest"),
        (2, "untouched"),
    ]
    assert column(tables.articles, "article_text") == ["old", "untouched"]
    with pytest.raises(ValueError, match="another schema or base"):
        StoredTable(spark, str(tmp_path / "store"), ARTICLE, base="elsewhere")


def test_period_filter_prunes_month_partitions_and_ends_at_midnight(spark, tmp_path):
    posts = [
        make_post(str(offset), created_utc=JUNE_2021 + offset)
        for offset in (-1, 0, 86_400, 86_401)
    ]
    table = sink_core_table(
        create_df(spark, posts, schemas.SUBMISSION), str(tmp_path), SUBMISSION
    )
    filtered_df = filter_time_period(table.read(), "2021-06-01", "2021-06-02")
    assert column(filtered_df, "id") == ["0", "86400"]
    assert ">= 2021-06" in get_final_plan(filtered_df).split("PartitionFilters")[1]


def test_plan_returns_same_rows_for_store_and_source_tables(
    spark, awkward_dir, tmp_path
):
    sink_core_table(Tables(spark, awkward_dir).submissions, str(tmp_path), SUBMISSION)
    assert rows(top_commented_submissions(spark, str(tmp_path))) == rows(
        top_commented_submissions(spark, awkward_dir)
    )


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), log.load(
        "slow"
    ) as slow_load:
        slow_load.write("numbers", spark.range(1))
        with log.load("fast") as fast_load:
            fast_load.write("numbers", spark.range(5, 6))
    assert column(log.read("numbers", spark.range(0).schema), "id") == [5]
