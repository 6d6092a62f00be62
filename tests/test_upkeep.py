from tests.support import make_article, column, create_df, md5, make_post, rows
from threadscope import schemas
from threadscope.jobs import upkeep
from threadscope.operators.search import index_text
from threadscope.plans import upkeep as plans
from threadscope.sources.reports import read_report
from threadscope.sources.tables import Tables


def test_truncate_column_recomputes_derived_columns(spark):
    articles_df = index_text(
        create_df(
            spark, [make_article(1, "a.example/long", "labs leaked")], schemas.ARTICLE
        )
    )
    assert rows(
        upkeep.truncate_column(articles_df, "article_text", 7),
        "article_text",
        "text_lexemes",
    ) == [("labs le", " lab le ")]
    assert column(
        upkeep.truncate_column(articles_df, "url_trimmed", 9), "url_hash"
    ) == [md5("a.example")]
    assert column(upkeep.truncate_column(articles_df, "url", 9), "url_hash") == [
        md5("a.example/long")
    ]
    posts_df = create_df(spark, [make_post("p", "a.example/long")], schemas.SUBMISSION)
    assert column(upkeep.truncate_column(posts_df, "url", 9), "url_hash") == [
        md5("a.example")
    ]


def test_rekey_urls_can_keep_prefixes(spark):
    articles_df = create_df(
        spark, [make_article(1, url="https://www.a.example//")], schemas.ARTICLE
    )
    assert column(
        upkeep.rekey_urls(articles_df, keep_prefixes=True), "url_trimmed"
    ) == ["https://www.a.example"]


def test_repair_preserves_columns_and_is_idempotent(spark, awkward_dir, tmp_path):
    plans.repair_article_table(spark, awkward_dir, str(tmp_path / "once"))
    repaired_df = spark.read.parquet(str(tmp_path / "once/articles"))
    upkeep.repair_articles(repaired_df, str(tmp_path / "twice"))
    assert repaired_df.columns == schemas.ARTICLE.names
    assert read_report(spark, str(tmp_path / "once")) == {"n_before": 7, "n_after": 3}
    assert read_report(spark, str(tmp_path / "twice")) == {"n_before": 3, "n_after": 3}


def test_dedup_writes_deduplicated_rows_and_reports_counts_per_step(
    spark, awkward_dir, tmp_path
):
    plans.dedup_legacy_articles(spark, awkward_dir, str(tmp_path))
    assert column(spark.read.parquet(str(tmp_path / "articles")), "id") == [1, 4, 6, 7]
    assert read_report(spark, str(tmp_path)) == {
        "n_before": 7,
        "n_after_url_trimmed": 5,
        "n_after_url": 4,
    }


def test_clean_article_fields_preserves_other_columns(spark, awkward_dir, tmp_path):
    result_df = plans.clean_article_fields(
        spark, awkward_dir, limit=5, output=str(tmp_path / "out")
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    cleaned_columns = ("date_published", "article_text")
    assert rows(written_df.drop(*cleaned_columns)) == rows(
        Tables(spark, awkward_dir).articles.drop(*cleaned_columns)
    )
    assert rows(written_df, "id", *cleaned_columns) == rows(
        result_df, "id", *cleaned_columns
    )


def test_pagination_applies_offset_and_limit(spark, awkward_dir):
    result_df = plans.paginate_articles(
        spark, awkward_dir, page_size=2, offset=1, limit=2
    )
    assert rows(result_df, "id", "row_offset", "page") == [(2, 1, 0), (3, 2, 1)]
