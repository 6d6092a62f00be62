"""Plans for importing dumps and extracts into the store.

Import plans layer their store over the data directory's tables. Those count as already stored and are never modified;
new rows are written to the ``store`` directory. Rerunning a plan on the same store is idempotent. If a plan is given a
``dump_folder`` of compressed dumps or a ``csv_folder``, it reads those files instead of the data directory's table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, trunc

from threadscope.functions.dates import epoch_to_day, format_month
from threadscope.jobs.importing import import_csv, import_dumps, get_import_progress
from threadscope.jobs.topic_update import export_topic_update
from threadscope.operators.cleaning import (
    clean_comments,
    clean_submissions,
    raise_on_rejects,
    validate_rows,
)
from threadscope.operators.columns import union_datasets, union_labelled
from threadscope.operators.flagged import FLAGGED_FILE_MARKER
from threadscope.operators.search import search_any
from threadscope.operators.sizing import compact_partitions, repartition_if_small
from threadscope.plans.study import PANDEMIC_TOPIC
from threadscope.schemas import CSV_LINEAGE_COLUMNS, DUMP_LINEAGE_COLUMNS
from threadscope.sources.store import (
    ARTICLE,
    COMMENT,
    SUBMISSION,
    TableSpec,
    sink_core_table,
)
from threadscope.sources.tables import Tables, write_table
from threadscope.workspace import materialize, resolve_output_folder, run_concurrently

_ADDED_SUBMISSION_COLUMNS = [
    name for name in SUBMISSION.schema.names if name != SUBMISSION.serial
]


def create_core_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the three core tables if missing, load them from ``data_dir``, and return monthly row and key counts."""
    tables = Tables(spark, data_dir)
    store = resolve_output_folder(spark, store, "store")

    def load_table(spec: TableSpec) -> DataFrame:
        stored = sink_core_table(
            tables.core(spec), store, spec, tables.index_stop_words(spec)
        ).read()
        day = (
            col("date_entered").cast("date")
            if spec is ARTICLE
            else epoch_to_day(col("created_utc"))
        )
        by_month = stored.groupBy(trunc(day, "month").alias("month"))
        by_month = by_month.agg(
            count("*").alias("n_rows"), count_distinct(spec.sorted_by).alias("n_keys")
        )
        label = coalesce(format_month(col("month")), lit("none"))
        return by_month.select(
            lit(spec.name).alias("table_name"), label.alias("month"), "n_rows", "n_keys"
        )

    return union_datasets(
        *run_concurrently(
            spark,
            *(partial(load_table, spec) for spec in (ARTICLE, COMMENT, SUBMISSION)),
        )
    )


def import_submission_dumps(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_file: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Import the post dumps and return the inserted posts: those whose id and URL are both new."""
    tables = Tables(spark, data_dir)
    table = tables.stored(SUBMISSION, resolve_output_folder(spark, store, "store"))
    inserted = import_dumps(dump_folder or tables.dump(SUBMISSION), table, first_file)
    return inserted.select(*_ADDED_SUBMISSION_COLUMNS, *DUMP_LINEAGE_COLUMNS)


def import_comment_dumps(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_file: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Import the comment dumps and return the inserted comments: the first record for each new id."""
    tables = Tables(spark, data_dir)
    table = tables.stored(COMMENT, resolve_output_folder(spark, store, "store"))
    inserted = import_dumps(dump_folder or tables.dump(COMMENT), table, first_file)
    return inserted.select(*COMMENT.schema.names, *DUMP_LINEAGE_COLUMNS)


def import_submission_csv(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Import the legacy CSV extracts of all links and return the inserted posts."""
    tables = Tables(spark, data_dir)
    table = tables.stored(SUBMISSION, resolve_output_folder(spark, store, "store"))
    inserted = import_csv(
        csv_folder or tables.read("link_extracts"), table, exclude=FLAGGED_FILE_MARKER
    )
    return inserted.select(*_ADDED_SUBMISSION_COLUMNS, *CSV_LINEAGE_COLUMNS)


def resume_dump_import(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_submission_file: str = "RS_2023-02.zst",
    first_comment_file: str = "RC_2023-06.zst",
) -> DataFrame:
    """Resume the post and comment imports at the given files, and report line outcomes per file from there onward."""
    tables = Tables(spark, data_dir)
    store = resolve_output_folder(spark, store, "store")

    def resume_import(spec: TableSpec, first_file: str) -> DataFrame:
        table = tables.stored(spec, store)
        import_dumps(tables.dump(spec), table, first_file)
        progress = get_import_progress(table).withColumnRenamed(
            "origin_file", "dump_file"
        )
        return progress.filter(col("dump_file") >= first_file)

    posts, comments = run_concurrently(
        spark,
        lambda: resume_import(SUBMISSION, first_submission_file),
        lambda: resume_import(COMMENT, first_comment_file),
    )
    return union_labelled("kind", submission=posts, comment=comments)


def dump_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the post and comment dumps without importing them, and quarantine each rejected line with its reason."""
    tables = Tables(spark, data_dir)
    _, rejected_posts = validate_rows(
        clean_submissions(repartition_if_small(tables.dump(SUBMISSION)))
    )
    _, rejected_comments = validate_rows(
        clean_comments(repartition_if_small(tables.dump(COMMENT)))
    )
    rejected = union_labelled(
        "kind", submission=rejected_posts, comment=rejected_comments
    )
    quarantined = write_table(
        compact_partitions(rejected), resolve_output_folder(spark, output, "quarantine")
    )
    if strict:
        raise_on_rejects(quarantined)
    return quarantined


def topic_update_after_import(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = PANDEMIC_TOPIC.terms,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import the post and comment dumps, export a topic's new rows, and list its new or updated threads."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "topic-update")
    posts, comments = (
        tables.stored(spec, store or f"{output}/store")
        for spec in (SUBMISSION, COMMENT)
    )
    # Reading a stored table returns a snapshot, so these DataFrames exclude the rows imported below.
    old_posts = posts.read()
    old_comments = comments.read()
    hits = search_any(
        repartition_if_small(tables.articles), "article_text", terms
    ).select("id", "url_hash")
    new_posts, new_comments, articles = run_concurrently(
        spark,
        lambda: import_dumps(tables.dump(SUBMISSION), posts),
        lambda: import_dumps(tables.dump(COMMENT), comments),
        lambda: materialize(compact_partitions(hits)),
    )
    return export_topic_update(
        articles, old_posts, new_posts, old_comments, new_comments, output
    )
