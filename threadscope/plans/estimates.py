"""Plans for approximate queries using samples and sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from threadscope.jobs.importing import import_dumps
from threadscope.operators import sketches
from threadscope.operators.columns import with_membership_flag, union_datasets
from threadscope.operators.joins import filter_by_keys
from threadscope.operators.sampling import DEFAULT_SEED, nested_samples
from threadscope.operators.sizing import compact_partitions
from threadscope.operators.url_lists import with_request_keys
from threadscope.sources.blocks import sample_row_groups
from threadscope.sources.files import escape_glob
from threadscope.sources.store import SUBMISSION, sink_core_table
from threadscope.sources.tables import Tables
from threadscope.workspace import materialize, resolve_output_folder

SAMPLE_PER_MILLES = (1, 3, 9)


def sample_submissions(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = SAMPLE_PER_MILLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw deterministic row samples of the posts, and flag the sampled posts that have an article."""
    tables = Tables(spark, data_dir)
    posts = tables.submissions.select("id", col("url").alias("url_trimmed"))
    sampled = materialize(
        compact_partitions(nested_samples(posts, "id", per_milles, seed))
    )
    matched_articles = filter_by_keys(tables.articles, sampled, "url_trimmed")
    return with_membership_flag(
        sampled, matched_articles, "url_trimmed", "has_article"
    ).select("per_mille", "id", "has_article")


def approx_join_size(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = SAMPLE_PER_MILLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate how many posts have an article from small samples, without running the full join."""
    sample_rates = spark.range(1, numPartitions=1).select(
        explode(lit(list(per_milles))).alias("per_mille")
    )
    samples = union_datasets(
        sample_submissions(spark, data_dir, per_milles, seed), sample_rates
    ).groupBy("per_mille")
    counts = samples.agg(
        count("id").alias("n_sampled"), count_if("has_article").alias("n_joined")
    )
    return counts.withColumn("estimate", col("n_joined") / (col("per_mille") / 1000))


def block_sample_submissions(
    spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a block sample of the posts, reading only the sampled row groups."""
    paths = Tables(spark, data_dir).core_paths(SUBMISSION)
    return sample_row_groups(
        spark, [escape_glob(path) for path in paths], SUBMISSION.schema, percent, seed
    )


def block_sample_store(
    spark: SparkSession,
    data_dir: str,
    percent: float = 1.0,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Load the posts and their dumps into a store, and draw a block sample of the resulting table."""
    tables = Tables(spark, data_dir)
    store = resolve_output_folder(spark, store, "store")
    import_dumps(
        tables.dump(SUBMISSION), sink_core_table(tables.submissions, store, SUBMISSION)
    )
    return block_sample_submissions(spark, store, percent, seed)


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters per subreddit, by month and overall."""
    return sketches.estimate_distinct_commenters(Tables(spark, data_dir).comments)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of comment scores, for comparing scores across subreddits."""
    return sketches.estimate_score_quantiles(Tables(spark, data_dir).comments)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: the threads, subreddits and authors that account for a large share of all comments."""
    heavy_hitters = sketches.find_heavy_hitters(
        Tables(spark, data_dir).comments, ["link_id", "subreddit", "author"], share
    )
    return heavy_hitters.withColumnRenamed("n_rows", "approx_comments")


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the commenter overlap for each pair of watched subreddits."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_audience_overlap(
        tables.comments, tables.lookup_list("watched_subreddits", "subreddit")
    )


def approx_seen_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch of the stored article URLs, and test each URL in the scrape list for membership."""
    tables = Tables(spark, data_dir)
    sketch = sketches.UrlSummary.build(
        tables.articles, resolve_output_folder(spark, output, "seen-urls")
    )
    scrape_urls = (
        with_request_keys(tables.work_list("scrape_urls", "url"))
        .select("url_trimmed")
        .distinct()
    )
    return sketch.ask(scrape_urls.filter(col("url_trimmed") != ""))
