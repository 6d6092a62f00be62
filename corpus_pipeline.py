"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the output of the previous stage, and the data directory. All stages except the
last preserve the input columns. Nulls, duplicate rows and empty tables are handled as documented by each stage's
operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from threadscope.llm.decontamination import drop_contaminated
from threadscope.llm.language import identify_languages, train_language_model
from threadscope.llm.personal_data import mask_personal_data
from threadscope.llm.plans import read_benchmark, documents, build_packing_plan
from threadscope.llm.simhash import drop_near_duplicates
from threadscope.sources.tables import write_table
from threadscope.workspace import resolve_output_folder

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that match none of its languages.

    Null texts and texts without letters are always dropped. If no document is labelled, nothing else is dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    other_columns = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    scored_df = identify_languages(
        docs.select("text", other_columns.alias("others")), model
    )
    return (
        scored_df.filter(col("language.score") >= MIN_LANGUAGE_SCORE)
        .select("text", "others.*")
        .to(docs.schema)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (three-word shingles, Hamming distance <= 3), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in ``sf_dir``."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), shingle_words=5, threshold=0.8
    )


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts and recompute ``n_chars`` if present. No documents are dropped."""
    masked_df = mask_personal_data(docs)
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output`` and reading it back."""
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
