"""Pipelines that apply each operator to the ``documents`` table of a data directory with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from threadscope.llm.decontamination import find_contamination
from threadscope.llm.language import identify_languages, train_language_model
from threadscope.llm.license_texts import GENERIC_PHRASES, TEMPLATES
from threadscope.llm.licenses import scan_licenses
from threadscope.llm.packing import SequenceCapacity, tokenize_and_split, pack_pieces
from threadscope.llm.personal_data import find_personal_data
from threadscope.llm.personal_patterns import PATTERN_KINDS
from threadscope.llm.secret_scan import GENERIC_RULES, scan_secrets
from threadscope.llm.sharding import assign_shards
from threadscope.llm.simhash import cluster_by_simhash
from threadscope.llm.token_files import read_token_files, write_token_files
from threadscope.llm.tokenizing import resolve_tokenizer_path
from threadscope.workspace import resolve_output_folder

END_ID = 2

CONTAINED_ITEMS_SQL = (
    files(__package__).joinpath("contained_items.sql").read_text("utf-8")
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of generic phrase matches."""
    scanned = scan_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "licenses.*"
    )
    generic_template_ids = [TEMPLATES.index(phrase) for phrase in GENERIC_PHRASES]
    return scanned.withColumn(
        "base",
        F.filter("spans", lambda span: span["template"].isin(generic_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("spans.label")), ",").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
        _format_spans(col("spans"), "label").alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the regex matches."""
    scanned = find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    spans = col("personal_data")
    return _build_span_report(
        scanned, spans, F.filter(spans, lambda span: span["by_pattern"]), PATTERN_KINDS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts and a digest of the generic rule matches."""
    spans = col("secrets")
    kinds = tuple(rule.kind for rule in GENERIC_RULES)
    generic_spans = F.filter(spans, lambda span: span["kind"].isin(*kinds))
    return _build_span_report(
        scan_secrets(documents(spark, data_dir)), spans, generic_spans, kinds
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's five-word shingles."""
    return find_contamination(
        documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's offset, length and checksum."""
    path = resolve_output_folder(spark, output, "token_files")
    write_token_files(
        documents(spark, data_dir),
        path,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; the rest is held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return identify_languages(
        docs.drop("lang"), train_language_model(docs.filter("not held_out"))
    ).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        "language.score",
        _format_spans(col("language.spans"), "lang").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles, and cluster at a Hamming distance of at most 3."""
    clusters = cluster_by_simhash(documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Partition the corpus by language, source and length into shards of roughly equal byte size."""
    dimensions = ["lang", "source", log1p(octet_length("text"))]
    assignment = assign_shards(
        documents(spark, data_dir), dimensions, n_shards=n_shards
    )
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens, and return the placement of each document piece."""
    return build_packing_plan(documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Return the placement of each document piece. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_ID,
        capacity.tokens,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _build_span_report(
    docs: DataFrame, spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(base_spans), 256)
    return docs.select(
        "doc_id",
        *map(count_spans, kinds),
        digest.alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
