"""Queries that run each corpus operator on a folder's ``documents`` table with production settings.

The results are summary reports: texts, token ids and spans are generally reduced to digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lokerlens.llm import (
    credentials,
    decontamination,
    jaccard,
    licenses,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
)
from lokerlens.llm.documents import document_id
from lokerlens.llm.tokenization import resolve_tokenizer_path
from lokerlens.llm.training import is_held_out
from lokerlens.session import unique_work_dir
from lokerlens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
PACKING_END_ID = 1
FILE_END_ID = 0


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, table))


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load (doc_id, label) from a column of the ``labels`` table, excluding held-out documents."""
    labels = read(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the probability that each document is toxic, after deobfuscating its words."""
    docs = read(spark, folder)
    model = toxicity.train_toxicity_model(
        docs, load_training_labels(spark, folder, "toxic")
    )
    return _predict(docs, model.score(), toxicity.TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents and report per-document statistics."""
    return repeats.remove_repeats(read(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    docs = read(spark, folder)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    chunks = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, PACKING_END_ID
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.assign_chunks(chunks, SEQUENCE_LENGTH, packing.pool_count(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the probability that each document is high quality."""
    docs = read(spark, folder)
    model = quality.train_quality_model(
        docs, load_training_labels(spark, folder, "quality")
    )
    return _predict(docs, model.score(), quality.KEEP_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity over four-word shingles."""
    return jaccard.near_duplicate_groups(
        read(spark, folder), shingle_words=4, threshold=0.85
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses by explicit mention ("base") or similarity to a notice."""
    match_starts = col("phrases.word")
    match_labels = col("phrases.label")
    return licenses.scan_licenses(read(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_size(match_starts).alias("n_base"),
        array_min(match_starts).alias("first_word"),
        array_max(match_starts).alias("last_word"),
        array_join(sort_array(array_distinct(match_labels)), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of strong ("base") matches."""
    strong_kinds = [
        pattern.kind for pattern in credentials.PATTERNS if not pattern.is_weak
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return credentials.find_secrets(read(spark, folder), with_lead=strong_kinds).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in strong_kinds),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from the ``benchmark`` table."""
    index = decontamination.build_index(
        read(spark, folder), unique_work_dir(spark, "positional-index")
    )
    passages = decontamination.find_passages(index, read(spark, folder, "benchmark"))
    return decontamination.compute_contamination(index, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and checksum each document's token ids."""
    output_dir = unique_work_dir(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    token_files.write_token_files(
        read(spark, folder), output_dir, tokenizer_path, FILE_END_ID
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        document_id(), is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("bigint")
