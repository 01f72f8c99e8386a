"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. Null text is
treated as empty, a null id is treated as a regular id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lokerlens.llm import credentials, decontamination, jaccard, packing, quality
from lokerlens.llm.queries import (
    PACKING_END_ID,
    SEQUENCE_LENGTH,
    TOKENIZER,
    read,
    load_training_labels,
)
from lokerlens.llm.tokenization import resolve_tokenizer_path
from lokerlens.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled ``docs``. No-op without labels."""
    model = quality.train_quality_model(
        docs, load_training_labels(spark, sf_dir, "quality")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document per cluster at 80% Jaccard similarity."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. Keeps all rows."""
    redacted = credentials.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences: one row per chunk, with its ids and position.

    ``packing.assemble_sequences`` turns these rows into one padded row per sequence.
    """
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    chunks = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, PACKING_END_ID
    )
    with_checksum = chunks.withColumn("ids_crc32", crc32("ids"))
    return packing.assign_chunks(
        with_checksum, SEQUENCE_LENGTH, packing.pool_count(docs)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, storing each stage's output for the next."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs, previous_outputs = read(spark, sf_dir), []
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
