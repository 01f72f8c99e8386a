"""Column expressions for the documents table, and a helper to join results back to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from lokerlens.operators.joins import look_up

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def normalized_text() -> Column:
    """Return the ``text`` column, with null as '' and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the composite join key (doc_id, text_hash).

    It distinguishes documents even when ids are null or reused. Duplicate rows share a key.
    """
    return struct(document_id(), xxhash64(normalized_text()).alias("text_hash")).alias(
        "key"
    )


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results``, which has one row per document ``key``.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    return look_up(
        docs.select(struct("*").alias("row"), document_key()), results, ["key"], how
    )
