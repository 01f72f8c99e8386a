"""Detection of hot keys, whose rows must be distributed across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_BUCKETS_PER_PARTITION = 16

# A bucket is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_BUCKET_RATIO = 0.25


def split_hot_keys(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are safe to shuffle by ``key_col`` and rows with hot keys.

    Keys are counted by hash bucket, so the shuffle partition count bounds the number of counts and
    hot buckets, regardless of key cardinality. All keys in a hot bucket are treated as hot, and no
    key is in both outputs. Materialize ``df`` first: it is scanned here and again for each output.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(key_col), lit(n_partitions * _BUCKETS_PER_PARTITION))
    counts = df.groupBy(bucket.alias("bucket")).count()
    threshold = counts.agg(F.sum("count") / n_partitions * _HOT_BUCKET_RATIO).scalar()
    is_hot = bucket.isin(
        [row.bucket for row in counts.filter(col("count") > threshold).collect()]
    )
    return df.filter(~is_hot), df.filter(is_hot)
