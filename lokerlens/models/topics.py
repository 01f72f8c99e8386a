"""Topic modeling of job requirements and responsibilities with latent Dirichlet allocation (LDA).

Postings are mostly boilerplate, and a model trained on the full text learns little more than the
two languages, so only informative words are used. These are hashed into a fixed number of buckets,
which retains words from rare occupations and keeps the vocabulary in a distributed table.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    unwrap_udt,
)

from lokerlens.functions import arrays
from lokerlens.models.allocation import fit_lda_in_batches
from lokerlens.models.wording import extract_informative_word_lists
from lokerlens.session import materialize

NUM_TOPICS = 12
WORDS_PER_TOPIC = 8
WORD_HASH_BUCKETS = 1 << 14

# Each iteration makes one update, using a batch as large as the full table.
_NUM_ITERATIONS = 12

# Starting from even topic mixtures stops an early dominant topic from absorbing unrelated jobs.
_INITIAL_CONCENTRATION = 0.5

# Most hash buckets are empty. A small prior stops them from taking probability mass from words.
_WORD_PRIOR = 0.001


@dataclass(frozen=True)
class TopicModelResult:
    """Topic distributions per posting, top words per topic, the vocabulary and the fitted model."""

    mixes: DataFrame
    topics: DataFrame
    vocabulary: DataFrame
    model: PipelineModel | None


def fit_topics(
    cleaned: DataFrame, topics: int = NUM_TOPICS, slots: int = WORD_HASH_BUCKETS
) -> TopicModelResult:
    """Fit the topic model. Postings with no informative words get a null ``topic_mix``."""
    description = concat_ws("\n", "job_requirements", "job_responsibilities").alias(
        "text"
    )
    texts = materialize(cleaned.select("row_id", description))
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=slots)
    num_partitions = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Training depends on row order, so make the order deterministic.
    corpus = materialize(
        extract_informative_word_lists(texts, col("text"))
        .repartition(num_partitions, "row_id")
        .transform(hashing_tf.transform)
        .sortWithinPartitions("row_id")
    )
    vocabulary = materialize(_build_vocabulary(corpus, hashing_tf))
    if corpus.isEmpty():
        null_mixes = texts.select(
            "row_id", lit(None).cast("array<double>").alias("topic_mix")
        )
        empty_topics = texts.limit(0).select(
            lit(0).alias("topic_id"),
            arrays.string_array([]).alias("topic_words"),
            array(lit(0.0)).alias("word_weights"),
        )
        return TopicModelResult(
            _with_dominant_topic(null_mixes, empty_topics),
            empty_topics,
            vocabulary,
            None,
        )

    lda = LDA(
        k=topics,
        maxIter=_NUM_ITERATIONS,
        subsamplingRate=1.0,
        docConcentration=[_INITIAL_CONCENTRATION],
        topicConcentration=_WORD_PRIOR,
        learningOffset=0.01,
        seed=1,
    )
    lda_model, inferred_mixes = fit_lda_in_batches(lda, corpus)
    top_words = materialize(_describe_topics(lda_model, vocabulary))
    mixes = texts.join(inferred_mixes, "row_id", "left")
    model = PipelineModel([hashing_tf, lda_model])
    return TopicModelResult(
        _with_dominant_topic(mixes, top_words), top_words, vocabulary, model
    )


def _build_vocabulary(corpus: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Return each word with its document frequency (``postings``) and hash bucket (``slot``)."""
    counts = corpus.select(explode("words").alias("word")).groupBy("word").count()
    return hashing_tf.transform(counts.withColumn("words", array("word"))).select(
        "word",
        col("count").alias("postings"),
        unwrap_udt("features")["indices"][0].alias("slot"),
    )


def _describe_topics(lda_model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """Return each topic's top hash buckets, labeled with the most frequent word in each."""
    top_buckets = lda_model.describeTopics(WORDS_PER_TOPIC).select(
        col("topic").alias("topic_id"),
        inline(arrays_zip("termIndices", "termWeights")).alias("slot", "weight"),
    )
    bucket_labels = vocabulary.groupBy("slot").agg(
        F.max(struct("postings", "word"))["word"].alias("word")
    )
    ranked_words = sort_array(collect_list(struct("weight", "word")), asc=False)
    return (
        top_buckets.join(bucket_labels, "slot")
        .groupBy("topic_id")
        .agg(ranked_words.alias("entries"))
        .selectExpr(
            "topic_id", "entries.word AS topic_words", "entries.weight AS word_weights"
        )
    )


def _with_dominant_topic(mixes: DataFrame, topics: DataFrame) -> DataFrame:
    """Add each posting's dominant topic. ``topics`` has one row per topic, so it is broadcast."""
    max_share = array_max("topic_mix")
    dominant_topic_id = (array_position("topic_mix", max_share) - 1).cast("int")
    return (
        mixes.withColumns({"topic_id": dominant_topic_id, "topic_share": max_share})
        .join(broadcast(topics), "topic_id", "left")
        .select("row_id", "topic_id", "topic_words", "topic_share", "topic_mix")
    )
