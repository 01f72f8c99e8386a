"""Predict the experience group of postings that the keyword rules cannot classify."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    lower,
    mode,
    regexp_extract,
)

from lokerlens.analytics.common import SALARY
from lokerlens.functions import arrays, offers
from lokerlens.models import features
from lokerlens.rules import CITY_RULES, UNKNOWN, RuleCatalog

_PENALTY = 5.0
_MAX_ITERATIONS = 30
_PAY_BANDS_PER_DOUBLING = 3


def examples(cleaned: DataFrame, rules: RuleCatalog) -> DataFrame:
    """Return each posting's ``split``, label, and features that exclude the experience field."""
    feature_tokens = features.feature_tokens(
        years_asked=regexp_extract(
            "job_requirements", r"(?i)([0-9]+)\+? ?(?:tahun|year)", 1
        ),
        pay_band=floor(
            log2(offers.plausible_pay(col(SALARY))) * _PAY_BANDS_PER_DOUBLING
        ),
        city=rules.ladder(CITY_RULES).city(),
        education=col("education_min"),
        type=lower("job_type"),
        board=col("source_platform"),
    )
    split = features.split(col("experience_group") != UNKNOWN)
    return cleaned.select("row_id", split, "experience_group", feature_tokens)


def fit(train_df: DataFrame, num_rows: int) -> PipelineModel:
    """Fit a multinomial logistic regression on the ``num_rows`` training examples."""
    indexer = StringIndexer(
        inputCol="experience_group", outputCol="label", handleInvalid="error"
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=_PENALTY / num_rows,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return Pipeline(stages=[indexer, features.feature_hasher(), regression]).fit(
        train_df
    )


def predict(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict the group and its probability for :func:`examples` (both null without a model)."""
    if model is None:
        group = lit(None).cast("string")
        confidence = lit(None).cast("double")
    else:
        indexer, *scoring_stages = model.stages
        postings = PipelineModel(scoring_stages).transform(postings)
        group = get(arrays.string_array(indexer.labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return postings.select(
        "row_id",
        "split",
        "experience_group",
        group.alias("predicted_group"),
        confidence.alias("confidence"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row comparing test accuracy with the training set's majority-class baseline."""
    split = col("split")
    group = col("experience_group")
    train_df = predictions.filter(split == features.TRAIN)
    baseline = train_df.agg(mode(group, deterministic=True)).scalar()
    return (
        predictions.filter(split == features.TEST)
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("test_rows"),
            avg((col("predicted_group") == group).cast("int")).alias("accuracy"),
            avg((col("baseline") == group).cast("int")).alias("baseline_accuracy"),
        )
    )
