"""Salary models: per-posting estimates and the marginal effect of each factor."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    lower,
    percentile_approx,
    substring_index,
)

from lokerlens.analytics.common import SALARY
from lokerlens.functions import arrays, offers
from lokerlens.models import features
from lokerlens.operators import matrices
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import (
    CITY_RULES,
    EDUCATION_RULES,
    EXPERIENCE_RULES,
    OTHER_CITY,
    SALARY_PATTERNS,
    RuleCatalog,
)

INTERCEPT = "intercept"

# L2 regularization strength, relative to the sum of squared errors.
RIDGE_PENALTY = 1.0
_ESTIMATOR_PENALTY = 5.0
_MAX_ITERATIONS = 40


def examples(cleaned: DataFrame, rules: RuleCatalog) -> DataFrame:
    """Return each posting's ``split``, ``salary`` if plausible, and features that exclude pay."""
    salary = offers.plausible_pay(col(SALARY))
    feature_tokens = features.feature_tokens(
        city=rules.ladder(CITY_RULES).city(),
        region=lower(substring_index("location", ", ", -1)),
        experience=col("experience_group"),
        years=lower("experience_level"),
        education=col("education_min"),
        type=lower("job_type"),
        board=col("source_platform"),
    )
    return cleaned.select(
        "row_id",
        features.split(salary.isNotNull()),
        salary.alias("salary"),
        feature_tokens,
    )


def fit(train_df: DataFrame, num_rows: int) -> PipelineModel:
    """Fit a ridge regression of log salary on all features of the ``num_rows`` examples."""
    regression = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        regParam=_ESTIMATOR_PENALTY / num_rows,
        standardization=False,
    )
    pipeline = Pipeline(stages=[features.feature_hasher(), regression])
    return pipeline.fit(train_df.withColumn("label", ln("salary")))


def predict(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Estimate pay for :func:`examples`, clipped to the plausible range (null without a model)."""
    if model is None:
        estimate = lit(None).cast("double")
    else:
        postings = model.transform(postings)
        min_pay = lit(offers.MIN_PLAUSIBLE_PAY)
        max_pay = lit(offers.MAX_PLAUSIBLE_PAY)
        estimate = least(greatest(exp("prediction"), min_pay), max_pay)
    return postings.select("row_id", "split", "salary", estimate.alias("estimate"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row comparing test mean absolute log error with a training-median baseline."""
    split, salary = col("split"), col("salary")
    train_df = predictions.filter(split == features.TRAIN)
    baseline = train_df.agg(percentile_approx(salary, 0.5)).scalar()
    return (
        predictions.filter(split == features.TEST)
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(ln(col("estimate") / salary))).alias("log_error"),
            avg(F.abs(ln(col("baseline") / salary))).alias("baseline_log_error"),
        )
    )


def factor_effects(cleaned: DataFrame, rules: RuleCatalog) -> DataFrame:
    """Estimate the salary multiplier for each skill, city, experience group and education level.

    Fits a ridge regression of log salary on indicator variables. Spark aggregates the normal
    equations in one pass. Their size depends only on the rules, so they are solved directly for
    the exact optimum.
    """
    city_rules = rules.ladder(CITY_RULES)
    patterns = rules.patterns(SALARY_PATTERNS)
    factor_levels = {
        "city": city_rules.categories(OTHER_CITY),
        "experience_group": rules.ladder(EXPERIENCE_RULES).categories(),
        "education_min": rules.ladder(EDUCATION_RULES).categories(),
    }
    indicators = [
        *(("skill", label) for label in patterns.labels),
        (INTERCEPT, INTERCEPT),
    ]
    indices = [lit(len(patterns.labels))]
    for factor, levels in factor_levels.items():
        index_by_level = {
            level: index for index, level in enumerate(levels, start=len(indicators))
        }
        indices.append(arrays.map_lookup(factor, index_by_level, "int"))
        indicators += [(factor, level) for level in levels]

    # Append log salary after the indicators so that one Gram matrix contains both X'X and X'y.
    target_idx = len(indicators)
    sparse_rows = (
        filter_without_pushdown(cleaned, offers.plausible_pay(col(SALARY)).isNotNull())
        .withColumn("city", city_rules.city())
        .withColumn(
            "active", concat(patterns.numbers_in("job_requirements"), array(*indices))
        )
        .select(
            array_append("active", target_idx).alias("places"),
            array_append(matrices.ones("active"), ln(SALARY)).alias("amounts"),
        )
    )
    gram_matrix = matrices.local_gram_matrix(sparse_rows, target_idx + 1)
    xtx = gram_matrix[:target_idx, :target_idx]
    counts = gram_matrix.diagonal()[:target_idx]
    penalty = np.diag(
        [0.0 if factor == INTERCEPT else RIDGE_PENALTY for factor, _ in indicators]
    )
    xty = gram_matrix[:target_idx, target_idx]
    coefficients = np.linalg.solve(xtx + penalty, xty) if counts.any() else xty
    factors, levels = zip(*indicators)
    table = pa.table(
        {
            "factor": factors,
            "level": levels,
            "postings": counts.astype(np.int64),
            "multiplier": np.exp(coefficients),
        }
    )
    return cleaned.sparkSession.createDataFrame(table).filter(col("postings") > 0)
