"""Jobs that train models on cleaned postings, save them and run batch inference."""

from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lokerlens.models import families, features, pay, seniority, topics
from lokerlens.plans.outcome import JobResult, collect_report_rows
from lokerlens.rules import SKILL_VOCABULARY, RuleCatalog
from lokerlens.schemas import HARD_SKILL
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources.saved_models import load_model, save_model
from lokerlens.sources.stored import MODEL_FOLDER, overwrite_table


class Predictor(Protocol):
    """Interface for modules that predict one posting field from the others."""

    def examples(self, cleaned: DataFrame, rules: RuleCatalog) -> DataFrame: ...

    def fit(self, train_df: DataFrame, row_count: int) -> PipelineModel: ...

    def predict(
        self, postings: DataFrame, model: PipelineModel | None
    ) -> DataFrame: ...

    def quality(self, predictions: DataFrame) -> DataFrame: ...


PREDICTORS: dict[str, Predictor] = {"salary": pay, "experience": seniority}


def train(cleaned: DataFrame, rules: RuleCatalog, field: str, output: str) -> JobResult:
    """Train and save a model for ``field``, write ``predictions`` and report evaluation metrics."""
    predictor = PREDICTORS[field]
    spark = cleaned.sparkSession
    examples = materialize(predictor.examples(cleaned, rules))
    train_df = examples.filter(col("split") == features.TRAIN)
    row_count = train_df.count()
    if not row_count:
        return JobResult(
            predictor.predict(examples, None), failure="there is nothing to learn from"
        )
    model = predictor.fit(train_df, row_count)
    predictions, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            predictor.predict(examples, model), f"{output}/predictions"
        ),
        lambda: save_model(spark, model, f"{output}/{MODEL_FOLDER}"),
    )
    (metrics,) = collect_report_rows(predictor.quality(predictions))
    return JobResult(predictions, {"train_rows": row_count, **metrics})


def score(
    cleaned: DataFrame, rules: RuleCatalog, field: str, trained: str, output: str
) -> JobResult:
    """Write ``predictions`` for new postings using the model saved by :func:`train`."""
    predictor = PREDICTORS[field]
    model = load_model(cleaned.sparkSession, f"{trained}/{MODEL_FOLDER}")
    predictions = predictor.predict(predictor.examples(cleaned, rules), model).drop(
        "split"
    )
    return JobResult(overwrite_table(predictions, f"{output}/predictions"))


def fit_pay_factors(cleaned: DataFrame, rules: RuleCatalog, output: str) -> JobResult:
    """Write the salary multiplier for each skill, city, experience group and education level."""
    return JobResult(
        overwrite_table(
            pay.factor_effects(cleaned, rules).coalesce(1), f"{output}/effects"
        )
    )


def find_job_families(cleaned: DataFrame, rules: RuleCatalog, output: str) -> JobResult:
    """Write each posting's job family, and each family's size, centroid and top skills."""
    clusters = families.cluster_job_families(
        cleaned, rules.vocabulary(SKILL_VOCABULARY).only(HARD_SKILL)
    )
    overwrite_table(clusters.summary, f"{output}/families")
    return JobResult(overwrite_table(clusters.members, f"{output}/members"))


def find_topics(
    cleaned: DataFrame, output: str, count: int = topics.NUM_TOPICS
) -> JobResult:
    """Fit and save a topic model on descriptions; write topics and per-posting distributions."""
    result = topics.fit_topics(cleaned, count)
    overwrite_table(result.topics, f"{output}/topics")
    if result.model is not None:
        overwrite_table(result.vocabulary, f"{output}/vocabulary")
        save_model(cleaned.sparkSession, result.model, f"{output}/{MODEL_FOLDER}")
    return JobResult(overwrite_table(result.mixes, f"{output}/mixes"))
