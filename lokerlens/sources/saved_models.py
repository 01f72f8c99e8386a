"""Persist fitted Spark ML models like stored tables: a new directory, then a commit log entry."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lokerlens.errors import MissingInput
from lokerlens.sources.stored import CommitLog


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> None:
    """Save ``model`` as the latest version at ``root``, retaining earlier versions."""
    commit_log = CommitLog(spark, f"{root}/_journal")
    version = (commit_log.newest() or {"number": 0})["number"] + 1
    version_dir = f"{version:08d}-{uuid.uuid4().hex[:8]}"
    model.save(f"{root}/{version_dir}")
    commit_log.write(version, {"number": version, "folder": version_dir})


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """Load the latest model version saved at ``root``."""
    entry = CommitLog(spark, f"{root}/_journal").newest()
    if entry is None:
        raise MissingInput(f"no model has been saved at {root}")
    return PipelineModel.load(f"{root}/{entry['folder']}")
