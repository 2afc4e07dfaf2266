"""Jobs that train a model, save it, evaluate it on holdout data and generate predictions."""

from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.models import cancellations, classifier, staleness
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.scratch import materialize

STALENESS = "staleness"
CANCELLATIONS = "cancellations"


class TrainingResult(NamedTuple):
    """The scored rows and the evaluation metrics row that the run appended to ``models/<name>/quality``."""

    scored: DataFrame
    quality: DataFrame


def train_staleness(
    warehouse: Warehouse, members_df: DataFrame, fact_df: DataFrame, policy: Policy
) -> TrainingResult:
    """Train a model to predict who has stopped flying and score every member with a ``stale_probability``."""
    examples_df = staleness.examples(members_df, fact_df, policy)
    scored_df, quality_df = _train(
        warehouse,
        STALENESS,
        examples_df,
        staleness.FEATURES,
        "is_stale",
        F.col("held_out"),
    )
    columns = (
        "member_id",
        "is_stale",
        "held_out",
        F.col("probability").alias("stale_probability"),
    )
    return TrainingResult(scored_df.select(*columns), quality_df)


def train_cancellations(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    members_df: DataFrame,
    cutoff: date,
) -> TrainingResult:
    """Train on feeds before ``cutoff`` and score transactions on or after it with a ``cancel_probability``."""
    examples_df = cancellations.build_examples(transactions_df, members_df)
    is_holdout = F.col("feed_date") >= F.lit(cutoff)
    scored_df, quality_df = _train(
        warehouse,
        CANCELLATIONS,
        examples_df,
        cancellations.FEATURES,
        "is_cancelled",
        is_holdout,
    )
    columns = (
        "txn_id",
        "is_cancelled",
        F.col("probability").alias("cancel_probability"),
    )
    return TrainingResult(scored_df.filter(is_holdout).select(*columns), quality_df)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model trained under ``name`` for use with ``classifier.score``."""
    latest = (
        warehouse.open(f"models/{name}/quality")
        .read()
        .orderBy(F.desc("trained_ts"))
        .first()
    )
    return PipelineModel.load(f"{warehouse.root}/models/{name}/{latest.model_id}")


def _train(
    warehouse: Warehouse,
    name: str,
    examples_df: DataFrame,
    features: list[str],
    label: str,
    is_holdout: Column,
) -> TrainingResult:
    examples_df = materialize(examples_df)
    model_id = uuid4().hex
    model = classifier.train(examples_df.filter(~is_holdout), features, label)
    scored_df = classifier.score(model, examples_df, "probability")
    metrics_df = classifier.quality(scored_df.filter(is_holdout), label, "probability")
    quality_df = metrics_df.withColumns(
        {"model_id": F.lit(model_id), "trained_ts": run_timestamp()}
    )
    table = warehouse.table_for(f"models/{name}/quality", quality_df)
    _, pending_run = run_concurrently(
        warehouse.spark,
        lambda: model.save(f"{warehouse.root}/models/{name}/{model_id}"),
        lambda: table.write(quality_df),
    )
    return TrainingResult(scored_df, table.read_run(table.publish(pending_run)))
