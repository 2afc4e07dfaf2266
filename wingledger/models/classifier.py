"""Train, score and evaluate a probabilistic binary classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingledger.operators.frames import union

_HASHED_FEATURES = 2**14
_SCORE_STEPS = 10_000


def train(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the labelled rows.

    Duplicate examples are aggregated into weighted rows, so the data is read once and the optimizer iterates
    over distinct examples only; round numeric features to keep cardinality low. String features are hashed,
    so the model size is fixed and unseen values do not raise errors. One featureless example per class is
    added so that training succeeds on any input, even an empty one.
    """
    labelled = examples.filter(F.isnotnull(label_col)).select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label")
    )
    weighted = union([labelled, prior]).groupBy(*feature_cols, "label").count()
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score(model: PipelineModel, examples: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias(output_col)
    )


def quality(predictions: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return one row of metrics for the labelled rows: count, positive rate, mean probability and ROC AUC.

    AUC is computed from a histogram of probabilities with a bin width of 0.0001, which avoids a large sort.
    """
    histogram = (
        predictions.filter(F.col(label_col).isNotNull())
        .groupBy(F.floor(F.col(probability_col) * _SCORE_STEPS).alias("step"))
        .agg(
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
            F.sum(probability_col).alias("expected"),
        )
    )
    positives = F.col("yes").cast("double")
    negatives = F.col("no").cast("double")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    row_count = F.sum(F.col("yes") + F.col("no"))
    return histogram.withColumn("outranked", negatives_below).agg(
        F.coalesce(row_count, F.lit(0)).alias("labelled_rows"),
        (F.sum(positives) / row_count).alias("true_share"),
        (F.sum("expected") / row_count).alias("mean_probability"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
    )
