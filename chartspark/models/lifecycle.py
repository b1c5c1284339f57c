"""Train a model, save it, and predict from the saved copy."""

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chartspark.sources.folders import write_text
from chartspark.sources.outputs import VersionedFolder

log = logging.getLogger(__name__)

_CONSTANT_PREDICTION = "constant_answer"
_FULL_PENALTY_MAX_EXAMPLES = 2_000


def train(
    estimator: Estimator,
    train_df: DataFrame,
    model_folder: VersionedFolder,
    fallback: float,
    reuse_model: bool,
) -> None:
    """Fit and save a model on the ``tokens`` column or, with ``reuse_model``, require a saved one.

    Tokens are hashed into a fixed-size vector, and regularization limits overfitting to rare
    ones. If ``train_df`` is empty, the saved model always predicts ``fallback``.
    """
    if reuse_model:
        model_folder.require_current()
        return
    if train_df.isEmpty():
        log.warning(
            "no examples to learn from, so %s always answers %s",
            model_folder.folder,
            fallback,
        )
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {fallback} AS {_CONSTANT_PREDICTION} FROM __THIS__"
            )
        ]
    else:
        stages = [
            HashingTF(inputCol="tokens", outputCol="features", binary=True),
            estimator,
        ]
    version_path = model_folder.next_version()
    Pipeline(stages=stages).fit(train_df).save(f"{version_path}/pipeline")
    write_text(model_folder.spark, f"{version_path}/_SUCCESS", "")


def compute_ridge_penalty(base_penalty: float, train_df: DataFrame) -> float:
    """Return a ridge penalty that decays once the training set exceeds a few thousand rows.

    A token's shrinkage then depends on its absolute count rather than its relative frequency.
    """
    return (
        base_penalty
        * _FULL_PENALTY_MAX_EXAMPLES
        / max(_FULL_PENALTY_MAX_EXAMPLES, train_df.count())
    )


def predict(
    model_folder: VersionedFolder, df: DataFrame, output_col: str, prediction: Column
) -> DataFrame:
    """Score ``df`` with the latest saved model and add ``prediction`` as ``output_col``."""
    scored = PipelineModel.load(f"{model_folder.require_current()}/pipeline").transform(
        df
    )
    prediction = (
        col(_CONSTANT_PREDICTION)
        if _CONSTANT_PREDICTION in scored.columns
        else prediction
    )
    return scored.select(*df.columns, prediction.cast("double").alias(output_col))
