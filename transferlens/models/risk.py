"""A technical-failure risk model: the chance that a transfer ends in technical failure.

Features are the supplier pathway, both practices and areas, and the hour
and weekday of the request.  The categorical features are hashed
(``FeatureHasher``), so the model's size is fixed however many practices
appear, and training is Spark ML logistic regression, distributed over the
table's partitions.  A deterministic hash split on ``conversation_id`` keeps
a held-out set for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C

CATEGORICAL = (
    S.REQUESTING_SUPPLIER,
    S.SENDING_SUPPLIER,
    S.REQUESTING_PRACTICE_ODS_CODE,
    S.SENDING_PRACTICE_ODS_CODE,
    S.REQUESTING_PRACTICE_SICBL_ODS_CODE,
    S.SENDING_PRACTICE_SICBL_ODS_CODE,
    "request_hour",
    "request_weekday",
)
LABEL = "is_technical_failure"


@dataclass
class RiskModel:
    model: PipelineModel
    held_out_auc: float | None
    training_rows: int


def features(transfers: DataFrame) -> DataFrame:
    """Model inputs: categorical text features and the 0/1 label, null where the status is."""
    return transfers.select(
        S.CONVERSATION_ID,
        S.DATE_REQUESTED,
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL[:6]],
        F.coalesce(F.hour(S.DATE_REQUESTED).cast("string"), F.lit("<null>")).alias("request_hour"),
        F.coalesce(F.dayofweek(F.col(S.DATE_REQUESTED).cast("date")).cast("string"), F.lit("<null>")).alias(
            "request_weekday"
        ),
        F.when(F.col(S.STATUS).isNotNull(), C.has_status(S.TECHNICAL_FAILURE).cast("double")).alias(LABEL),
    )


def _split(df: DataFrame, held_out_share: float) -> tuple[DataFrame, DataFrame]:
    bucket = F.abs(F.xxhash64(F.coalesce(F.col(S.CONVERSATION_ID), F.lit("")))) % 1000
    cut = int(held_out_share * 1000)
    return df.where(bucket >= cut), df.where(bucket < cut)


def train_risk_model(
    transfers: DataFrame, num_features: int = 1 << 18, reg_param: float = 0.01, held_out_share: float = 0.2
) -> RiskModel:
    """Fit the model on all but a hashed held-out share, and report held-out ROC AUC."""
    data = features(transfers).where(F.col(LABEL).isNotNull())
    train, test = _split(data, held_out_share)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=list(CATEGORICAL), outputCol="features", numFeatures=num_features,
                          categoricalCols=list(CATEGORICAL)),
            LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    auc = None
    scored = model.transform(test)
    if scored.select(F.countDistinct(LABEL)).first()[0] == 2:
        auc = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction").evaluate(scored)
    return RiskModel(model, auc, train.count())


def score_transfers(model: PipelineModel, transfers: DataFrame) -> DataFrame:
    """Every transfer and its predicted chance of technical failure; the label is null where the status is."""
    scored = model.transform(features(transfers))
    return scored.select(
        S.CONVERSATION_ID,
        S.DATE_REQUESTED,
        F.col(LABEL).cast("boolean").alias(LABEL),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("failure_probability"),
    )
