"""Models that predict a case's port-to-site delivery time and its risk of late delivery.

Both models use only features available at the port: category, vendor, packages, weight and volume.
They are linear, so training takes a few aggregations regardless of register size. Training and scoring
sets are split by date, so the reported metrics reflect out-of-time performance.
"""

import logging
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions import quote_identifier
from quaybook.functions.numbers import null_to_zero
from quaybook.network import Network
from quaybook.operators import cases
from quaybook.operators.reshape import build_grid, union_all
from quaybook.settings import CLOSING_DATE
from quaybook.sources.output import Output
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)

# Cases that reach the port on or after this date are scored; training uses only data known before it.
DEFAULT_CUTOFF = date(2024, 10, 1)

LATE_AFTER_DAYS = 60

_CATEGORICAL_COLUMNS = ("category", "vendor")

# Features are hashed into this many buckets, so model size does not grow with the number of vendors.
_NUM_HASH_FEATURES = 1024

# Log-transformed to limit the influence of outliers such as a misplaced decimal point.
_NUMERIC_COLUMNS = ("pkg", "gw", "cbm")


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a regression model for port-to-site days and score cases arriving on or after the cutoff.

    Writes `delivery_time_model` (for use with `predict_days`), `delivery_time_predictions`, and
    `delivery_time_quality.json` with the mean absolute error of the model and of a median baseline.
    """
    tables = Tables(spark, data_dir)
    writer = Output(spark, out_dir, "delivery-time")
    days = _days_to_site(tables.network)
    labelled_df = tables.register.withColumn("actual_days", F.when(days >= 0, days))
    train_df = labelled_df.filter(
        F.col("actual_days").isNotNull()
        & (cases.first_arrival(tables.network.sites) < cutoff)
    )
    # Delivery times are long-tailed, so fit their square root. On that scale the mean is close to the
    # median, which minimises absolute error.
    estimator = LinearRegression(regParam=0.01)
    model = _train_and_save(
        train_df, F.sqrt("actual_days"), estimator, writer.path("delivery_time_model")
    )
    scored_df = predict_days(model, labelled_df.filter(F.col("eta") >= cutoff)).select(
        "row_id", "actual_days", "predicted_days"
    )
    predictions_df = writer.write("delivery_time_predictions", scored_df)

    median = train_df.agg(F.median("actual_days")).scalar()
    metrics_df = predictions_df.withColumn("median", median).agg(
        F.count("actual_days").alias("delivered_cases"),
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "model_mae_days"
        ),
        F.avg(F.abs(F.col("median") - F.col("actual_days"))).alias("median_mae_days"),
    )
    _log_metrics(writer, "delivery_time", metrics_df)
    return predictions_df


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Train a classifier for cases not delivered within 60 days and score those arriving on or after the cutoff.

    A case is labelled only after its 60 days have elapsed. Writes `late_risk_model` (for use with `predict_risk`),
    `late_risk_predictions`, and `late_risk_quality.json` with ranking and calibration metrics.
    """
    tables = Tables(spark, data_dir)
    writer = Output(spark, out_dir, "late-risk")
    is_on_time = (_days_to_site(tables.network) <= LATE_AFTER_DAYS).eqNullSafe(True)
    labelled_df = tables.register.withColumn(
        "is_late",
        F.when(F.col("eta") < closing_date - timedelta(LATE_AFTER_DAYS), ~is_on_time),
    )
    train_df = labelled_df.filter(
        F.col("eta") < cutoff - timedelta(LATE_AFTER_DAYS + 1)
    )
    estimator = LogisticRegression(regParam=0.002, tol=1e-5)
    model = _train_and_save(
        train_df,
        F.col("is_late").cast("double"),
        estimator,
        writer.path("late_risk_model"),
    )
    scored_df = predict_risk(model, labelled_df.filter(F.col("eta") >= cutoff)).select(
        "row_id", "is_late", "risk"
    )
    predictions_df = writer.write("late_risk_predictions", scored_df)
    _log_metrics(writer, "late_risk", evaluate_risk_model(predictions_df))
    return predictions_df


def predict_days(model: PipelineModel, cases_df: DataFrame) -> DataFrame:
    """Add `predicted_days` to register rows using a model trained by `delivery_time_model`."""
    days = F.round(F.greatest("prediction", F.lit(0.0)) ** 2, 2)
    return model.transform(_with_features(cases_df)).select(
        *_quoted_columns(cases_df), days.alias("predicted_days")
    )


def predict_risk(model: PipelineModel, cases_df: DataFrame) -> DataFrame:
    """Add `risk` to register rows using a model trained by `late_delivery_risk`."""
    risk = F.round(vector_to_array("probability")[1], 4)
    return model.transform(_with_features(cases_df)).select(
        *_quoted_columns(cases_df), risk.alias("risk")
    )


def evaluate_risk_model(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC, the mean predicted risk and the observed share of late cases.

    Risk scores are rounded to four decimals, so grouping by score leaves at most 10,001 rows to rank.
    """
    late_count = F.col("late")
    on_time_count = F.col("punctual")
    counts_df = predictions_df.groupBy("risk").agg(
        F.count_if("is_late").cast("double").alias("late"),
        F.count_if(~F.col("is_late")).alias("punctual"),
    )
    ranked_df = counts_df.withColumn(
        "punctual_below",
        F.sum(on_time_count).over(Window.orderBy("risk")) - on_time_count / 2,
    )
    return ranked_df.agg(
        null_to_zero(F.sum(late_count + on_time_count))
        .cast("bigint")
        .alias("decided_cases"),
        F.try_divide(
            F.sum(late_count * F.col("punctual_below")),
            F.sum(late_count) * F.sum(on_time_count),
        ).alias("roc_auc"),
        F.try_divide(
            F.sum((late_count + on_time_count) * F.col("risk")),
            F.sum(late_count + on_time_count),
        ).alias("mean_risk"),
        F.try_divide(F.sum(late_count), F.sum(late_count + on_time_count)).alias(
            "late_share"
        ),
    )


def _days_to_site(network: Network) -> Column:
    return F.datediff(cases.first_arrival(network.sites), "eta")


def _quoted_columns(df: DataFrame) -> list[str]:
    return [quote_identifier(name) for name in df.columns]


def _numeric_features() -> dict[str, Column]:
    features = {}
    for name in _NUMERIC_COLUMNS:
        is_positive = F.col(name) > 0
        features[f"log_{name}"] = null_to_zero(F.when(is_positive, F.log(name)))
        features[f"has_{name}"] = null_to_zero(is_positive.cast("double"))
    return features


def _with_features(df: DataFrame) -> DataFrame:
    categorical_features = {
        f"{name}_text": F.coalesce(name, F.lit("(none)"))
        for name in _CATEGORICAL_COLUMNS
    }
    return df.withColumns(categorical_features | _numeric_features())


def _train_and_save(
    train_df: DataFrame, label: Column, estimator: Estimator, path: str
) -> PipelineModel:
    """Fit, save and reload a model, so that all predictions come from the persisted version."""
    input_cols = [
        *(f"{name}_text" for name in _CATEGORICAL_COLUMNS),
        *_numeric_features(),
    ]
    stages = [
        FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        estimator,
    ]
    examples_df = train_df.select(
        *_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS, label.alias("label")
    )
    min_label, max_label = examples_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None or (
        min_label == max_label and isinstance(estimator, LogisticRegression)
    ):
        # Add two pseudo-observations as a prior, so the model can be fitted with no history or a single class.
        examples_df = union_all(
            examples_df, build_grid(train_df.sparkSession, label=F.lit([0.0, 1.0]))
        )
    Pipeline(stages=stages).fit(_with_features(examples_df)).write().overwrite().save(
        path
    )
    return PipelineModel.load(path)


def _log_metrics(writer: Output, name: str, metrics_df: DataFrame) -> None:
    metrics = metrics_df.first().asDict()
    writer.write_json(f"{name}_quality.json", metrics)
    log.info("%s: %s", name, metrics)
