"""Models that predict an event's state and typical depth from its epicentre.

Both use a multi-resolution grid of nested cells. An epicentre gets the prediction of the smallest enclosing cell with
enough training events, so resolution is high in dense areas and low in sparse ones. Training is one count per cell and
value, so its size is bounded by the grid. Events on every fifth day of the month are held out as the test set.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import UNKNOWN_STATE
from quakehouse.operators.relational import skew_join
from quakehouse.sources.scratch import stage

log = logging.getLogger(__name__)

_LEAF_KEY = ["leaf_y", "leaf_x"]
_CELL_KEY = ["span", "cell_y", "cell_x"]
_LEAF_DEGREES = 1 / 16
# Cell width at each level, in leaf cells. The last level covers the whole globe, so every epicentre gets a prediction.
_SPANS = (1, 2, 4, 8, 16, 64, 8192)


class FitResult(NamedTuple):
    """Predictions for all events, and the model's score on the test set (None if the test set is empty)."""

    predictions: DataFrame
    test_events: int
    score: float | None


def _train_test_label() -> Column:
    return F.when(
        F.dayofmonth("fecha_local").isin(5, 10, 15, 20, 25, 30), "test"
    ).otherwise("train")


def _explode_spans(leaf_cells: DataFrame) -> DataFrame:
    cell_cols = {
        cell: F.floor(F.col(leaf) / F.col("span"))
        for cell, leaf in zip(_CELL_KEY[1:], _LEAF_KEY)
    }
    return leaf_cells.withColumn("span", F.explode(F.lit(list(_SPANS)))).withColumns(
        cell_cols
    )


def _with_prediction(
    events: DataFrame, target: Column, prediction_agg: Column, min_events: int
) -> DataFrame:
    """Add a ``prediction`` column, computed by ``prediction_agg`` over each cell's ``value`` and ``count`` columns."""
    leaf_cols = {
        "leaf_y": F.floor((F.col("latitud") + 90) / _LEAF_DEGREES),
        "leaf_x": F.floor((F.col("longitud") + 180) / _LEAF_DEGREES),
    }
    points = stage(events).withColumns(leaf_cols)
    training_counts = (
        points.where(F.col("uso") == "train")
        .groupBy(*_LEAF_KEY, target.alias("value"))
        .count()
    )
    model = (
        _explode_spans(training_counts)
        .groupBy(*_CELL_KEY, "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*_CELL_KEY)
        .agg(prediction_agg.alias("prediction"), F.sum("count").alias("support"))
        .where((F.col("support") >= min_events) | (F.col("span") == _SPANS[-1]))
    )
    leaf_predictions = (
        _explode_spans(points.select(*_LEAF_KEY).distinct())
        .join(model.hint("merge"), _CELL_KEY)
        .groupBy(*_LEAF_KEY)
        .agg(F.min_by("prediction", "span").alias("prediction"))
    )
    return skew_join(points, stage(leaf_predictions), _LEAF_KEY, "left").select(
        *events.columns, "prediction"
    )


def _evaluate_predictions(
    predictions: DataFrame, metric_name: str, event_metric: Column
) -> FitResult:
    count, score = (
        predictions.where(F.col("uso") == "test")
        .agg(F.count("*"), F.avg(event_metric))
        .first()
    )
    log.info("%s on %d test events: %s", metric_name, count, score)
    return FitResult(predictions, count, score)


def fit_states(events: DataFrame, min_events: int = 2) -> FitResult:
    """Predict each event's state as the most frequent state nearby. The score is the accuracy."""
    split = F.when(F.col("estado") == UNKNOWN_STATE, "unknown").otherwise(
        _train_test_label()
    )
    labelled = events.select(
        "fila", "latitud", "longitud", "estado", split.alias("uso")
    )
    most_frequent = F.min(F.struct(-F.col("count"), "value"))["value"]
    predictions = _with_prediction(labelled, F.col("estado"), most_frequent, min_events)
    predictions = predictions.withColumnRenamed("prediction", "estado_predicho")
    return _evaluate_predictions(
        predictions,
        "State accuracy",
        F.col("estado").eqNullSafe(F.col("estado_predicho")).cast("int"),
    )


def fit_depths(events: DataFrame, min_events: int = 12) -> FitResult:
    """Predict each event's depth as the local median and add the residual. The score is the mean absolute error in km."""
    labelled = events.select(
        "fila",
        "latitud",
        "longitud",
        "profundidad_km",
        _train_test_label().alias("uso"),
    )
    median = F.percentile("value", 0.5, F.col("count"))
    predictions = (
        _with_prediction(
            labelled, F.rint(F.col("profundidad_km") * 10) / 10, median, min_events
        )
        .withColumnRenamed("prediction", "esperada_km")
        .withColumn("residuo_km", F.col("profundidad_km") - F.col("esperada_km"))
    )
    return _evaluate_predictions(
        predictions, "Mean absolute depth error in km", F.abs("residuo_km")
    )
