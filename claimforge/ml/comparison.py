"""Evaluation of multiple models on the same test set."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, posexplode, struct

from claimforge.ml.cells import BIN_COLUMNS
from claimforge.ml.examples import FEATURES, LABEL
from claimforge.ml.metrics import METRICS, regression_metrics
from claimforge.ml.models import Examples, get_bucketizer, predict
from claimforge.storage import materialize

FitFunction = Callable[[Examples], PipelineModel]
Scores = dict[str, float | None]


def compare_models(models: Sequence[PipelineModel], test_df: DataFrame) -> list[Scores]:
    """Compute every model's metrics in one pass. Metrics are None if the test set is empty."""
    if not models:
        return []
    prediction_cols = [f"prediction_{i}" for i in range(len(models))]
    models_by_bucketizer = defaultdict(dict)
    for name, model in zip(prediction_cols, models):
        models_by_bucketizer[get_bucketizer(model)][name] = model
    for bucketizer, group in models_by_bucketizer.items():
        test_df = (
            _predict_by_cell(group, test_df, bucketizer)
            if bucketizer
            else _predict_each(group, test_df)
        )
    scored = test_df.select(
        LABEL, posexplode(array(*prediction_cols)).alias("number", "prediction")
    )
    metrics_by_model = {
        row.number: row.asDict()
        for row in regression_metrics(scored, ["number"]).collect()
    }
    rows = (metrics_by_model.get(i, {}) for i in range(len(models)))
    return [{name: row.get(name) for name in METRICS} for row in rows]


def _predict_each(models: Mapping[str, PipelineModel], rows: DataFrame) -> DataFrame:
    for name, model in models.items():
        rows = predict(model, rows).withColumnRenamed("prediction", name)
    return rows


def _predict_by_cell(
    models: Mapping[str, PipelineModel], rows: DataFrame, bucketizer: Bucketizer
) -> DataFrame:
    """Predict once per cell and join back, since rows with the same bins get the same prediction."""
    binned = bucketizer.transform(rows)
    cells = binned.groupBy(struct(*BIN_COLUMNS).alias("cell"))
    cell_features = cells.agg(*(F.min(name).alias(name) for name in FEATURES))
    predictions = materialize(
        _predict_each(models, cell_features).select("cell.*", *models)
    )
    return binned.join(broadcast(predictions), BIN_COLUMNS).drop(*BIN_COLUMNS)
