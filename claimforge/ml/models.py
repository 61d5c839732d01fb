"""The three MLlib payment regressors. Each predicts directly from fact table columns."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel, PredictionModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from claimforge.ml.cells import BIN_COLUMNS, WEIGHT_COLUMN, TrainingData
from claimforge.ml.examples import FEATURES, LABEL, SEED
from claimforge.session import run_concurrently
from claimforge.storage import checkpoint_df

Examples = DataFrame | TrainingData

# Exceeds the number of bin edges, so MLlib keeps every edge as a split candidate.
_MAX_BINS = 64
# MLlib samples maxBins^2 rows to find split candidates; at this value that covers every cell.
_MAX_CELL_BINS = 300

# Up to this many examples, training all trees together is faster than fitting each separately.
MAX_EXAMPLES_AT_ONCE = 500_000


def assemble_features(columns: Sequence[str] = FEATURES) -> VectorAssembler:
    """Return a stage that assembles `columns` into a feature vector without scaling or encoding."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def linear_regression(train: Examples) -> PipelineModel:
    """Fit ordinary least squares with an intercept, using the exact normal equation solver."""
    examples = TrainingData.of(train).examples
    assembler = assemble_features()
    estimator = LinearRegression(
        labelCol=LABEL, solver="normal", regParam=0.0, tol=1e-12
    )
    return PipelineModel([assembler, estimator.fit(assembler.transform(examples))])


def random_forest(
    train: Examples, trees: int = 100, depth: int = 5, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest on bootstrap samples of all examples, without feature subsampling.

    Labels are mean-centered, so a tree with an empty bootstrap sample predicts the mean label.
    Predictions are clipped to the range of the training labels.

    MLlib's forest stores a sample count per example and tree, and scans them at every level. For
    large inputs, each sample is pre-aggregated into weighted cells, which yields the same tree.
    """
    data = TrainingData.of(train)
    assembler = assemble_features(BIN_COLUMNS)
    is_large = data.count() > MAX_EXAMPLES_AT_ONCE
    examples = data.examples if is_large else data.binned()
    min_label, mean_label, max_label = examples.agg(
        F.min(LABEL), avg(LABEL), F.max(LABEL)
    ).first()
    estimator = RandomForestRegressor(
        labelCol=LABEL,
        predictionCol="deviation",
        numTrees=trees,
        maxDepth=depth,
        maxBins=_MAX_BINS,
        featureSubsetStrategy="all",
        bootstrap=True,
        seed=seed,
    )

    def center_and_assemble(df: DataFrame) -> DataFrame:
        return assembler.transform(df.withColumn(LABEL, col(LABEL) - mean_label))

    prediction = (
        f"least(greatest(deviation + {mean_label!r}D, {min_label!r}D), {max_label!r}D)"
    )
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {prediction} AS prediction FROM __THIS__"
    )
    if is_large:
        model = _fit_tree_by_tree(
            estimator, list(map(center_and_assemble, data.bootstraps(trees, seed)))
        )
    else:
        model = estimator.fit(center_and_assemble(examples))
    return PipelineModel([data.binner(), assembler, model, postprocessor])


def _fit_tree_by_tree(
    forest: RandomForestRegressor, samples: Sequence[DataFrame]
) -> RandomForestRegressionModel:
    """Fit one tree per sample of weighted cells and combine the trees into a model for `forest`."""
    spark = samples[0].sparkSession

    def fit_tree(sample: DataFrame) -> PredictionModel:
        return DecisionTreeRegressor(
            labelCol=LABEL,
            weightCol=WEIGHT_COLUMN,
            maxDepth=forest.getMaxDepth(),
            maxBins=_MAX_CELL_BINS,
            seed=forest.getSeed(),
        ).fit(sample)

    trees = run_concurrently(spark, fit_tree, samples)
    # PySpark cannot build a forest from existing trees, so call the JVM constructor directly.
    jvm_regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = spark._sc._gateway.new_array(
        jvm_regression.DecisionTreeRegressionModel, len(trees)
    )
    for i, tree in enumerate(trees):
        java_trees[i] = tree._java_obj
    java_model = jvm_regression.RandomForestRegressionModel(
        forest.uid, java_trees, len(BIN_COLUMNS)
    )
    return RandomForestRegressionModel(java_model).copy(forest.extractParamMap())


def gradient_boosting(
    train: Examples,
    trees: int = 100,
    depth: int = 5,
    rate: float = 0.1,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees with squared error loss."""
    data = TrainingData.of(train)
    assembler = assemble_features(BIN_COLUMNS)
    estimator = GBTRegressor(
        labelCol=LABEL,
        weightCol=WEIGHT_COLUMN,
        maxIter=trees,
        maxDepth=depth,
        maxBins=_MAX_BINS,
        # MLlib fits each tree to twice the residual; halve the step to get the usual learning rate.
        stepSize=rate / 2,
        seed=seed,
    )
    model = estimator.fit(checkpoint_df(assembler.transform(data.cells())))
    return PipelineModel([data.binner(), assembler, model])


# Listed in training order. If two models tie on score, the later one ranks higher.
PAYMENT_MODELS: dict[str, Callable[..., PipelineModel]] = {
    "linear_regression": linear_regression,
    "random_forest": random_forest,
    "gradient_boosting": gradient_boosting,
}


def get_regressor(model: PipelineModel) -> PredictionModel:
    """Return the pipeline's fitted regressor stage."""
    return next(stage for stage in model.stages if isinstance(stage, PredictionModel))


def get_bucketizer(model: PipelineModel) -> Bucketizer | None:
    """Return the Bucketizer stage if the regressor uses only binned features, otherwise None."""
    match model.stages:
        case [
            Bucketizer() as bucketizer,
            VectorAssembler() as assembler,
            PredictionModel(),
            *_,
        ]:
            return bucketizer if assembler.getInputCols() == BIN_COLUMNS else None
    return None


def predict(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add the model's `prediction` column to a batch or streaming claims DataFrame."""
    return model.transform(claims).select(*claims.columns, "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model to a new directory that `PipelineModel.load` can read."""
    model.write().save(path)
