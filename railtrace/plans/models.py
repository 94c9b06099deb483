"""Travel-time models: the historical mean, MLlib regressors, metrics and storage.

Everything stays distributed: the historical-mean model is a grouped mean
joined back by key, MLlib estimators train on partitioned rows, and error
metrics are one global aggregation. Only metric values and model parameters
reach the driver.

Missing features never drop a row. Each pipeline flags missing values as
extra 0/1 features and imputes the training mean, inside the pipeline, so a
saved model applies the same treatment when it scores new requests.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from railtrace.plans.boosting import BoostedTrees, bin_edges
from railtrace.plans.training import BASELINE_KEY, FEATURES, LABEL
from railtrace.session import storage_root

PREDICTION = "prediction"
#: Default boosted-tree settings.
DEFAULT_TREES = 100
DEFAULT_DEPTH = 5
DEFAULT_RATE = 0.1
MODEL_SEED = 42
#: Search grid: depth (outer) by learning rate (inner).
GRID_DEPTHS = [3, 5, 7]
GRID_RATES = [0.01, 0.05, 0.1]


# ---------------------------------------------------------------- metrics


def regression_metrics(
    scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION, by: Sequence[str] = (), **also: Column
) -> DataFrame:
    """MAE, RMSE and R^2 per group, and further named aggregates; R^2 is 1 or 0 when labels are constant."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    e = y - p
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(y).alias("_var"),
        F.max(F.abs(e)).alias("_max_err"),
        *[total.alias(name) for name, total in also.items()],
    )
    r2 = F.when(
        F.col("_var").isNull() | (F.col("_var") == 0),
        F.when(F.col("_max_err") == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    ).otherwise(1 - F.col("_mse") / F.col("_var"))
    return agg.select(*by, "test_rows", *also, "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


# ---------------------------------------------------------------- historical mean


@dataclass
class MeanModel:
    """Mean label per key, and the mean over all training rows."""

    means: DataFrame
    overall: DataFrame
    keys: list[str] = field(default_factory=lambda: list(BASELINE_KEY))

    def predict(self, rows: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Group mean for the row's key, else the overall mean.

        The key join is a plain equality, so a key with a null part takes the
        overall mean. The overall mean is a one-row frame and is broadcast.
        """
        joined = rows.join(self.means, self.keys, "left").crossJoin(F.broadcast(self.overall))
        return joined.withColumn(output, F.coalesce(F.col("_group_mean"), F.col("_overall_mean"))).drop(
            "_group_mean", "_overall_mean"
        )


def fit_mean_model(train: DataFrame, label: str = LABEL, keys: Sequence[str] = BASELINE_KEY) -> MeanModel:
    means = train.groupBy(*keys).agg(F.avg(label).alias("_group_mean"))
    overall = train.agg(F.avg(label).alias("_overall_mean"))
    return MeanModel(means, overall, list(keys))


def rolling_backtest(rows: DataFrame) -> DataFrame:
    """Error of the historical mean on each service date, fitted on earlier dates alone.

    Labels are summed per key and date first. Running totals over those sums
    give every date its own model, so no row is read once per later date. The
    totals over all keys hold one row per service date and are broadcast.
    """
    day = "start_date"
    rows = rows.where(F.col(day).isNotNull()).select(day, *BASELINE_KEY, LABEL)
    sums = [F.sum(LABEL).alias("_sum"), F.count(LABEL).alias("_count")]

    def earlier(column: str, series: WindowSpec) -> Column:
        return F.sum(column).over(series.orderBy(day).rowsBetween(Window.unboundedPreceding, -1))

    key, all_keys = Window.partitionBy(*BASELINE_KEY), Window.partitionBy()
    group_mean = earlier("_sum", key) / earlier("_count", key)
    means = rows.groupBy(day, *BASELINE_KEY).agg(*sums).select(day, *BASELINE_KEY, group_mean.alias("_group_mean"))
    days = rows.groupBy(day).agg(*sums).select(
        day, earlier("_count", all_keys).alias("train_rows"), earlier("_sum", all_keys).alias("_train_sum")
    )
    scored = (
        rows.join(means, [day, *BASELINE_KEY], "left")
        .join(F.broadcast(days.where("train_rows > 0")), day)
        .withColumn(PREDICTION, F.coalesce(F.col("_group_mean"), F.col("_train_sum") / F.col("train_rows")))
    )
    unseen = F.count_if(F.col("_group_mean").isNull())
    return regression_metrics(scored, by=[day, "train_rows"], unseen_rows=unseen)


# ---------------------------------------------------------------- MLlib pipelines

#: Features that may be missing and get a 0/1 flag of their own.
FLAGGED_FEATURES = ["scheduled_travel_time_second", "departure_delay_time_second"]


#: Cells that one task of a boosted fit holds while the cluster has tasks to spare.
CELLS_PER_TASK = 200_000


def feature_stages(features: Sequence[str] = FEATURES) -> list:
    """Cast to double, flag missing values, impute training means, assemble."""
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS f_{c}" for c in features)
    flags = ", ".join(f"CAST({c} IS NULL AS DOUBLE) AS m_{c}" for c in FLAGGED_FEATURES if c in features)
    select = f"SELECT *, {casts}" + (f", {flags}" if flags else "") + " FROM __THIS__"
    imputed = [f"i_{c}" for c in features]
    assembled = imputed + [f"m_{c}" for c in FLAGGED_FEATURES if c in features]
    return [
        SQLTransformer(statement=select),
        Imputer(inputCols=[f"f_{c}" for c in features], outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep"),
    ]


def boosted_trees(depth: int = DEFAULT_DEPTH, rate: float = DEFAULT_RATE, trees: int = DEFAULT_TREES) -> BoostedTrees:
    """Boosted trees over the cells of :class:`TrainingCells`."""
    return BoostedTrees(trees, depth, rate)


class TrainingCells:
    """Training rows whose features fall into equal bins as one cell: their mean label, weighted by their number.

    Boosting for squared error chooses splits and leaf values by sums of labels
    alone, so it learns the same from cells as from binned rows. Cells are dealt
    over as few tasks as their number allows, so that several fits can run at once.
    """

    def __init__(self, train: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES):
        spark = train.sparkSession
        *stages, assembler = feature_stages(features)
        filled = Pipeline(stages=stages).fit(train)
        columns = assembler.getInputCols()
        self.columns = [f"b_{c}" for c in columns]
        rows = filled.transform(train).where(F.col(label).isNotNull())
        binned = Bucketizer(splitsArray=bin_edges(rows, columns), inputCols=columns, outputCols=self.columns)
        self.prepared = [*filled.stages, binned]
        self.grouped = (
            binned.transform(rows)
            .groupBy(*self.columns)
            .agg(F.avg(label).alias("label"), F.count(label).cast("double").alias("weight"))
            .persist()
        )
        storage_root(spark)
        tasks = min(-(-self.grouped.count() // CELLS_PER_TASK) or 1, spark.sparkContext.defaultParallelism)
        # Cells in a fixed order make sums, and so models, repeatable.
        self.cells = self.grouped.repartition(tasks).sortWithinPartitions(*self.columns).checkpoint()

    def fit(self, estimator: BoostedTrees) -> PipelineModel:
        """A model that takes rows as they were before they became cells."""
        return PipelineModel([*self.prepared, estimator.fit(self.cells, {estimator.inputCols: self.columns})])

    def release(self) -> None:
        self.grouped.unpersist()


def random_forest(label: str = LABEL, seed: int = MODEL_SEED):
    return RandomForestRegressor(featuresCol="features", labelCol=label, seed=seed)


def linear_regression(label: str = LABEL):
    return LinearRegression(featuresCol="features", labelCol=label)


def fit_pipeline(estimator, train: DataFrame, features: Sequence[str] = FEATURES) -> PipelineModel:
    return Pipeline(stages=[*feature_stages(features), estimator]).fit(train)


def score(model: PipelineModel, rows: DataFrame, output: str = PREDICTION) -> DataFrame:
    """Apply a fitted pipeline; keeps the input columns plus ``output``."""
    scored = model.transform(rows)
    if output != PREDICTION:
        scored = scored.withColumnRenamed(PREDICTION, output)
    return scored.select(*rows.columns, output)


@dataclass
class GridPoint:
    index: int
    depth: int
    rate: float
    trees: int = DEFAULT_TREES

    @property
    def run_name(self) -> str:
        return f"Boosted md={self.depth}, lr={self.rate}"

    def params(self) -> dict[str, str]:
        return {"n_estimators": str(self.trees), "max_depth": str(self.depth), "learning_rate": str(self.rate)}


def grid(
    depths: Sequence[int] = GRID_DEPTHS, rates: Sequence[float] = GRID_RATES, trees: int = DEFAULT_TREES
) -> list[GridPoint]:
    return [GridPoint(i * len(rates) + j, d, r, trees) for i, d in enumerate(depths) for j, r in enumerate(rates)]


def fit_grid(
    points: Sequence[GridPoint], train: DataFrame, test: DataFrame, parallelism: int | None = None
) -> list[tuple[GridPoint, PipelineModel, dict]]:
    """Fit every grid point and measure each on ``test``.

    A fit is a chain of small jobs, one per level of each tree, so fits run at
    once from several threads, by default one per point. Where there are fewer
    threads the deepest fits, which take longest, start first. All fits share
    the training cells.
    """
    if parallelism is None:
        parallelism = len(points)

    cells = TrainingCells(train)

    def one(point: GridPoint):
        model = cells.fit(boosted_trees(point.depth, point.rate, point.trees))
        metrics = regression_metrics(score(model, test)).first().asDict()
        return point, model, metrics

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = {p.index: pool.submit(one, p) for p in sorted(points, key=lambda p: -p.depth)}
        results = [fits[p.index].result() for p in points]
    cells.release()
    return results


def best_of(results: Sequence[tuple[GridPoint, PipelineModel, dict]]):
    """Lowest RMSE; the earliest grid index wins a tie."""
    return min(results, key=lambda r: (r[2]["rmse"], r[0].index))


# ---------------------------------------------------------------- storage


def save_model(model: PipelineModel, dictionary: DataFrame | None, path: str, features: Sequence[str] = FEATURES) -> None:
    """Store the pipeline, its feature list and the trip dictionary together."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(list(features)),)], "features string").write.mode("overwrite").json(
        f"{path}/features"
    )
    if dictionary is not None:
        dictionary.write.mode("overwrite").parquet(f"{path}/dictionary")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame, list[str]]:
    features = json.loads(spark.read.json(f"{path}/features").first()["features"])
    return PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/dictionary"), features


def save_mean_model(model: MeanModel, dictionary: DataFrame, path: str) -> None:
    model.means.write.mode("overwrite").parquet(f"{path}/means")
    model.overall.write.mode("overwrite").parquet(f"{path}/overall")
    dictionary.write.mode("overwrite").parquet(f"{path}/dictionary")


def load_mean_model(spark: SparkSession, path: str) -> tuple[MeanModel, DataFrame]:
    model = MeanModel(spark.read.parquet(f"{path}/means"), spark.read.parquet(f"{path}/overall"))
    return model, spark.read.parquet(f"{path}/dictionary")


# ---------------------------------------------------------------- requests


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds ``valid``: required features present and inside their ranges."""
    valid = (
        F.col("trip_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull()
        & F.col("day_of_week").isNotNull()
        & F.col("hour_of_day").isNotNull()
        & (F.col("current_stop_sequence") >= 0)
        & F.col("day_of_week").between(0, 6)
        & F.col("hour_of_day").between(0, 23)
    )
    return requests.withColumn("valid", F.coalesce(valid, F.lit(False)))


def encode_trips(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Exact trip-id lookup; unknown trips get code -1."""
    return requests.join(dictionary, "trip_id", "left").withColumn(
        "trip_id_encoded", F.coalesce(F.col("trip_id_encoded"), F.lit(-1)).cast("int")
    )


def request_quality(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per day of receipt: requests, invalid ones, unknown trips and requests missing optional features.

    A rising share of unknown trips or missing features means clients and
    the trained model are drifting apart.
    """
    coded = encode_trips(validate_requests(requests), dictionary)
    missing = F.col("scheduled_travel_time_second").isNull() | F.col("departure_delay_time_second").isNull()
    return (
        coded.groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~F.col("valid")).alias("invalid"),
            F.count_if(F.col("trip_id_encoded") == -1).alias("unknown_trips"),
            F.count_if(missing).alias("missing_features"),
        )
        .withColumn("unknown_trip_share", F.col("unknown_trips") / F.col("requests"))
    )


def score_requests_with_means(requests: DataFrame, model: MeanModel, dictionary: DataFrame) -> DataFrame:
    coded = encode_trips(validate_requests(requests), dictionary)
    scored = model.predict(coded, "_p")
    return scored.select(
        "request_id",
        "valid",
        "trip_id_encoded",
        F.when(F.col("valid"), F.col("_p")).alias("predicted_travel_time"),
    )


def score_requests_with_model(requests: DataFrame, model: PipelineModel, dictionary: DataFrame) -> DataFrame:
    coded = encode_trips(validate_requests(requests), dictionary)
    scored = score(model, coded, "_p")
    return scored.select(
        "request_id", "valid", F.when(F.col("valid"), F.col("_p")).alias("predicted_travel_time")
    )
