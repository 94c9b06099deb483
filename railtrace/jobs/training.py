"""Training, evaluation and scoring jobs.

The full training job (:func:`train_and_select`) records every run in a
metrics table and saves the winning search model, its feature list and the
trip dictionary below the shared storage root, in a folder named after the
source tables. Jobs that need "the model the training job saved" load it
from there and run the training job only when no complete save exists yet.

Models are never replaced in place. Every run saves its own, and a pointer, a
one-row versioned table, moves to them at the end. :func:`promote_model` moves
the pointer of the served model only if the new model is better.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.jobs.visits import eta_frame
from railtrace.operators.visits import VISIT_KEY
from railtrace.plans import models, training
from railtrace.plans.boosting import BoostedTrees
from railtrace.plans.versions import VersionedTable
from railtrace.session import home_folder, prepare, storage_root
from railtrace.sources.tables import PING_LOG, PREDICTION_REQUESTS, TIMETABLE, read_table, table_path

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("grid_index", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def model_home(spark: SparkSession, tables_dir: str) -> str:
    """Where models trained on ``tables_dir`` are kept.

    The folder stays the same when the sources grow, so scoring keeps using the
    latest saved model until the training job runs again.
    """
    return home_folder(spark, tables_dir, "models/travel_time")


def prepared_training(spark: SparkSession, tables_dir: str) -> training.TrainingPrep:
    """Cleaning flags, fences, trip dictionary and model rows for the sources in ``tables_dir``."""
    return training.prepare_training(eta_frame(spark, tables_dir, "compat"))


def split_rows(prep: training.TrainingPrep) -> tuple[DataFrame, DataFrame]:
    """Train and test rows."""
    return prep.rows.where(F.col("split") == "train"), prep.rows.where(F.col("split") == "test")


def kept_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows held for a learner that reads them many times; release them afterwards."""
    train, test = split_rows(prepared_training(spark, tables_dir))
    return train.persist(), test.persist()


def stored_rows(prep: training.TrainingPrep) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, prepared once and stored in as few parts as their size asks for."""
    storage_root(prep.rows.sparkSession)
    rows = prep.rows.checkpoint()
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with trip codes, calendar features and the seeded split.

    Also stores the preparation audit and the trip dictionary for scoring.
    """
    prepare(spark)
    prep = prepared_training(spark, tables_dir)
    home = model_home(spark, tables_dir)
    training.cleaning_audit(prep).write.mode("overwrite").parquet(f"{home}/audit")
    prep.dictionary.write.mode("overwrite").parquet(f"{home}/dictionary")
    return prep.training_set()


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering, surviving each cleaning step, and per split."""
    prepare(spark)
    return training.cleaning_audit(prepared_training(spark, tables_dir))


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact travel-time quartiles and outlier fences."""
    prepare(spark)
    return training.iqr_summary(prepared_training(spark, tables_dir))


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences for large inputs."""
    prepare(spark)
    storage_root(spark)
    cleaned = training.cleaning_flags(eta_frame(spark, tables_dir, "compat")).where("_clean").checkpoint()
    return training.approx_iqr_summary(cleaned)


def trip_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip code dictionary that training uses and scoring reuses, saved next to the models."""
    prepare(spark)
    dictionary = prepared_training(spark, tables_dir).dictionary
    dictionary.write.mode("overwrite").parquet(f"{model_home(spark, tables_dir)}/dictionary")
    return dictionary


def split_temporal(spark: SparkSession, tables_dir: str, cutoff: str = "20260313") -> DataFrame:
    """Training rows split by service date instead of by hash."""
    prepare(spark)
    return training.split_temporal(prepared_training(spark, tables_dir).rows, cutoff)


def baseline_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical-mean model: fit on train rows, error on test rows, recorded."""
    prepare(spark)
    prep = prepared_training(spark, tables_dir)
    train, test = split_rows(prep)
    model = models.fit_mean_model(train)
    metrics = models.regression_metrics(model.predict(test))
    counts = train.agg(F.count(F.lit(1)).alias("train_rows"))
    out = metrics.crossJoin(counts).select(
        F.lit("Baseline Model").alias("run_name"), "train_rows", "test_rows", "mae", "rmse", "r2"
    )
    _record(spark, model_home(spark, tables_dir), out.select(
        "run_name",
        F.lit(None).cast("int").alias("grid_index"),
        F.create_map(F.lit("model_type"), F.lit("baseline")).alias("params"),
        "mae",
        "rmse",
        "r2",
    ))
    return out


def _record(spark: SparkSession, home: str, rows: DataFrame) -> None:
    """Append runs to the metrics table."""
    rows.select([F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields]).write.mode("append").parquet(
        f"{home}/metrics"
    )


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of past averages on every service date, each learned from earlier dates alone."""
    prepare(spark)
    return models.rolling_backtest(prepared_training(spark, tables_dir).rows)


def predicted_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-stop arrival predicted by the historical mean for each test row."""
    prepare(spark)
    train, test = split_rows(prepared_training(spark, tables_dir))
    scored = models.fit_mean_model(train).predict(test, "predicted_travel_time")
    predicted = F.timestamp_seconds(F.unix_seconds("arrival_time") + F.round("predicted_travel_time").cast("bigint"))
    return scored.select(
        *VISIT_KEY,
        "arrival_time",
        "predicted_travel_time",
        predicted.alias("predicted_next_arrival"),
        "next_arrival_time",
    ).withColumn(
        "error_second", F.unix_seconds("next_arrival_time") - F.unix_seconds("predicted_next_arrival")
    )


def _fit_and_measure(run_name: str, estimator, train: DataFrame, test: DataFrame, label: str = training.LABEL):
    """Fit, then measure on ``test``; the one-row result is computed now so the cached rows can be released."""
    if isinstance(estimator, BoostedTrees):
        cells = models.TrainingCells(train, label)
        model = cells.fit(estimator)
        cells.release()
    else:
        model = models.fit_pipeline(estimator, train)
    return model, _measured(run_name, models.regression_metrics(models.score(model, test), label))


def _measured(run_name: str, metrics: DataFrame) -> DataFrame:
    row = metrics.first()
    return metrics.sparkSession.createDataFrame(
        [(run_name, row.test_rows, row.mae, row.rmse, row.r2)],
        "run_name string, test_rows bigint, mae double, rmse double, r2 double",
    )


def _release(*frames: DataFrame) -> None:
    for frame in frames:
        frame.unpersist()


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression on the six features."""
    prepare(spark)
    train, test = kept_rows(spark, tables_dir)
    metrics = _fit_and_measure("Linear Model", models.linear_regression(), train, test)[1]
    _release(train, test)
    return metrics


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest regression on the six features."""
    prepare(spark)
    train, test = kept_rows(spark, tables_dir)
    metrics = _fit_and_measure("Forest Model", models.random_forest(), train, test)[1]
    _release(train, test)
    return metrics


def train_dwell_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop duration as the target: historical mean against boosted trees."""
    prepare(spark)
    train, test = stored_rows(prepared_training(spark, tables_dir))
    dwell = (F.unix_seconds("departure_time") - F.unix_seconds("arrival_time")).cast("double")
    train = train.withColumn("dwell_second", dwell)
    test = test.withColumn("dwell_second", dwell)
    means = models.fit_mean_model(train, "dwell_second")
    base = _measured("Dwell Baseline", models.regression_metrics(means.predict(test), "dwell_second"))
    boosted = _fit_and_measure("Dwell Model", models.boosted_trees(), train, test, "dwell_second")[1]
    return base.unionByName(boosted)


def _point_to(spark: SparkSession, pointer: str, folder: str) -> None:
    VersionedTable(spark, pointer).write(spark.createDataFrame([(folder,)], "folder string").coalesce(1))


def _pointed(spark: SparkSession, pointer: str) -> str | None:
    """The folder that ``pointer`` names, None before the first."""
    row = VersionedTable(spark, pointer).read("folder string").first()
    return row and row["folder"]


def trained_folder(spark: SparkSession, tables_dir: str) -> str | None:
    """The models of the latest complete training run, if there is one."""
    return _pointed(spark, f"{model_home(spark, tables_dir)}/latest")


def run_training(spark: SparkSession, tables_dir: str, parallelism: int | None = None) -> DataFrame:
    """Baseline, default boosted model and the nine-point search; saves the winner.

    Returns the twelve recorded runs.
    """
    prepare(spark)
    home = model_home(spark, tables_dir)
    folder = f"{home}/runs/{uuid.uuid4().hex[:12]}"
    prep = prepared_training(spark, tables_dir)
    train, test = stored_rows(prep)

    means = models.fit_mean_model(train)
    baseline = models.regression_metrics(means.predict(test)).first().asDict()
    models.save_mean_model(means, prep.dictionary, f"{folder}/baseline")

    searched = models.fit_grid(models.grid(), train, test, parallelism)
    # The default settings are one of the grid's points.
    default_point, default_model, default_metrics = next(
        r for r in searched if (r[0].depth, r[0].rate) == (models.DEFAULT_DEPTH, models.DEFAULT_RATE)
    )
    models.save_model(default_model, prep.dictionary, f"{folder}/default")
    best_point, best_model, best_metrics = models.best_of(searched)
    models.save_model(best_model, prep.dictionary, f"{folder}/best")

    def row(name, index, params, m):
        return (name, index, params, float(m["mae"]), float(m["rmse"]), float(m["r2"]))

    rows = [row("Baseline Model", None, {"model_type": "baseline"}, baseline)]
    rows.append(row("Boosted Model", None, default_point.params(), default_metrics))
    rows += [row(p.run_name, p.index, p.params(), m) for p, _, m in searched]
    rows.append(row("Best Model from Search", None, best_point.params(), best_metrics))
    runs = spark.createDataFrame(rows, METRICS_SCHEMA)
    _record(spark, home, runs)
    _point_to(spark, f"{home}/latest", folder)
    return runs


def promote_model(
    spark: SparkSession,
    tables_dir: str,
    served_before: str = "20260309",
    candidate_before: str = "20260313",
    test_from: str = "20260313",
    trees: int = models.DEFAULT_TREES,
) -> DataFrame:
    """Put a model trained on newer history into production if it beats the served one on the latest days.

    The served model knows the service dates before ``served_before``, the
    candidate those before ``candidate_before``; both are measured on the dates
    from ``test_from`` on. The candidate takes over only with a strictly lower
    RMSE, and only after it is saved with its features and trip dictionary. Until
    then, or if its training fails, :func:`score_production` uses the served one.
    """
    prepare(spark)
    home = home_folder(spark, tables_dir, "models/production")
    point = models.GridPoint(0, models.DEFAULT_DEPTH, models.DEFAULT_RATE, trees)
    prep = prepared_training(spark, tables_dir)
    rows = prep.rows.withColumn("_day", F.coalesce("start_date", F.lit(""))).persist()
    test = rows.where(F.col("_day") >= test_from)
    spans = {"served": served_before, "candidate": candidate_before}
    trains = {role: rows.where(F.col("_day") < before) for role, before in spans.items()}
    results = []
    with ThreadPoolExecutor(len(trains)) as pool:  # both learn at once; the served model is put in place first
        fits = {role: pool.submit(models.fit_grid, [point], train, test) for role, train in trains.items()}
        for role, before in spans.items():
            _, model, metrics = fits[role].result()[0]
            folder = f"{home}/{role}-{uuid.uuid4().hex[:12]}"
            models.save_model(model, prep.dictionary, folder)
            if role == "served" or metrics["rmse"] < results[0][4]:
                _point_to(spark, f"{home}/served", folder)
            results.append((role, trains[role].count(), metrics["test_rows"], metrics["mae"], metrics["rmse"], metrics["r2"]))
            params = point.params() | {"role": role, "trained_before": before}
            run = (f"Promotion {role}", None, params, metrics["mae"], metrics["rmse"], metrics["r2"])
            _record(spark, model_home(spark, tables_dir), spark.createDataFrame([run], METRICS_SCHEMA))
    _release(rows)
    better = results[1][4] < results[0][4]
    return spark.createDataFrame(
        [(*result, (result[0] == "candidate") == better) for result in results],
        "role string, train_rows long, test_rows long, mae double, rmse double, r2 double, in_production boolean",
    )


def score_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate requests and predict with the model in production."""
    prepare(spark)
    folder = _pointed(spark, f"{home_folder(spark, tables_dir, 'models/production')}/served")
    if folder is None:
        raise ValueError("no model is in production: run promote_model first")
    model, dictionary, _ = models.load_model(spark, folder)
    return models.score_requests_with_model(read_table(spark, tables_dir, PREDICTION_REQUESTS), model, dictionary)


def _trained(spark: SparkSession, tables_dir: str) -> str:
    """The latest complete training run's models, training first if there are none."""
    if trained_folder(spark, tables_dir) is None:
        run_training(spark, tables_dir)
    return trained_folder(spark, tables_dir)


def train_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job: twelve recorded runs, winner saved."""
    prepare(spark)
    return run_training(spark, tables_dir)


def train_boosted(spark: SparkSession, tables_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """Default boosted trees (100 trees, depth 5, rate 0.1): saved with its features; test error."""
    prepare(spark)
    train, test = stored_rows(prepared_training(spark, tables_dir))
    model, metrics = _fit_and_measure(
        "Boosted Model", models.boosted_trees(trees=trees), train, test
    )
    home = model_home(spark, tables_dir)
    models.save_model(model, None, f"{home}/boosted")
    return metrics


def grid_search(spark: SparkSession, tables_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """Nine boosted-tree fits over depth and rate, the best one marked."""
    prepare(spark)
    train, test = stored_rows(prepared_training(spark, tables_dir))
    results = models.fit_grid(models.grid(trees=trees), train, test)
    best = models.best_of(results)[0].index
    rows = [
        (p.index, p.depth, float(p.rate), float(m["mae"]), float(m["rmse"]), float(m["r2"]), p.index == best)
        for p, _, m in results
    ]
    return spark.createDataFrame(
        rows,
        "grid_index int, max_depth int, learning_rate double, mae double, rmse double, r2 double, is_best boolean",
    )


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate requests and predict with the saved best search model."""
    prepare(spark)
    model, dictionary, _ = models.load_model(spark, f"{_trained(spark, tables_dir)}/best")
    requests = read_table(spark, tables_dir, PREDICTION_REQUESTS)
    return models.score_requests_with_model(requests, model, dictionary)


def score_requests_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate requests and answer them with the historical-mean model."""
    prepare(spark)
    prep = prepared_training(spark, tables_dir)
    train = prep.rows.where(F.col("split") == "train")
    model = models.fit_mean_model(train)
    requests = read_table(spark, tables_dir, PREDICTION_REQUESTS)
    return models.score_requests_with_means(requests, model, prep.dictionary)


def request_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request validity, unknown-trip and missing-feature counts against the trip dictionary."""
    prepare(spark)
    dictionary = prepared_training(spark, tables_dir).dictionary
    return models.request_quality(read_table(spark, tables_dir, PREDICTION_REQUESTS), dictionary)
