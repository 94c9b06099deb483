"""Turning ETA features into model rows.

Steps, in this order:

1. Drop terminal rows (the run's highest sequence with no next arrival) and
   negative travel times. A comparison with null counts as false, so null
   travel times survive this step.
2. Keep travel times inside the exact interquartile fences (ends included);
   nulls go.
3. Drop rows without a sequence, add the calendar of the arrival (UTC,
   Monday = 0), code trip ids, and mark a seeded, partition-independent
   80/20 split from an MD5 of the row's key.

The intermediate table is checkpointed once so the fence computation, the
audit counts, the trip dictionary and the final rows all read the same
stored rows instead of recomputing the ETA plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.ordering import dense_codes, exact_quantiles
from railtrace.operators.visits import RUN_KEY
from railtrace.session import storage_root

LABEL = "travel_time_second"
FEATURES = [
    "trip_id_encoded",
    "current_stop_sequence",
    "day_of_week",
    "hour_of_day",
    "scheduled_travel_time_second",
    "departure_delay_time_second",
]
#: Keys of the historical-mean model.
BASELINE_KEY = ["trip_id_encoded", "current_stop_sequence", "day_of_week", "hour_of_day"]
IQR_FACTOR = 1.5
SPLIT_SEED = 42
#: A row is a test row when the first 8 hex digits of its hash sort below this (a 20% share).
TEST_HASH_BELOW = "33333333"
TRAINING_COLUMNS = [
    "start_date",
    "trip_id",
    "current_stop_sequence",
    "trip_id_encoded",
    "day_of_week",
    "hour_of_day",
    "scheduled_travel_time_second",
    "departure_delay_time_second",
    "travel_time_second",
    "split",
]


@dataclass
class Fences:
    values: int
    q1: float | None
    q3: float | None
    factor: float = IQR_FACTOR

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.factor * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.factor * self.iqr

    def contains(self, c: Column) -> Column:
        if self.q1 is None:
            return F.lit(False)
        return c.between(F.lit(self.lower), F.lit(self.upper))


@dataclass
class TrainingPrep:
    """Every ETA row with its stage flags, the fences and the trip dictionary."""

    flagged: DataFrame
    fences: Fences
    dictionary: DataFrame
    rows: DataFrame

    def training_set(self) -> DataFrame:
        return self.rows.select(*TRAINING_COLUMNS)


def cleaning_flags(eta_rows: DataFrame) -> DataFrame:
    """Adds ``_clean``: not a terminal row and not a negative travel time."""
    run = Window.partitionBy(*RUN_KEY)
    keyed = F.col("start_date").isNotNull() & F.col("trip_id").isNotNull()
    max_seq = F.when(keyed, F.max("current_stop_sequence").over(run))
    terminal = (F.col("current_stop_sequence") == F.col("_max_seq")) & F.col("next_arrival_time").isNull()
    negative = F.col(LABEL) < 0
    return eta_rows.withColumn("_max_seq", max_seq).withColumn(
        "_clean", ~(F.coalesce(terminal, F.lit(False)) | F.coalesce(negative, F.lit(False)))
    )


def split_of(seed: int = SPLIT_SEED) -> Column:
    """``test`` when the key's MD5 prefix sorts below the threshold, else ``train``."""
    key = F.concat(
        F.lit(f"{seed}:"),
        F.col("start_date"),
        F.lit(":"),
        F.col("trip_id"),
        F.lit(":"),
        F.col("current_stop_sequence").cast("string"),
    )
    prefix = F.substring(F.md5(key), 1, 8)
    return F.when(prefix < F.lit(TEST_HASH_BELOW), F.lit("test")).otherwise(F.lit("train"))


def prepare_training(eta_rows: DataFrame, seed: int = SPLIT_SEED) -> TrainingPrep:
    """Flags, fences, dictionary and model rows from compatible-mode ETA rows."""
    storage_root(eta_rows.sparkSession)
    flagged = cleaning_flags(eta_rows).checkpoint(eager=True)
    n, (q1, q3) = exact_quantiles(flagged.where("_clean"), LABEL, [0.25, 0.75])
    fences = Fences(n, q1, q3)
    flagged = flagged.withColumn("_in_fences", F.col("_clean") & F.coalesce(fences.contains(F.col(LABEL)), F.lit(False)))
    flagged = flagged.withColumn("_has_seq", F.col("_in_fences") & F.col("current_stop_sequence").isNotNull())
    kept = flagged.where("_has_seq")
    dictionary = dense_codes(kept, "trip_id", "trip_id_encoded").checkpoint(eager=True)
    rows = kept.join(dictionary, "trip_id", "left").select(
        "start_date",
        "trip_id",
        "current_stop_sequence",
        "trip_id_encoded",
        F.weekday("arrival_time").alias("day_of_week"),
        F.hour("arrival_time").alias("hour_of_day"),
        F.col("scheduled_travel_time_second").cast("double").alias("scheduled_travel_time_second"),
        F.col("departure_delay_time_second").cast("double").alias("departure_delay_time_second"),
        F.col(LABEL).cast("double").alias(LABEL),
        split_of(seed).alias("split"),
        "arrival_time",
        "departure_time",
        "next_arrival_time",
    )
    return TrainingPrep(flagged=flagged, fences=fences, dictionary=dictionary, rows=rows)


def cleaning_audit(prep: TrainingPrep) -> DataFrame:
    """Rows entering preparation, surviving each step and in each split."""
    f = prep.flagged
    counts = f.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("_clean").alias("after_cleaning"),
        F.count_if("_in_fences").alias("after_iqr"),
        F.count_if("_has_seq").alias("after_null_sequence"),
    )
    splits = prep.rows.agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )
    stages = ["loaded", "after_cleaning", "after_iqr", "after_null_sequence", "train", "test"]
    stack = F.array(
        *[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).alias("rows")) for i, s in enumerate(stages)]
    )
    return counts.crossJoin(splits).select(F.inline(stack))


def iqr_summary(prep: TrainingPrep) -> DataFrame:
    """Quartiles, fences and the number of values kept, as one row."""
    fences = prep.fences
    kept = prep.flagged.where("_clean").agg(F.count_if(fences.contains(F.col(LABEL))).alias("kept"))
    return kept.select(
        F.lit(fences.values).cast("bigint").alias("values"),
        F.lit(fences.q1).cast("double").alias("q1"),
        F.lit(fences.q3).cast("double").alias("q3"),
        F.lit(fences.iqr).cast("double").alias("iqr"),
        F.lit(fences.lower).cast("double").alias("lower_fence"),
        F.lit(fences.upper).cast("double").alias("upper_fence"),
        "kept",
    )


def approx_iqr_summary(cleaned: DataFrame, accuracy: int = 10000, factor: float = IQR_FACTOR) -> DataFrame:
    """Quartiles from ``percentile_approx`` (rank error 1/accuracy), fences and kept count.

    One sketch per task, merged once; no sort of the values.
    """
    x = F.col(LABEL)
    q = cleaned.agg(
        F.count(x).alias("values"),
        F.percentile_approx(x.cast("double"), [0.25, 0.75], accuracy).alias("q"),
    ).select("values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    bounds = q.select(
        "*",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - factor * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + factor * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    kept = cleaned.crossJoin(F.broadcast(bounds.select("lower_fence", "upper_fence"))).agg(
        F.count_if(x.between(F.col("lower_fence"), F.col("upper_fence"))).alias("kept")
    )
    return bounds.crossJoin(kept)


def split_temporal(rows: DataFrame, cutoff: str = "20260313") -> DataFrame:
    """History trains, service dates on or after ``cutoff`` test; null dates train."""
    return rows.select(
        "start_date",
        "trip_id",
        "current_stop_sequence",
        LABEL,
        F.when(F.col("start_date") >= F.lit(cutoff), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


# Equivalent statements of the preparation steps, in DuckDB SQL, for tests.
_PREP_CTE = f"""{_q.eta_cte('compat')},
flagged AS (
    SELECT *, CASE WHEN start_date IS NOT NULL AND trip_id IS NOT NULL
                   THEN max(seq) OVER (PARTITION BY start_date, trip_id) END AS max_seq
    FROM eta
),
cleaned AS (
    SELECT * FROM flagged
    WHERE NOT (coalesce(seq = max_seq AND next_arr IS NULL, false) OR coalesce(travel < 0, false))
),
quart AS (
    SELECT count(travel) AS n, quantile_cont(travel, 0.25) AS q1, quantile_cont(travel, 0.75) AS q3 FROM cleaned
),
fenced AS (
    SELECT cleaned.* FROM cleaned, quart
    WHERE travel BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
sequenced AS (SELECT * FROM fenced WHERE seq IS NOT NULL),
dict AS (
    SELECT trip_id, CAST(row_number() OVER (ORDER BY trip_id) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT trip_id FROM sequenced WHERE trip_id IS NOT NULL)
),
model_rows AS (
    SELECT s.start_date, s.trip_id, s.seq, dict.code,
           CAST(isodow({_q.ts('s.arr')}) - 1 AS INTEGER) AS dow, CAST(hour({_q.ts('s.arr')}) AS INTEGER) AS hod,
           CAST(s.sched_travel AS DOUBLE) AS sched_travel, CAST(s.delay AS DOUBLE) AS delay,
           CAST(s.travel AS DOUBLE) AS y, s.arr, s.next_arr, s.dep,
           CASE WHEN substr(md5('42:' || s.start_date || ':' || s.trip_id || ':' || CAST(s.seq AS VARCHAR)), 1, 8)
                     < '33333333' THEN 'test' ELSE 'train' END AS split
    FROM sequenced s LEFT JOIN dict ON s.trip_id = dict.trip_id
)"""

TRAINING_SET_SQL = f"""WITH {_PREP_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, code AS trip_id_encoded, dow AS day_of_week,
       hod AS hour_of_day, sched_travel AS scheduled_travel_time_second, delay AS departure_delay_time_second,
       y AS travel_time_second, split
FROM model_rows"""

CLEANING_AUDIT_SQL = f"""WITH {_PREP_CTE}
SELECT 1 AS stage_order, 'loaded' AS stage, (SELECT count(*) FROM eta) AS rows
UNION ALL SELECT 2, 'after_cleaning', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 3, 'after_iqr', (SELECT count(*) FROM fenced)
UNION ALL SELECT 4, 'after_null_sequence', (SELECT count(*) FROM sequenced)
UNION ALL SELECT 5, 'train', (SELECT count(*) FROM model_rows WHERE split = 'train')
UNION ALL SELECT 6, 'test', (SELECT count(*) FROM model_rows WHERE split = 'test')"""

IQR_BOUNDS_SQL = f"""WITH {_PREP_CTE}
SELECT n AS values, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM fenced) AS kept
FROM quart"""

TRIP_DICTIONARY_SQL = f"""WITH {_PREP_CTE}
SELECT trip_id, code AS trip_id_encoded FROM dict"""

SPLIT_TEMPORAL_SQL = f"""WITH {_PREP_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, y AS travel_time_second,
       CASE WHEN start_date >= '20260313' THEN 'test' ELSE 'train' END AS split
FROM model_rows"""

#: The historical-mean model fitted on train rows, as CTEs ``means`` and ``overall``.
MEAN_MODEL_CTE = f"""{_PREP_CTE},
means AS (
    SELECT code, seq, dow, hod, avg(y) AS m FROM model_rows WHERE split = 'train' GROUP BY code, seq, dow, hod
),
overall AS (SELECT avg(y) AS gm, count(*) AS n_train FROM model_rows WHERE split = 'train'),
test_pred AS (
    SELECT r.*, coalesce(means.m, overall.gm) AS p
    FROM model_rows r
    LEFT JOIN means ON r.code = means.code AND r.seq = means.seq AND r.dow = means.dow AND r.hod = means.hod
    CROSS JOIN overall
    WHERE r.split = 'test'
)"""

BASELINE_EVALUATE_SQL = f"""WITH {MEAN_MODEL_CTE}
SELECT 'Baseline Model' AS run_name, (SELECT n_train FROM overall) AS train_rows, count(*) AS test_rows,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM test_pred"""

ROLLING_BACKTEST_SQL = f"""WITH {_PREP_CTE},
dated AS (SELECT start_date AS day, code, seq, dow, hod, y, row_number() OVER () AS id FROM model_rows WHERE start_date IS NOT NULL),
matched AS (
    SELECT t.id, avg(h.y) AS m
    FROM dated t JOIN dated h ON h.day < t.day AND (h.code, h.seq, h.dow, h.hod) = (t.code, t.seq, t.dow, t.hod)
    GROUP BY t.id
),
days AS (SELECT DISTINCT day FROM dated),
overall AS (SELECT t.day, count(*) AS n, avg(h.y) AS gm FROM days t JOIN dated h ON h.day < t.day GROUP BY t.day),
scored AS (
    SELECT d.day, o.n, d.y, m.m IS NULL AS unseen, coalesce(m.m, o.gm) AS p
    FROM dated d JOIN overall o ON d.day = o.day LEFT JOIN matched m ON d.id = m.id
)
SELECT day AS start_date, n AS train_rows, count(*) AS test_rows, count(*) FILTER (unseen) AS unseen_rows,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM scored GROUP BY 1, 2"""

PREDICTED_ARRIVAL_SQL = f"""WITH {MEAN_MODEL_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, {_q.ts('arr')} AS arrival_time, p AS predicted_travel_time,
       {_q.ts('arr + CAST(round(p) AS BIGINT)')} AS predicted_next_arrival, {_q.ts('next_arr')} AS next_arrival_time,
       next_arr - (arr + CAST(round(p) AS BIGINT)) AS error_second
FROM test_pred"""

SCORE_REQUESTS_BASELINE_SQL = f"""WITH {MEAN_MODEL_CTE},
req AS (
    SELECT q.*, coalesce(dict.code, -1) AS c,
           coalesce(trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND day_of_week IS NOT NULL
                    AND hour_of_day IS NOT NULL AND current_stop_sequence >= 0 AND day_of_week BETWEEN 0 AND 6
                    AND hour_of_day BETWEEN 0 AND 23, false) AS valid
    FROM prediction_requests q LEFT JOIN dict USING (trip_id)
)
SELECT request_id, valid, CAST(c AS INTEGER) AS trip_id_encoded,
       CASE WHEN valid THEN coalesce(means.m, overall.gm) END AS predicted_travel_time
FROM req
LEFT JOIN means ON req.c = means.code AND req.current_stop_sequence = means.seq
     AND req.day_of_week = means.dow AND req.hour_of_day = means.hod
CROSS JOIN overall"""

REQUEST_QUALITY_SQL = f"""WITH {_PREP_CTE},
req AS (
    SELECT q.*, coalesce(dict.code, -1) AS c,
           coalesce(trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND day_of_week IS NOT NULL
                    AND hour_of_day IS NOT NULL AND current_stop_sequence >= 0 AND day_of_week BETWEEN 0 AND 6
                    AND hour_of_day BETWEEN 0 AND 23, false) AS valid
    FROM prediction_requests q LEFT JOIN dict USING (trip_id)
)
SELECT CAST({_q.utc('received_at')} AS DATE) AS received_date, count(*) AS requests,
       count(*) FILTER (WHERE NOT valid) AS invalid, count(*) FILTER (WHERE c = -1) AS unknown_trips,
       count(*) FILTER (WHERE scheduled_travel_time_second IS NULL OR departure_delay_time_second IS NULL)
           AS missing_features,
       count(*) FILTER (WHERE c = -1) / count(*) AS unknown_trip_share
FROM req GROUP BY 1"""
