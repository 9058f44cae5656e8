"""Delay prediction: will a completed flight be at least 15 minutes late?

Training uses flights scheduled before a cut-off date and scores every later
flight. Categorical inputs (airport, destination, route, airline, aircraft,
flight code, hour, weekday) become smoothed target encodings: the late share
of each value in the training rows, pulled towards the overall share when a
value is rare. Each encoding is one aggregation over the training rows and
one join, so nothing is collected to the driver and the tables grow only with
the number of distinct values. A logistic regression (pyspark.ml) turns the
encodings, and optionally the hourly weather, into a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.flights import LATE_MINUTES
from tarmac.session import run_dir

CUTOFF = "2024-05-01"
# Weight of the overall late share when encoding a category value.
SMOOTHING = 20.0
# Folds for out-of-fold encoding of the training rows.
FOLDS = 5
CATEGORIES = {
    "airport": ["airport"],
    "destination": ["destination"],
    "route": ["airport", "destination"],
    "airline": ["airline"],
    "aircraft": ["aircraft"],
    "flight": ["flight_code"],
    "hour": ["hour"],
    "weekday": ["weekday"],
}
# Categories with a fixed number of values (24 hours, 7 weekdays): their encodings are broadcast.
FIXED_CATEGORIES = ["hour", "weekday"]
WEATHER = ["wind_direction", "wind_speed", "temperature", "dew_point", "pressure", "visibility"]


def labelled(flights: DataFrame) -> DataFrame:
    """Flights with both times, the label `delayed` and schedule features (hour, weekday)."""
    delay = F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time"))
    return (
        flights.filter(F.col("expected_time").isNotNull() & F.col("actual_time").isNotNull())
        .withColumn("delayed", delay >= LATE_MINUTES)
        .withColumn("hour", F.hour("expected_time"))
        .withColumn("weekday", F.dayofweek("expected_time"))
    )


def stored(flights: DataFrame, path: str) -> DataFrame:
    """Write the flights to `path` and read them back.

    Every encoding and every pass of a fit reads them. They are stored before
    any test of their times: Spark would move such a test into the cleaning of
    the raw feed, ahead of the removal of repeats, and parse each date and
    clock several times.
    """
    flights.write.mode("overwrite").parquet(path)
    return flights.sparkSession.read.parquet(path)


def split(rows: DataFrame, cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Training rows (scheduled before `cutoff`) and test rows (from it on)."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return rows.filter(F.col("expected_time") < cut), rows.filter(F.col("expected_time") >= cut)


def _fold() -> "F.Column":
    """A fixed fold number per row, from a hash of its identifying columns."""
    return F.pmod(F.xxhash64("airport", "flight_code", "type", "expected_time"), F.lit(FOLDS))


def fit_encodings(train: DataFrame, smoothing: float = SMOOTHING) -> tuple[dict[str, DataFrame], float]:
    """Per category value and fold: late counts of the whole training set and of the fold.

    Training rows are encoded out of fold (their own fold's rows left out), so
    a row's own label never feeds its feature; test rows use all training rows.
    Returns the count tables and the overall late share (one number, the only
    value read back to the driver).
    """
    prior = train.agg(F.avg(F.col("delayed").cast("double"))).first()[0] or 0.0
    folded = train.withColumn("fold", _fold())
    out = {}
    for name, cols in CATEGORIES.items():
        per_fold = folded.groupBy(*cols, "fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("delayed").cast("double")).alias("late"))
        w = Window.partitionBy(*cols)
        out[name] = per_fold.select(
            *[F.col(c).alias(f"__{c}") for c in cols], "fold",
            F.sum("n").over(w).alias("total_n"), F.sum("late").over(w).alias("total_late"),
            "n", "late")
    return out, prior


def encode(rows: DataFrame, encodings: dict[str, DataFrame], prior: float, smoothing: float = SMOOTHING,
           out_of_fold: bool = False) -> DataFrame:
    """Attach every encoding (null-safe on the category columns); unseen values get the prior."""
    out = rows.withColumn("fold", _fold()) if out_of_fold else rows
    for name, cols in CATEGORIES.items():
        enc = encodings[name]
        if out_of_fold:
            enc = enc.withColumnRenamed("fold", "__fold")
            keys = [out[c].eqNullSafe(enc[f"__{c}"]) for c in cols] + [out["fold"] == enc["__fold"]]
            n = F.col("total_n") - F.col("n")
            late = F.col("total_late") - F.col("late")
        else:
            enc = enc.groupBy(*[f"__{c}" for c in cols]).agg(
                F.first("total_n").alias("total_n"), F.first("total_late").alias("total_late"))
            keys = [out[c].eqNullSafe(enc[f"__{c}"]) for c in cols]
            n, late = F.col("total_n"), F.col("total_late")
        joined = out.join(F.broadcast(enc) if name in FIXED_CATEGORIES else enc, keys, "left")
        value = (F.coalesce(late, F.lit(0.0)) + smoothing * prior) / (F.coalesce(n, F.lit(0)) + smoothing)
        out = joined.withColumn(f"te_{name}", value).select(*out.columns, f"te_{name}")
    return out.drop("fold") if out_of_fold else out


def _weather_features(rows: DataFrame, means: dict[str, float]) -> tuple[DataFrame, list[str]]:
    cols = []
    for w in WEATHER:
        rows = rows.withColumn(f"wx_{w}", F.coalesce(F.col(w), F.lit(means.get(w) or 0.0)))
        cols.append(f"wx_{w}")
    rows = rows.withColumn("wx_missing", F.col("wind_speed").isNull().cast("double"))
    rows = rows.withColumn("wx_windy", (F.coalesce(F.col("wind_speed"), F.lit(0.0)) >= 20).cast("double"))
    rows = rows.withColumn("wx_low_vis", (F.coalesce(F.col("visibility"), F.lit(10000.0)) < 5000).cast("double"))
    return rows, cols + ["wx_missing", "wx_windy", "wx_low_vis"]


def _fit_pipeline(train_x: DataFrame, features: list[str]) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    # The encoded training rows feed several passes (scaling, every optimiser
    # iteration); keeping them saves recomputing the joins each time.
    train_x = train_x.withColumn("label", F.col("delayed").cast("double")).select(*features, "label").persist()
    try:
        return pipeline.fit(train_x)
    finally:
        train_x.unpersist()


def save_model(flights: DataFrame, path: str, cutoff: str = CUTOFF) -> None:
    """Fit a model on completed flights before `cutoff` and save all that scoring needs in the folder `path`.

    The folder holds the flights, the count table of each encoding, the
    overall late share and the fitted pipeline.
    """
    spark = flights.sparkSession
    train = split(labelled(stored(flights, f"{path}/flights")), cutoff)[0]
    encodings, prior = fit_encodings(train)
    for name, counts in encodings.items():
        counts.write.mode("overwrite").parquet(f"{path}/encodings/{name}")
    spark.range(1).select(F.lit(float(prior)).alias("prior")).write.mode("overwrite").parquet(f"{path}/prior")
    kept = {name: spark.read.parquet(f"{path}/encodings/{name}") for name in CATEGORIES}
    model = _fit_pipeline(encode(train, kept, prior, out_of_fold=True), [f"te_{name}" for name in CATEGORIES])
    model.write().overwrite().save(f"{path}/pipeline")


def apply_model(flights: DataFrame, path: str) -> DataFrame:
    """Add each flight's `probability` of being late, by the model saved in `path`. No outcome is needed."""
    spark = flights.sparkSession
    encodings = {name: spark.read.parquet(f"{path}/encodings/{name}") for name in CATEGORIES}
    scheduled = flights.withColumn("hour", F.hour("expected_time")).withColumn("weekday", F.dayofweek("expected_time"))
    encoded = encode(scheduled, encodings, spark.read.parquet(f"{path}/prior").first()[0])
    scored = load_model(f"{path}/pipeline").transform(encoded)
    return scored.select(*flights.columns, F.get(vector_to_array("probability"), 1).alias("probability"))


def train_and_score(flights: DataFrame, with_weather: bool = False, cutoff: str = CUTOFF,
                    model_path: str | None = None) -> DataFrame:
    """Fit on rows before `cutoff`, score rows from it on; save the model when a path is given.

    Returns the test rows with `delayed` and `probability` (of being late).
    """
    rows = labelled(stored(flights, run_dir(flights.sparkSession, "delay_model") + "/flights"))
    train, test = split(rows, cutoff)
    encodings, prior = fit_encodings(train)
    features = [f"te_{name}" for name in CATEGORIES]
    train_x = encode(train, encodings, prior, out_of_fold=True)
    test_x = encode(test, encodings, prior)
    if with_weather:
        means = train.agg(*[F.avg(w).alias(w) for w in WEATHER]).first().asDict()
        train_x, extra = _weather_features(train_x, means)
        test_x, _ = _weather_features(test_x, means)
        features = features + extra
    model = _fit_pipeline(train_x, features)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test_x)
    return scored.withColumn("probability", F.get(vector_to_array("probability"), 1))


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of `probability` against `delayed`."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("delayed").cast("double"))
                       .withColumn("probability", F.col("probability").cast("double")))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
