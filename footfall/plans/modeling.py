"""Propensity and lookalike models trained on panel activity (Spark ML).

Features come from the device's panel profile for the panel year: active
days, apps, events, countries and OS.  Training and scoring run as Spark
ML pipelines on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.panel import panel_device_profile
from footfall.operators.sizing import materialize
from footfall.plans.inputs import ReportInputs

FEATURES = ["active_days", "apps", "events", "n_countries", "android"]


def device_features(panel: DataFrame, panel_year: int) -> DataFrame:
    """One feature row per panel device of the year (key: id)."""
    profile = panel_device_profile(panel, panel_year)
    os_share = (
        panel.where((F.col("year") == F.lit(panel_year).cast("smallint")) & F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id").agg(F.avg(F.col("os").cast("double")).alias("android"))
    )
    return profile.join(os_share, "advertiser_id", "left").select(
        F.col("advertiser_id").alias("id"),
        F.col("active_days").cast("double"), F.col("apps").cast("double"),
        F.log1p(F.col("events").cast("double")).alias("events"),
        F.size("countries").cast("double").alias("n_countries"),
        F.coalesce("android", F.lit(0.5)).alias("android"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _with_label(features: DataFrame, positives: DataFrame) -> DataFrame:
    pos = positives.select(F.col("id").alias("_pos")).distinct().withColumn("label", F.lit(1.0))
    return (
        features.join(pos, features["id"] == pos["_pos"], "left").drop("_pos")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    )


NO_SCORES = "id string, score double"


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("score", vector_to_array("probability")[1])


def zone_visitor_ids(inputs: ReportInputs, project_id: int, start, end) -> DataFrame:
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    return (
        Z.zone_visitors(Z.visit_window_events(inputs.polygon_event, start, end), zones)
        .where(F.col("advertiser_id").isNotNull())
        .select(F.col("advertiser_id").alias("id")).distinct()
    )


def labelled_devices(inputs: ReportInputs, project_id: int, start, end, panel_year: int = 2020) -> DataFrame:
    """Features of all panel devices and whether they visited the zones, written once for every pass over them."""
    features = device_features(inputs.daily_device, panel_year)
    return materialize(_with_label(features, zone_visitor_ids(inputs, project_id, start, end)))


def held_out_auc(labelled: DataFrame, seed: int = 7) -> float:
    """Area under ROC on a fifth of the devices, of a model fitted to the others (0.5 is chance)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    scored = _pipeline().fit(train).transform(test)
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)


def conversion_propensity(inputs: ReportInputs, tag: str, project_id: int, start, end,
                          panel_year: int = 2020) -> DataFrame:
    """Score exposed panel devices by their likelihood of visiting the zones.

    The model learns, over all panel devices, which activity profiles visit
    the project's conversion places in the window, and then scores every
    exposed device found in the panel: (id, score, visited).
    """
    labelled = labelled_devices(inputs, project_id, start, end, panel_year)
    if labelled.isEmpty():
        return labelled.sparkSession.createDataFrame([], f"{NO_SCORES}, visited boolean")
    model = _pipeline().fit(labelled)
    exposed = A.exposed_devices(inputs.exposure_log, tag).where(F.col("id").isNotNull())
    scored = _score(model, labelled.join(exposed, "id", "left_semi"))
    return scored.select("id", F.col("score").cast("double"), (F.col("label") > 0).alias("visited"))


def lookalike_audience(inputs: ReportInputs, tag: str, project_id: int, start, end,
                       panel_year: int = 2020, quantile: float = 0.5) -> DataFrame:
    """Unexposed panel devices whose profile resembles the converted devices.

    A model separates converted from non-converted exposed panel devices;
    unexposed panel devices scoring at least the ``quantile`` score of the
    converted devices form the audience (id, score).  It is empty when no
    panel device converted, as there is nobody to resemble.
    """
    features = materialize(device_features(inputs.daily_device, panel_year))
    exposed = materialize(A.exposed_devices(inputs.exposure_log, tag).where(F.col("id").isNotNull()))
    visitors = zone_visitor_ids(inputs, project_id, start, end)
    converted = exposed.join(visitors, "id", "left_semi")
    exposed_panel = materialize(_with_label(features.join(exposed, "id", "left_semi"), converted))
    converted_panel = exposed_panel.where(F.col("label") > 0)
    if converted_panel.isEmpty():
        return features.sparkSession.createDataFrame([], NO_SCORES)
    model = _pipeline().fit(exposed_panel)
    cut = _score(model, converted_panel).approxQuantile("score", [quantile], 0.001)
    candidates = _score(model, features.join(exposed, "id", "left_anti").withColumn("label", F.lit(0.0)))
    return candidates.where(F.col("score") >= F.lit(cut[0])).select("id", F.col("score").cast("double"))
