"""Plans that train a model, save it, and score with the saved model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import month_start
from gaugeline.models import cpu_forecast, host_mix, incidents, robots
from gaugeline.models.load_profiles import LoadProfiles, build_load_features
from gaugeline.plans.workspace import Workspace
from gaugeline.records.metrics import ALERT_MEASURES, parse_complete_samples
from gaugeline.reports.incident_causes import rank_likely_causes
from gaugeline.session import materialize
from gaugeline.sources.tables import read_table


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four load profile clusters, and assign each host's five-minute windows to them."""
    ws = Workspace(spark, data_dir)
    features = materialize(build_load_features(ws.table("metric_messages")))
    model_path = ws.path("model.json")
    LoadProfiles.fit(features).save(spark, model_path)
    return LoadProfiles.load(spark, model_path).assign(features)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a CPU, disk and memory baseline per host, and compute each sample's anomaly score."""
    ws = Workspace(spark, data_dir)
    parsed = parse_complete_samples(ws.table("metric_messages"), *ALERT_MEASURES)
    samples = materialize(
        parsed.select("message_id", "hostname", "event_time", *ALERT_MEASURES)
    )
    host_mix.fit_host_baselines(samples).write.parquet(ws.path("model"))
    scored = host_mix.with_anomaly_scores(samples, spark.read.parquet(ws.path("model")))
    return scored.drop(*ALERT_MEASURES)


def cpu_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months, and forecast CPU usage per host and minute for the latest month."""
    ws = Workspace(spark, data_dir)
    messages = ws.table("metric_messages")
    model_path = ws.path("model")
    examples = materialize(cpu_forecast.build_forecast_examples(messages))
    is_train = _is_before_latest_month(messages)
    cpu_forecast.train_forecast(examples.filter(is_train), model_path)
    return cpu_forecast.forecast(examples.filter(~is_train), model_path)


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months' incident tickets, and score the latest month per host and minute."""
    ws = Workspace(spark, data_dir)
    messages = ws.table("metric_messages")
    model_path = ws.path("model")
    features = materialize(incidents.build_incident_features(messages))
    is_train = _is_before_latest_month(messages)
    labelled = materialize(
        incidents.with_incident_labels(features, ws.table("host_incidents"))
    )
    incidents.train_incident_model(labelled.filter(is_train), model_path)
    return incidents.score_incidents(labelled.filter(~is_train), model_path)


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on labelled clients outside the holdout set, and score all clients."""
    ws = Workspace(spark, data_dir)
    labels = ws.table("visitor_labels")
    model_path = ws.path("model")
    features = materialize(robots.build_client_features(ws.table("access_messages")))
    robots.train_robot_model(features, labels.filter(~F.col("held_out")), model_path)
    scores = robots.score_robots(features, model_path).join(labels, "host", "left")
    return scores.select("host", "requests", "held_out", "score")


def incident_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metrics, traffic changes and neighbouring hosts as likely causes of each incident."""
    tables = ("metric_messages", "access_messages", "host_incidents")
    return rank_likely_causes(*(read_table(spark, data_dir, name) for name in tables))


def _is_before_latest_month(messages: DataFrame) -> Column:
    """Return a predicate that is true when ``minute_start`` precedes the latest arrival month."""
    (cutoff,) = messages.agg(F.unix_seconds(month_start(F.max("received_at")))).first()
    return F.unix_seconds("minute_start") < F.lit(cutoff)
