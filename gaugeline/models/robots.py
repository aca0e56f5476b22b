"""Train a robot classifier on labelled hosts and use it to score clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import seconds_between
from gaugeline.functions.web import UNAUTHORIZED, is_not_found
from gaugeline.models.linear import fit_linear_model, with_prediction
from gaugeline.records.access import parse_requests

_ASSET_PATTERN = r"\.(?:css|js|png|jpe?g|gif|svg|ico|woff2?)\z"
_NON_FEATURE_COLUMNS = ("host", "requests")


def build_client_features(messages: DataFrame) -> DataFrame:
    """Compute the ``requests`` count and behavioural features for each ``host``.

    All features support map-side aggregation, so even a busy gateway does not cause skew.
    """
    fields = ("user", "method", "path", "code", "referer", "agent")
    indicators = {
        "not_found": is_not_found(),
        "refused": F.col("access_code") == UNAUTHORIZED,
        "referred": _is_present("access_referer"),
        "logged_in": _is_present("access_user"),
        "not_get": F.col("access_method") != "GET",
        "with_query": F.col("access_path").contains("?"),
        "assets": F.col("page").rlike(_ASSET_PATTERN),
        "robot_rules": F.col("page") == "/robots.txt",
        "names_platform": F.col("access_agent").contains("("),
    }
    return (
        parse_requests(messages, "host", *(f"access_{field}" for field in fields))
        .dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("requests"),
            F.log(F.count("*")).alias("volume"),
            F.log1p(seconds_between(F.min("ts"), F.max("ts"))).alias("presence"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in indicators.items()
            ),
        )
    )


def train_robot_model(clients: DataFrame, labels: DataFrame, path: str) -> None:
    """Train a model on the labelled hosts to predict ``is_robot`` and save it to ``path``."""
    feature_cols = [
        name for name in clients.columns if name not in _NON_FEATURE_COLUMNS
    ]
    training_df = clients.join(
        labels.select("host", F.col("is_robot").alias("label")), "host"
    )
    fit_linear_model(training_df, feature_cols, path, "binomial", penalty=0.3)


def score_robots(clients: DataFrame, path: str) -> DataFrame:
    """Apply the saved model and return each client's probability of being a robot as ``score``."""
    return with_prediction(clients, path).select(
        *_NON_FEATURE_COLUMNS, F.col("prediction").alias("score")
    )


def _is_present(field: str) -> Column:
    return ~F.col(field).isin("", "-")
