"""Spark session setup for the CLI, and recommended settings for custom sessions."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    # Capturing the Python call site adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with `settings` overriding the recommended settings."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).appName("salesops").getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless already configured.

    The extra shuffle pays off because a single customer can account for a third of the orders.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")
