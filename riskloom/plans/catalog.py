"""Registry of jobs by name. A job is a public function that takes ``(spark, source)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.analyses import (
    accounts,
    anomalies,
    audits,
    baseline,
    clipping,
    controls,
    executive,
    exposure,
    lookback,
    profiling,
    rule_mining,
    rules,
    segments,
    sketches,
    velocity,
)
from riskloom.etl import corrections, curated, loading, versions
from riskloom.models import supervised, unsupervised
from riskloom.networks import communities, proximity, rings
from riskloom.plans import compliance, report
from riskloom.scoring import cases, watchlist
from riskloom.streaming import alerts, ingest, monitors

TOPICS = {
    "Whole runs": (report, compliance),
    "Loading and table upkeep": (loading, curated, corrections, versions),
    "Baseline and audits": (baseline, audits, sketches),
    "Anomalies and velocity": (
        anomalies,
        clipping,
        velocity,
        lookback,
        rules,
        rule_mining,
    ),
    "Customers, merchants, channels and countries": (profiling, segments),
    "Risk score": (watchlist, cases),
    "Exposure and actions": (executive, exposure, accounts, controls),
    "Networks": (rings, proximity, communities),
    "Models": (supervised, unsupervised),
    "Streams": (ingest, alerts, monitors),
}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]


def get_topic_jobs(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic's jobs in definition order."""
    return {
        name: member
        for module in TOPICS[topic]
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = {name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()}
