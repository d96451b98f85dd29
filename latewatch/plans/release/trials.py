"""Backtest the canary policy on historical traffic to see what it would have decided for each release, and when."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.functions.basics import lookup_constant, translate
from latewatch.model import Model
from latewatch.operators.canary import (
    DEFAULT_POLICY,
    EVIDENCE_SCHEMA,
    WATCHING,
    ArmHistograms,
    RolloutPolicy,
    bin_observations,
)
from latewatch.operators.deployments import period_start
from latewatch.operators.frames import from_records
from latewatch.operators.requests import deduplicate_requests, validate_requests
from latewatch.operators.sampling import ARMS, canary_arm_index
from latewatch.operators.scoring import score_validated_requests
from latewatch.sources.tables import Tables

_TRIAL_COLUMNS = f"""
    released_at timestamp, model_version string, last_day date, {EVIDENCE_SCHEMA}, state string, reason string"""


def _aggregate_daily_evidence(
    requests: DataFrame,
    request_handling: DataFrame,
    stable: Model,
    releases: Mapping[datetime, Model],
    canary_fraction: float,
) -> DataFrame:
    """Count binned observations per `release_no` (1-based) and day. A missing `landed_at` defaults to `received_at`."""
    requests_df = deduplicate_requests(
        validate_requests(requests).drop("payload", "errors")
    )
    requests_df = requests_df.join(
        deduplicate_requests(request_handling), "intake_id", "left"
    )
    release_start = period_start(
        [{"effective_at": released_at} for released_at in releases], "landed_at"
    )
    release_no = translate(
        {released_at: i for i, released_at in enumerate(releases, 1)}, release_start
    ).cast("int")
    arm_index = canary_arm_index("intake_id", canary_fraction)
    trial_requests_df = (
        requests_df.withColumn("landed_at", F.coalesce("landed_at", "received_at"))
        .withColumns(
            {
                "release_no": release_no,
                "day": utc.day("landed_at"),
                "arm": lookup_constant(ARMS, arm_index),
            }
        )
        .filter(F.col("release_no").isNotNull())
    )
    responses_df = score_validated_requests(
        trial_requests_df, [stable, *releases.values()], arm_index * F.col("release_no")
    )
    observations_df = bin_observations(responses_df, "release_no", "day")
    return observations_df.groupBy(*observations_df.columns).count()


def run_canary_trials(
    requests: DataFrame,
    request_handling: DataFrame,
    stable: Model,
    releases: Mapping[datetime, Model],
    policy: RolloutPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run each of `releases` (oldest first) as a canary against `stable` on the requests that landed in its period.

    The policy is evaluated on the cumulative evidence after each day. Each row reports the state as of `last_day`:
    the day the trial was decided, or else the last day before the next release. Only a few hundred counts per
    day are collected to the driver.
    """
    daily_histograms = defaultdict(lambda: defaultdict(ArmHistograms))
    for release_no, day, *key, count in _aggregate_daily_evidence(
        requests, request_handling, stable, releases, policy.share
    ).collect():
        daily_histograms[release_no][day][tuple(key)] = count

    trials = []
    for release_no, (released_at, model) in enumerate(releases.items(), 1):
        evidence, last_day = ArmHistograms(), None
        for last_day, day_counts in sorted(daily_histograms[release_no].items()):
            evidence.update(day_counts)
            if policy.decide(evidence)[0] != WATCHING:
                break
        state, reason = policy.decide(evidence)
        trial = {
            "released_at": released_at,
            "model_version": model.version,
            "last_day": last_day,
        }
        trials.append(trial | evidence.summary() | {"state": state, "reason": reason})
    return from_records(requests.sparkSession, trials, _TRIAL_COLUMNS)


@job
def canary_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the canary policy would have decided for each release against the current model, and on which day."""
    tables = Tables(spark, data_dir)
    return run_canary_trials(
        tables.requests,
        tables.read("request_handling"),
        tables.model(),
        tables.releases(),
    )
