"""Tests for canary rollouts that are evaluated daily. All requests and handler latencies are synthetic."""

import math
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.cli import main
from latewatch.operators import arm_comparison
from latewatch.operators.arm_comparison import (
    Comparison,
    DailyPolicy,
    arm_levels,
    compare_arms,
)
from latewatch.operators.canary import PROMOTED, ROLLED_BACK, WATCHING
from latewatch.operators.frames import from_records
from latewatch.operators.ordered import running
from latewatch.operators.scoring import answer_by_arm
from latewatch.sources.model_store import load_model, roll_back_model, save_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.sinks import OutputTable
from latewatch.streaming import daily_rollout
from latewatch.streaming.daily_rollout import DailyRollout
from tests.support import (
    LOW_RISK_ORDER,
    FAULTY_MODEL,
    NOON,
    HIGH_RISK_ORDER,
    FileStreamSource,
    assert_matches_definition,
    crash_after,
    request,
    stump,
    write_tables,
)

STABLE = stump(-2.0, 2.0, "stable")
TWIN = stump(-2.0, 2.0, "twin")
POLICY = DailyPolicy(least_requests=15)
RESPONSE_SCHEMA = """
    is_valid boolean, arm string, broken_rules array<string>, risk_score double, stable_ms double, canary_ms double"""


def day(offset):
    return NOON.date() + timedelta(offset)


def make_requests(ids):
    """Build requests at a rate of 100 per day, with half of each arm's requests high-risk."""
    return [
        request(
            i,
            HIGH_RISK_ORDER if i // 10 % 2 else LOW_RISK_ORDER,
            seconds=i // 100 * 86_400,
        )
        for i in ids
    ]


class RolloutHarness:
    def __init__(self, spark, folder, canary):
        self.requests = FileStreamSource(spark, folder, "scoring_requests")
        self.handling = FileStreamSource(spark, folder, "request_handling")
        paths = f"{folder}/model", str(self.handling.folder)
        self.rollout = DailyRollout(
            spark, f"{folder}/job", STABLE, canary, *paths, POLICY
        )
        save_model(spark, STABLE, self.rollout.serving_path)

    def run_with(self, *records):
        self.requests.send(*records)
        self.rollout.start(self.requests.stream).awaitTermination()

    def routes(self):
        columns = "intake_id", "landing_day", "rollout_state", "arm", "model_version"
        return sorted(
            map(
                tuple,
                self.rollout.outputs.predictions.read().select(*columns).collect(),
            )
        )

    def decisions(self, *columns):
        return sorted(
            map(tuple, self.rollout.decisions().select("day", *columns).collect())
        )

    def serving_version(self):
        return load_model(self.rollout.spark, self.rollout.serving_path).version


def watched(i, canary="twin"):
    return (
        i,
        day(i // 100),
        WATCHING,
        *(("stable", "stable") if i % 10 else ("canary", canary)),
    )


@pytest.mark.parametrize("cuts", [(), (150, 300, 301)])
def test_healthy_canary_is_promoted_after_three_days_regardless_of_batch_boundaries(
    spark, tmp_path, cuts
):
    harness = RolloutHarness(spark, tmp_path, TWIN)
    for start, end in pairwise((0, *cuts, 450)):
        harness.run_with(*make_requests([*range(start, end), *range(0, end, 7)]))
    promoted_routes = [
        (i, day(i // 100), PROMOTED, "canary", "twin") for i in range(300, 450)
    ]
    assert harness.routes() == [*map(watched, range(300)), *promoted_routes]
    assert harness.decisions(
        "day_no", "n_stable", "n_canary", "ks_distance", "canary_p95_ms", "state"
    ) == [
        (day(1), 2, 180, 20, 0.0, None, WATCHING),
        (day(2), 3, 270, 30, 0.0, None, PROMOTED),
    ]
    assert harness.serving_version() == "twin"


def test_slow_canary_stays_rolled_back_despite_crash_and_late_data(
    spark, tmp_path, monkeypatch
):
    harness = RolloutHarness(spark, tmp_path, TWIN)
    latencies = [
        {"intake_id": i, "landed_at": NOON, "stable_ms": 4.0, "canary_ms": 8.5}
        for i in range(100)
    ]
    harness.handling.send(
        *latencies, *latencies, {"intake_id": 110, "landed_at": NOON + timedelta(2)}
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, ScoringOutputs, "write_rejections")
        harness.run_with(*make_requests(range(1, 250)), request(-1, {}))
    harness.run_with(*make_requests([0]))
    landing_days = {0: 0, 110: 2, **dict.fromkeys(range(200, 250), 2)}
    rollback_routes = {
        i: (i, day(offset), ROLLED_BACK, "stable", "stable")
        for i, offset in landing_days.items()
    }
    assert harness.routes() == [rollback_routes.get(i, watched(i)) for i in range(250)]
    decisions = harness.decisions(
        "n_canary", "stable_p95_ms", "canary_p95_ms", "reason"
    )
    assert decisions == [(day(1), 18, 4, 8.5, "too slow")]
    assert [
        row.intake_id for row in harness.rollout.outputs.quarantine.read().collect()
    ] == [-1]
    assert (
        harness.rollout.outputs.audit_log.read().count() == 250
        and harness.serving_version() == "stable"
    )


def test_canary_failures_fall_back_to_stable_and_count_toward_rollback(spark, tmp_path):
    harness = RolloutHarness(spark, tmp_path, FAULTY_MODEL)
    harness.run_with(*make_requests(range(200)))
    assert harness.decisions() == []
    for _ in range(2):
        harness.rollout.close_day()
        assert harness.decisions("n_canary", "n_canary_unsound", "state") == [
            (day(1), 20, 10, ROLLED_BACK)
        ]
    harness.run_with(request(1_000, seconds=86_400))
    served_routes = [
        watched(i, "stable" if i // 10 % 2 else "faulty") for i in range(200)
    ]
    assert harness.routes() == [
        *served_routes,
        (1_000, day(1), ROLLED_BACK, "stable", "stable"),
    ]


def with_row_counter(df, accumulator):
    """Return the same rows, adding their count to the accumulator each time they are computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_final_decision_batch_runs_lookup_and_ranking_once(
    spark, tmp_path, monkeypatch
):
    harness = RolloutHarness(spark, tmp_path, TWIN)
    original_handling = DailyRollout._handling
    ranking_calls = []
    lookup_counter, scoring_counter = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def spy_running(levels_df, *order_by, **sums):
        ranking_calls.append(levels_df)
        return running(levels_df, *order_by, **sums)

    def spy_answer_by_arm(df, *routing_args):
        return answer_by_arm(with_row_counter(df, scoring_counter), *routing_args)

    monkeypatch.setattr(
        DailyRollout,
        "_handling",
        lambda rollout: with_row_counter(original_handling(rollout), lookup_counter),
    )
    monkeypatch.setattr(arm_comparison, "running", spy_running)
    monkeypatch.setattr(daily_rollout, "answer_by_arm", spy_answer_by_arm)
    harness.handling.send(*({"intake_id": i} for i in (7, 7, 407, None)))
    edge_cases = [
        request(None, seconds=4 * 86_400),
        request(451, seconds=4 * 86_400, payload=None),
    ]
    harness.run_with(*make_requests([*range(450), 7, 407]), *edge_cases, *edge_cases)

    n_rerouted = sum(i % 10 > 0 for i in range(300, 450)) + len(edge_cases)
    assert (lookup_counter.value, len(ranking_calls), scoring_counter.value) == (
        4,
        1,
        450 + len(edge_cases) + n_rerouted,
    )
    columns = "intake_id", "outcome", "rollout_state", "arm", "model_version"
    outcomes = list(
        map(tuple, harness.rollout.outputs.outcomes().select(*columns).collect())
    )
    assert len(outcomes) == 452 and set(outcomes) == {
        *((i, "scored", *watched(i)[2:]) for i in range(300)),
        *((i, "scored", PROMOTED, "canary", "twin") for i in (*range(300, 450), None)),
        (451, "rejected", PROMOTED, "canary", None),
    }


def test_output_writes_do_not_reshuffle_before_during_or_after_final_decision(
    spark, tmp_path, monkeypatch
):
    harness = RolloutHarness(spark, tmp_path, TWIN)
    shuffled_tables = []
    original_gathered = OutputTable._gathered
    monkeypatch.setattr(
        OutputTable,
        "_gathered",
        lambda table, df: shuffled_tables.append(table) or original_gathered(table, df),
    )
    edge_cases = [
        request(None, seconds=4 * 86_400),
        request(500, seconds=4 * 86_400, payload=None),
    ]
    for batch in (
        make_requests(range(150)),
        make_requests(range(100, 400)),
        [*make_requests(range(350, 450)), *edge_cases, *edge_cases],
    ):
        harness.run_with(*batch)
    outputs = harness.rollout.outputs
    assert shuffled_tables == []
    assert [
        table.read().count() for table in (outputs.predictions, outputs.audit_log)
    ] == [451, 451]
    assert [row.intake_id for row in outputs.quarantine.read().collect()] == [500]
    assert [len(files) for files in outputs.predictions.files_by_day().values()][
        :3
    ] == [1, 2, 1]


def test_metrics_collection_stops_at_final_decision_despite_crash_before_write(
    spark, tmp_path, monkeypatch
):
    harness = RolloutHarness(spark, tmp_path, TWIN)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, daily_rollout, "arm_levels")
        harness.run_with(*make_requests(range(600)))
    harness.rollout.start(harness.requests.stream).awaitTermination()
    assert {row[0] for row in harness.rollout._evidence.read().collect()} == {
        day(0),
        day(1),
        day(2),
    }
    assert harness.decisions("n_stable", "n_canary", "state")[-1] == (
        day(2),
        270,
        30,
        PROMOTED,
    )
    assert len(harness.routes()) == 600


def test_cli_skips_days_without_valid_requests(spark, tmp_path, capsys):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    for name, model in {"model": STABLE, "candidate": TWIN}.items():
        save_model(spark, model, f"{tmp_path}/{name}")
    later_requests = {501: ({}, 1), 502: (LOW_RISK_ORDER, 5), 503: (LOW_RISK_ORDER, 9)}
    source.send(
        *map(request, range(500)),
        *(
            request(i, order, days * 86_400)
            for i, (order, days) in later_requests.items()
        ),
    )
    path_args = f"--model-path {tmp_path}/model --candidate-path {tmp_path}/candidate --output {tmp_path}/job"
    assert (
        main(
            f"roll-out-daily --close-day --requests {source.folder} {path_args}".split(),
            spark,
        )
        == 0
    )
    rollout = DailyRollout(spark, f"{tmp_path}/job", STABLE, TWIN, f"{tmp_path}/model")
    states = dict(rollout.decisions().select("day", "state").collect())
    assert states == {day(0): WATCHING, day(5): WATCHING, day(9): PROMOTED}
    assert (
        PROMOTED in capsys.readouterr().out
        and load_model(spark, rollout.serving_path) == TWIN
    )
    roll_back_model(spark, rollout.serving_path, "stable")
    rollout.close_day()
    assert load_model(spark, rollout.serving_path) == STABLE


def test_job_matches_sql_definition_after_final_decision_and_on_empty_input(
    spark, medium_dir, tmp_path
):
    states = assert_matches_definition(spark, medium_dir, "canary_rollout_control")[
        "rollout_state"
    ]
    assert len(states.unique()) == 2
    assert_matches_definition(
        spark,
        write_tables(medium_dir, tmp_path, scoring_requests=()),
        "canary_rollout_control",
    )


def compared(spark, responses):
    defaults = {"is_valid": True, "broken_rules": []}
    return compare_arms(
        arm_levels(
            from_records(
                spark, (defaults | response for response in responses), RESPONSE_SCHEMA
            )
        )
    )


def test_arm_metrics_match_numpy_reference(spark):
    rng = np.random.default_rng(0)
    responses = [{"is_valid": False, "arm": "canary"}]
    scores = {}
    latencies = {}
    for arm, other_arm, n in [("stable", "canary", 900), ("canary", "stable", 130)]:
        scores[arm], latencies[arm] = rng.beta(2, n / 200, n).round(2), np.maximum(
            rng.exponential(n, n), n / 2
        )
        for score, ms in zip(scores[arm], latencies[arm]):
            responses.append(
                {
                    "arm": arm,
                    "risk_score": score,
                    f"{arm}_ms": ms,
                    f"{other_arm}_ms": 1e9,
                }
            )
    for ms in (None, -1.0, math.nan, math.inf):
        responses.append(
            {
                "arm": "canary",
                "broken_rules": ["bad_score"],
                "risk_score": 0.0,
                "canary_ms": ms,
            }
        )
    ecdfs = [
        (sample[:, None] <= np.concatenate([*scores.values()])).mean(axis=0)
        for sample in scores.values()
    ]
    expected = (
        900,
        134,
        0,
        4,
        *(np.quantile(sample, 0.95) for sample in latencies.values()),
        np.abs(np.subtract(*ecdfs)).max(),
    )
    assert tuple(compared(spark, responses)) == pytest.approx(expected, rel=1e-12)


def test_subsets_sharing_a_ranking_have_independent_metrics(spark):
    levels = [
        (1, "score", 0.5, 3, 0),
        (2, "score", 0.2, 1, 1),
        (2, "latency", 4.0, 2, 0),
        (3, "score", 0.5, 0, 1),
        (3, "latency", 1.0, 1, 0),
        (3, "latency", 9.0, 0, 2),
        (3, "unsound", 0.0, 0, 5),
        (None, "score", 0.9, 7, 7),
    ]
    levels_df = spark.createDataFrame(
        levels, f"day_no int, {arm_comparison.LEVEL_SCHEMA}"
    )
    assert compare_arms(
        levels_df, {f"until {n}": F.col("day_no") <= n for n in range(4)}
    ) == {
        "until 0": (0, 0, 0, 0, None, None, None),
        "until 1": (3, 0, 0, 0, None, None, None),
        "until 2": (4, 1, 0, 0, 4.0, None, 0.75),
        "until 3": (4, 7, 0, 5, 4.0, 9.0, 0.25),
    }
    assert compare_arms(levels_df, {}) == {}


def test_arm_without_requests_has_null_metrics(spark):
    canary_response = {"arm": "canary", "risk_score": 0.5, "canary_ms": 0.0}
    assert compared(spark, [canary_response]) == (0, 1, 0, 0, None, 0.0, None)
    assert compared(spark, []) == (0, 0, 0, 0, None, None, None)


@pytest.mark.parametrize(
    ("change", "n_days", "state"),
    [
        ({}, 2, WATCHING),
        ({}, 3, PROMOTED),
        ({"n_canary_unsound": 4}, 1, ROLLED_BACK),
        ({"canary_p95_ms": 6.001}, 1, ROLLED_BACK),
        ({"ks_distance": 0.251}, 3, ROLLED_BACK),
        ({"stable_p95_ms": None, "ks_distance": None}, 3, PROMOTED),
        ({"stable_p95_ms": 0.0}, 3, ROLLED_BACK),
    ],
)
def test_policy_rolls_back_only_when_a_threshold_is_exceeded(change, n_days, state):
    at_thresholds = Comparison(2_700, 300, 0, 3, 3.0, 6.0, 0.25)
    assert DailyPolicy().decide(at_thresholds._replace(**change), n_days)[0] == state
