"""A canary rollout evaluated once a day on exact metrics, so that reruns reach the same decisions.

Requests arrive in *landing day* order, and a day is complete once a request for a later day arrives. A batch can
span part of a day or many days. While the canary is monitored, each completed day is evaluated on all valid
requests so far, and the decision takes effect the next day. Routing is therefore independent of batch boundaries
and restarts.

In addition to the `ScoringOutputs`, the job directory contains `decisions`, the statistics behind them in
`evidence`, and the daily request counts as of each monitored batch in `calendars`. The last two stop growing
after the final decision.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.functions import utc
from latewatch.operators.arm_comparison import (
    COMPARISON_SCHEMA,
    DEFAULT_DAILY_POLICY,
    LEVEL_SCHEMA,
    Comparison,
    DailyPolicy,
    arm_levels,
    compare_arms,
)
from latewatch.operators.canary import PROMOTED, WATCHING
from latewatch.operators.frames import from_records
from latewatch.operators.requests import (
    identify_and_validate_requests,
    deduplicate_requests,
)
from latewatch.operators.scoring import PREDICTION_FIELDS, answer_by_arm
from latewatch.session import get_shuffle_partitions
from latewatch.sources.filesystem import Location
from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.model_store import save_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import cached, create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import SCHEMAS, Tables, scan_table, table_path
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import (
    with_periodic_compaction,
    with_cached_batch,
    with_day_repartitioning,
    start_job,
)
from latewatch.streaming.serial_ids import deduplicate_stream

_DECISION_COLUMNS = f"day date, day_no int, batch_no bigint, {COMPARISON_SCHEMA}, state string, reason string"

# The day a request is attributed to: its landing day, or the open day if its landing day was already complete.
_DAY = "_day"

# Monitored requests keep their features so they can be rescored if the final decision routes them to the other arm.
_FEATURES = "_features"

# Unused by the outputs; handler times are only needed for the evidence table. Spark can't prune columns across a cache.
_EXCLUDED_COLUMNS = ("vendor_id", "landed_at")
_HANDLER_TIME_COLUMNS = ("stable_ms", "canary_ms")

# Maps each ISO date with at least one request to [valid requests, valid requests routed to the canary].
Calendar = dict[str, list[int]]
Decision = dict[str, Any]


def with_handling_columns(requests: DataFrame, handling: DataFrame) -> DataFrame:
    """Add `landing_day` and handler times to deduplicated requests, reading only their ID range from `handling`.

    Requests with no match in `handling` use their received date as the landing day and have null handler times.
    """
    ids = requests.select("intake_id")
    in_range = F.col("intake_id").between(
        *ids.agg(F.min("intake_id"), F.max("intake_id")).first()
    )
    matched_handling = deduplicate_requests(
        handling.filter(in_range).join(ids, "intake_id", "left_semi")
    )
    if not handling.isLocal():
        # The join must shuffle anyway. A fixed partition count stops AQE from coalescing it into fewer, larger sorts.
        requests = requests.repartition(
            get_shuffle_partitions(requests.sparkSession), "intake_id"
        )
    joined = requests.join(matched_handling, "intake_id", "left")
    return joined.withColumn(
        "landing_day", utc.day(F.coalesce("landed_at", "received_at"))
    )


def _day_after(decision: Decision) -> date:
    return date.fromisoformat(decision["day"]) + timedelta(days=1)


def _completed_days(calendar: Calendar) -> Calendar:
    return dict(sorted(calendar.items())[:-1])


def _load_or_create_json(
    folder: Location, name: str, factory: Callable[[], Any]
) -> Any:
    """Load a JSON file, creating it with `factory` if missing. A file written by a crashed run is reused as is."""
    if not (folder / name).exists():
        folder.add_file(name, json.dumps(factory()))
    return json.loads((folder / name).read_text())


@dataclass(frozen=True)
class DailyRollout:
    """A rollout of `canary` alongside `stable`. On promotion, the canary is saved to `serving_path`.

    `handling_path` points to the `request_handling` table, which is reread for each batch. Without it, the
    received time is used as the landing time and latency isn't monitored. If the canary fails on a request,
    the request falls back to the stable model and counts as a canary failure. Requests that arrive after their
    day is complete are routed and counted with the open day, so they never reach a withdrawn model.
    """

    spark: SparkSession
    folder: str
    stable: Classifier
    canary: Classifier
    serving_path: str
    handling_path: str | None = None
    policy: DailyPolicy = DEFAULT_DAILY_POLICY
    record: Record = ORDER_SCHEMA

    @property
    def outputs(self) -> ScoringOutputs:
        routing_schema = "landing_day date, rollout_state string, arm string"
        return ScoringOutputs(
            self.spark, self.folder, routing_schema, comes_gathered=True
        )

    @property
    def _evidence(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/evidence", f"{_DAY} date, {LEVEL_SCHEMA}"
        )

    def _subfolder(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")

    def decisions(self) -> DataFrame:
        """Return one row per evaluated `day`: cumulative metrics, the `state` effective next day, and the `reason`."""
        return OutputTable(
            self.spark,
            f"{self.folder}/decisions",
            _DECISION_COLUMNS,
            file_format="json",
        ).read()

    def _last_decision(self, before: int) -> Decision | None:
        folder = self._subfolder("decisions")
        newest_first = (
            json.loads((folder / name).read_text()) for name in reversed(folder.names())
        )
        return next(
            (decision for decision in newest_first if decision["batch_no"] < before),
            None,
        )

    def _calendar(self, batch_id: int) -> Calendar:
        return (
            json.loads((self._subfolder("calendars") / str(batch_id)).read_text())
            if batch_id >= 0
            else {}
        )

    def _handling(self) -> DataFrame:
        if self.handling_path is None:
            return from_records(self.spark, [], SCHEMAS["request_handling"])
        return scan_table(self.spark, "request_handling", self.handling_path)

    def _answer(self, requests: DataFrame, state: Column | str) -> DataFrame:
        routed = requests.withColumn("rollout_state", F.lit(state))
        arm_no = self.policy.arm_no(F.col("rollout_state"))
        return answer_by_arm(
            routed, self.stable, self.canary, arm_no, self.record
        ).drop(*_EXCLUDED_COLUMNS)

    def _gather(self, scored: DataFrame, earlier: Calendar, batch_id: int) -> Calendar:
        """Upsert the batch's per-arm statistics and return the updated calendar.

        Days after the one that guarantees a final decision are excluded from the statistics.
        """

        def build_calendar() -> Calendar:
            is_valid = F.col("is_valid")
            calendar = dict(earlier)
            count_aggs = F.count_if(is_valid), F.count_if(
                is_valid & (F.col("arm") == "canary")
            )
            for day, *batch_counts in (
                scored.groupBy(F.col(_DAY).cast("string")).agg(*count_aggs).collect()
            ):
                calendar[day] = list(
                    map(sum, zip(calendar.get(day, (0, 0)), batch_counts))
                )
            return calendar

        calendar = _load_or_create_json(
            self._subfolder("calendars"), str(batch_id), build_calendar
        )
        due_days = self._due_days(_completed_days(calendar))
        has_final_day = any(
            day_no >= self.policy.least_days for day_no in due_days.values()
        )
        to_evaluate = (
            scored.filter(F.col(_DAY) <= date.fromisoformat(max(due_days)))
            if has_final_day
            else scored
        )
        self._evidence.upsert(arm_levels(to_evaluate, _DAY), batch_id)
        return calendar

    def _due_days(self, over: Calendar) -> dict[str, int]:
        """Map each day due for evaluation to its day number, ending with the first that guarantees a final decision."""
        due_days = {}
        n_canary = 0
        active_days = sorted(day for day, (n_valid, _) in over.items() if n_valid)
        for day_no, day in enumerate(active_days, 1):
            n_canary += over[day][1]
            if n_canary >= self.policy.least_requests:
                due_days[day] = day_no
                if day_no >= self.policy.least_days:
                    break
        return due_days

    def _measure(self, days: list[str]) -> dict[str, Comparison]:
        """Compute cumulative metrics through each of `days` in a single pass over the evidence table."""
        day_filters = {day: F.col(_DAY) <= date.fromisoformat(day) for day in days}
        return compare_arms(
            self._evidence.read().filter(day_filters[max(days)]), day_filters
        )

    def _decide(
        self,
        day: str,
        day_no: int,
        batch_id: int,
        measure: Callable[[], dict[str, Comparison]],
    ) -> Decision:
        def make_decision() -> Decision:
            metrics = measure()[day]
            state, reason = self.policy.decide(metrics, day_no)
            # Publish the model before persisting the decision, so a rerun never undoes a later rollback.
            if state == PROMOTED:
                save_model(self.spark, self.canary, self.serving_path)
            return dict(
                day=day,
                day_no=day_no,
                batch_no=batch_id,
                **metrics._asdict(),
                state=state,
                reason=reason,
            )

        return _load_or_create_json(
            self._subfolder("decisions"), f"{day}.json", make_decision
        )

    def _judge(self, over: Calendar, batch_id: int) -> Decision | None:
        """Evaluate the completed days in `over` in order, and return the first final decision, if any."""
        due_days = self._due_days(over)
        decision_files = self._subfolder("decisions").names()
        measure = cache(
            lambda: self._measure(
                [day for day in due_days if f"{day}.json" not in decision_files]
            )
        )
        decisions = (
            self._decide(day, day_no, batch_id, measure)
            for day, day_no in due_days.items()
        )
        return next(
            (decision for decision in decisions if decision["state"] != WATCHING), None
        )

    def _write_rerouted(
        self, scored: DataFrame, decision: Decision, batch_id: int
    ) -> None:
        """Write the batch that triggered the final decision, rescoring only the requests that change arm."""
        state = F.when(
            F.col(_DAY) >= _day_after(decision), decision["state"]
        ).otherwise(WATCHING)
        is_same_arm = self.policy.arm_no(state).eqNullSafe(
            self.policy.arm_no(F.lit(WATCHING))
        )
        unchanged = (
            scored.filter(is_same_arm)
            .withColumn("rollout_state", state)
            .drop(_FEATURES)
        )
        rerouted = scored.filter(~is_same_arm).select("*", f"{_FEATURES}.*")
        to_rescore = rerouted.drop(
            _FEATURES, *PREDICTION_FIELDS, "broken_rules", "latency_ms"
        )
        with cached(self._answer(to_rescore, decision["state"])) as rescored:
            self.outputs.write_all(unchanged.unionByName(rescored), batch_id)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Score and write a batch. Results are repartitioned by day before caching to avoid a shuffle per output."""
        enriched = with_handling_columns(batch, self._handling())
        last_decision = self._last_decision(batch_id)
        if last_decision and last_decision["state"] != WATCHING:
            scored = self._answer(enriched, last_decision["state"]).drop(
                *_HANDLER_TIME_COLUMNS
            )
            with_day_repartitioning(with_cached_batch(self.outputs.write_all))(
                scored, batch_id
            )
            return
        previous_calendar = self._calendar(batch_id - 1)
        started_days = [
            *map(date.fromisoformat, previous_calendar),
            *([_day_after(last_decision)] if last_decision else []),
        ]
        day = F.greatest("landing_day", F.lit(max(started_days, default=None)))
        monitored = enriched.withColumns(
            {_DAY: day, _FEATURES: F.struct(*self.record.names)}
        )

        def evaluate_and_write(scored: DataFrame, batch_id: int) -> None:
            # The scored rows hold everything still needed, so unpersist the input to free memory for rescored rows.
            batch.unpersist()
            completed_days = _completed_days(
                self._gather(scored, previous_calendar, batch_id)
            )
            if final_decision := self._judge(completed_days, batch_id):
                self._write_rerouted(scored, final_decision, batch_id)
            else:
                self.outputs.write_all(scored, batch_id)

        with_day_repartitioning(with_cached_batch(evaluate_and_write))(
            self._answer(monitored, WATCHING), batch_id
        )

    def start(
        self, requests: DataFrame, every: str | None = None, serial_ids: bool = True
    ) -> StreamingQuery:
        """Start or resume the query that responds to each request once. See `start_scoring` for `serial_ids`."""
        for model in (self.stable, self.canary):
            model.require_features(self.record.names)
        deduplicated = deduplicate_stream(
            identify_and_validate_requests(requests, self.record),
            "intake_id",
            serial_ids,
        )
        return start_job(
            deduplicated,
            with_periodic_compaction(
                with_cached_batch(self._write_batch), self.outputs.compact
            ),
            self.folder,
            every,
        )

    def close_day(self) -> None:
        """Evaluate the open day without waiting for a later request. The stream must have been stopped cleanly."""
        batch_id = max(map(int, self._subfolder("calendars").names()), default=-1)
        last_decision = self._last_decision(batch_id + 1)
        if last_decision is None or last_decision["state"] == WATCHING:
            self._judge(self._calendar(batch_id), batch_id)


@job
def canary_rollout_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a daily canary rollout of the candidate model and return each valid request's arm and prediction."""
    current, candidate = Tables(spark, data_dir).current_and_candidate().values()
    serving_path = create_scratch_dir(spark, "model")
    save_model(spark, current, serving_path)

    def create_rollout(folder: str) -> DailyRollout:
        return DailyRollout(
            spark,
            folder,
            current,
            candidate,
            serving_path,
            table_path(data_dir, "request_handling"),
        )

    def start(requests: DataFrame, folder: str, every: str | None) -> StreamingQuery:
        return create_rollout(folder).start(requests, every)

    rollout = create_rollout(replay(spark, data_dir, ["scoring_requests"], start))
    rollout.close_day()
    columns = (
        "intake_id",
        "landing_day",
        "rollout_state",
        "arm",
        "model_version",
        "risk_score",
        "delay_risk",
    )
    return (
        rollout.outputs.outcomes()
        .filter(F.col("outcome") != "rejected")
        .select(*columns)
    )
