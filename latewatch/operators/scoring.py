"""Model scoring for validated rows, and validation of the resulting predictions."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.functions import trees
from latewatch.functions.basics import lookup_constant
from latewatch.functions.risk import confidence, risk_class, sigmoid
from latewatch.model import Model
from latewatch.operators.frames import with_column_evaluated_once, explode_variants
from latewatch.operators.orders import deduplicate_orders, is_valid_order
from latewatch.operators.requests import identify_and_validate_requests
from latewatch.operators.sampling import ARMS, canary_arm_index

PREDICTION_FIELDS = ("delay_risk", "risk_score", "confidence", "model_version")

_CONFIDENCE_TOLERANCE = 1e-9


def with_decision(df: DataFrame, score: Column) -> DataFrame:
    """Add the delay probability `score` as `risk_score`, along with the derived `delay_risk` and `confidence`."""
    decision_cols = {
        "delay_risk": risk_class(F.col("risk_score")),
        "confidence": confidence(F.col("risk_score")),
    }
    return df.withColumn("risk_score", score).withColumns(decision_cols)


def with_score(
    df: DataFrame, model: Classifier, output_col: str = "risk_score"
) -> DataFrame:
    """Add the model's delay probability as `output_col`. Rows must have valid features."""
    model.require_features(df.columns)
    return model.with_probability(df, output_col, F.lit(True))


def predict(df: DataFrame, model: Classifier) -> DataFrame:
    """Add the `PREDICTION_FIELDS`. Rows must have valid features."""
    return with_decision(with_score(df, model), F.col("risk_score")).withColumn(
        "model_version", F.lit(model.version)
    )


def predict_routed(
    df: DataFrame, models: Sequence[Classifier], model_no: Column
) -> DataFrame:
    """Add the `PREDICTION_FIELDS` from `models[model_no]`, or nulls where `model_no` is null. Model types may be mixed."""
    for model in models:
        model.require_features(df.columns)
    if all(isinstance(model, Model) for model in models):
        scored = with_decision(df, sigmoid(trees.routed_margin(models, model_no)))
    else:
        score_cols = [f"_score_{i}" for i in range(len(models))]
        for i, model in enumerate(models):
            df = model.with_probability(df, score_cols[i], model_no == i)
        scored = with_decision(df, F.coalesce(*score_cols)).drop(*score_cols)
    return scored.withColumn(
        "model_version", lookup_constant([model.version for model in models], model_no)
    )


def predict_with_each_model(
    df: DataFrame,
    models: Mapping[str | int, Classifier],
    key: str,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Score in a single pass, returning one row per input row and model with `keep_cols`, `key` and the decision."""
    variants = []
    for i, (name, model) in enumerate(models.items()):
        df = with_score(df, model, f"_score_{i}")
        variants.append({key: name, "risk_score": F.col(f"_score_{i}")})
    return with_decision(explode_variants(df, keep_cols, variants), F.col("risk_score"))


def score_orders(
    orders: DataFrame, model: Classifier, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Return the valid orders, deduplicated, with their predictions.

    Deduplication runs after scoring, so only the columns that the caller selects are shuffled.
    """
    model.require_features(orders.columns)
    model.require_features(record.names)
    scored = deduplicate_orders(
        with_score(orders.filter(is_valid_order(record=record)), model)
    )
    return with_decision(scored, F.col("risk_score")).withColumn(
        "model_version", F.lit(model.version)
    )


def _with_latency(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, which must not shuffle, and add each row's elapsed time as `latency_ms`.

    For rows scored in a batch, this includes waiting for the rest of the batch. An existing `latency_ms` is preserved.
    """
    if "latency_ms" in df.columns:
        return transform(df)

    def nano_time() -> Column:
        # The call is nondeterministic, so Spark never reorders it or merges it with another.
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    transformed = transform(df.withColumn("_began", nano_time()))
    return transformed.withColumn(
        "latency_ms", (nano_time() - F.col("_began")) / 1e6
    ).drop("_began")


def _answer(
    admitted: DataFrame, models: Sequence[Classifier], model_no: Column | int
) -> DataFrame:
    is_valid = F.col("is_valid")
    return mask_invalid_predictions(
        predict_routed(admitted, models, F.when(is_valid, model_no)), is_valid
    )


def score_validated_requests(
    admitted: DataFrame, models: Sequence[Classifier], model_no: Column | int = 0
) -> DataFrame:
    """Score the valid requests with `models[model_no]`, validate the predictions and record the latency.

    `admitted` is the output of `identify_and_validate_requests`. Invalid requests never reach a model.
    See `mask_invalid_predictions` for predictions that fail validation.
    """
    return _with_latency(admitted, partial(_answer, models=models, model_no=model_no))


def with_timed_scores(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add each model's unvalidated score under its name, and the total `latency_ms`. Rows must have valid features."""

    def add_scores(scored: DataFrame) -> DataFrame:
        for name, model in models.items():
            predicted = predict_routed(scored, [model], F.lit(0))
            scored = predicted.withColumnRenamed("risk_score", name).drop(
                *PREDICTION_FIELDS
            )
        return scored

    return _with_latency(df, add_scores)


def answer_requests(
    requests: DataFrame,
    models: Sequence[Classifier],
    model_no: Column | int = 0,
    record: Record = ORDER_SCHEMA,
) -> DataFrame:
    """Assign IDs to raw requests, validate and score them, and check the predictions. Row-wise; duplicates are kept."""
    for model in models:
        model.require_features(record.names)
    return score_validated_requests(
        identify_and_validate_requests(requests, record), models, model_no
    ).drop(*record.names)


def answer_by_arm(
    admitted: DataFrame,
    stable: Classifier,
    canary: Classifier,
    arm_index: Column,
    record: Record = ORDER_SCHEMA,
) -> DataFrame:
    """Like `score_validated_requests`, but route each request to the model for `ARMS[arm_index]`, recorded in `arm`.

    If the canary's prediction is invalid, the request falls back to `stable` and keeps the canary's `broken_rules`.
    """

    def score_with_fallback(df: DataFrame) -> DataFrame:
        first_attempt = _answer(df, [stable, canary], arm_index)
        first_attempt = first_attempt.withColumn(
            "tried", F.struct(*PREDICTION_FIELDS, "broken_rules")
        )
        needs_fallback = (F.size("tried.broken_rules") > 0) & (
            arm_index == ARMS.index("canary")
        )
        retried = mask_invalid_predictions(
            predict_routed(first_attempt, [stable], F.when(needs_fallback, 0)),
            needs_fallback,
        )
        response_cols = {
            name: F.coalesce(f"tried.{name}", name)
            for name in (*PREDICTION_FIELDS, "broken_rules")
        }
        return retried.withColumns(
            {**response_cols, "arm": lookup_constant(ARMS, arm_index)}
        ).drop("tried", *record.names)

    return _with_latency(admitted, score_with_fallback)


def score_with_canary(
    admitted: DataFrame,
    stable: Classifier,
    canary: Classifier,
    fraction: float,
    record: Record = ORDER_SCHEMA,
) -> DataFrame:
    """Run `answer_by_arm` with a random `fraction` of the requests routed to `canary`."""
    return answer_by_arm(
        admitted, stable, canary, canary_arm_index("intake_id", fraction), record
    )


def risk_summary_aggs() -> list[Column]:
    """Return the `n_high_risk` and `mean_score` aggregates for predictions."""
    return [
        F.sum("delay_risk").alias("n_high_risk"),
        F.avg("risk_score").alias("mean_score"),
    ]


def broken_rules(prediction: Column, expected_version: Column) -> Column:
    """Return the names of the response rules violated by a struct of `PREDICTION_FIELDS`."""
    pred_class, score, pred_confidence, version = (
        prediction[name] for name in PREDICTION_FIELDS
    )
    class_ok, score_ok, confidence_ok = (
        F.coalesce(check, F.lit(False))
        for check in (
            pred_class.isin(0, 1),
            score.between(0, 1),
            pred_confidence.between(0, 1),
        )
    )
    rules = {
        "bad_class": ~class_ok,
        "bad_score": ~score_ok,
        "bad_confidence": ~confidence_ok,
        "no_version": version.isNull(),
        "class_mismatch": class_ok & score_ok & (pred_class != risk_class(score)),
        "confidence_mismatch": score_ok
        & confidence_ok
        & (F.abs(pred_confidence - confidence(score)) > _CONFIDENCE_TOLERANCE),
        "version_mismatch": version != expected_version,
    }
    violations = F.array_remove(
        F.array(
            *(
                F.when(is_violated, name).otherwise("")
                for name, is_violated in rules.items()
            )
        ),
        "",
    )
    return F.when(prediction.isNull(), F.array(F.lit("no_prediction"))).otherwise(
        violations
    )


def mask_invalid_predictions(
    predictions: DataFrame, should_validate: Column | bool = True
) -> DataFrame:
    """Add `broken_rules` for rows where `should_validate` is true, and null out predictions with any violation."""
    prediction = F.struct(*PREDICTION_FIELDS)
    violations = F.when(
        F.lit(should_validate), broken_rules(prediction, F.col("model_version"))
    ).otherwise(F.array())
    checked = with_column_evaluated_once(
        predictions,
        "_checked",
        F.struct(*PREDICTION_FIELDS, violations.alias("broken_rules")),
    )
    violations = F.col("_checked.broken_rules")
    masked_cols = {
        name: F.when(F.size(violations) == 0, F.col("_checked")[name])
        for name in PREDICTION_FIELDS
    }
    return checked.withColumns({**masked_cols, "broken_rules": violations}).drop(
        "_checked"
    )


def is_delivered() -> Column:
    """Return whether a row still has a prediction after `mask_invalid_predictions`."""
    return F.col("risk_score").isNotNull()


def enforce_response_rules(predictions: DataFrame) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on the first response rule violation."""
    violations = broken_rules(F.struct(*PREDICTION_FIELDS), F.col("model_version"))
    error_message = F.concat(
        F.lit("refusing to publish a prediction that breaks: "),
        F.array_join(violations, ", "),
    )
    checked_score = F.when(
        F.size(violations) > 0, F.raise_error(error_message)
    ).otherwise(F.col("risk_score"))
    return predictions.withColumn("risk_score", checked_score)
