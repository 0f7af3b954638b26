"""Tests for holdout accuracy, data leakage and model persistence."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite
from statistics import fmean, median

import pytest

from runwatch import Tables
from runwatch.models.error_causes import assign_error_causes
from runwatch.models.error_codes import ErrorCodeModel
from runwatch.models.failure_risk import RiskModel, add_inference_features
from runwatch.operators.reliability import get_known_failures
from runwatch.queries import models
from runwatch.queries.common import TRAINING_CUTOFF
from tests.support.builders import (
    YESTERDAY,
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_answer,
    collect_rows,
    query_reference_rows,
    stored_run,
)


@pytest.fixture
def ordinary(data_root) -> str:
    return str(data_root / "sf0.1")


def make_completed_run(
    run_id: str,
    status: str,
    day: int,
    minutes: int = 10,
    clock: str = "10:00",
    **fields,
) -> dict:
    start = utc_time(clock, day)
    return stored_run(
        run_id,
        status,
        start_time=start,
        end_time=start + timedelta(minutes=minutes),
        **fields,
    )


def test_forecast_outperforms_median_baseline(spark, ordinary):
    baseline = median(
        (run["end_time"] - run["start_time"]) / timedelta(minutes=1)
        for run in query_reference_rows(ordinary, "archived_runs")
        if run["status"] == "SUCCESS"
        and run["start_time"]
        and run["end_time"]
        and run["end_time"] < TRAINING_CUTOFF
    )
    predictions = collect_rows(models.duration_forecast(spark, ordinary))
    mae = fmean(
        abs(row["predicted_minutes"] - row["actual_minutes"]) for row in predictions
    )
    assert len(predictions) > 1000
    assert mae < 0.4 * fmean(
        abs(baseline - row["actual_minutes"]) for row in predictions
    )


def test_forecast_trains_only_on_completed_runs_and_handles_unseen_jobs(
    spark, folder_with
):
    history = [
        *[make_completed_run("learned", "success", 3, minutes=20)] * 3,
        make_completed_run("backwards", "SUCCESS", 3, minutes=-5),
        make_completed_run("straddles", "SUCCESS", 9, minutes=5000),
        make_completed_run("same job", "SUCCESS", 10, minutes=999),
        make_completed_run("new job", "SUCCESS", 11, job_id="new"),
        make_completed_run("new instance", "SUCCESS", 12, instance="new"),
        make_completed_run("no job", "SUCCESS", 12, job_id=None),
    ]
    forecast_df = models.duration_forecast(spark, folder_with(run_history=history))
    predictions = collect_by_key(forecast_df, "run_id", "predicted_minutes")
    assert predictions == pytest.approx(
        dict.fromkeys(["same job", "new job", "new instance"], 20)
    )


def test_risk_model_meets_auc_threshold_and_can_be_reloaded(spark, ordinary, tmp_path):
    path = str(tmp_path / "model")
    scored_df = models.failure_risk(spark, ordinary, model_path=path)
    predictions = collect_rows(scored_df)
    negative_scores = sorted(row["risk"] for row in predictions if not row["failed"])
    positive_scores = (row["risk"] for row in predictions if row["failed"])
    concordant_counts = [
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)) / 2
        for risk in positive_scores
    ]
    assert len(concordant_counts) > 500
    assert fmean(concordant_counts) / len(negative_scores) > 0.7

    rescored_df = RiskModel.load(path).predict(
        add_inference_features(scored_df, Tables(spark, ordinary).read("run_history"))
    )
    assert_same_rows(
        collect_rows(rescored_df.select("run_id", "risk")),
        collect_rows(scored_df.select("run_id", "risk")),
    )


def test_risk_model_ignores_outcomes_unknown_at_run_start(spark, folder_with):
    past_runs = [
        make_completed_run(f"past{day}", "FAILURE" if day > 5 else "SUCCESS", day)
        for day in range(1, 9)
    ]

    def predict_risks(outcome: str) -> dict:
        later_runs = [
            make_completed_run("still going", outcome, 9, minutes=5000),
            make_completed_run("subject", outcome, 11, minutes=-60),
            make_completed_run("subject", outcome, 11, clock="07:00"),
            make_completed_run("ends at that start", outcome, 11, clock="09:50"),
            make_completed_run("afterwards", "SUCCESS", 14),
        ]
        scored_df = models.failure_risk(
            spark, folder_with(run_history=past_runs + later_runs)
        )
        return collect_by_key(scored_df, "start_time", "risk")

    risks_if_success = predict_risks("SUCCESS")
    risks_if_failure = predict_risks("Failed")
    assert risks_if_success[utc_time("10:00", 11)] == pytest.approx(
        risks_if_failure[utc_time("10:00", 11)]
    )
    assert risks_if_success[utc_time("10:00", 14)] != pytest.approx(
        risks_if_failure[utc_time("10:00", 14)]
    )


def test_models_handle_empty_training_data(spark, folder_with):
    folder = folder_with(
        run_history=[make_completed_run("r", "SUCCESS", 12)],
        failure_log=[stored_run("r", None, error_message="42")],
    )
    assert isfinite(
        models.duration_forecast(spark, folder).first()["predicted_minutes"]
    )
    assert 0 <= models.failure_risk(spark, folder).first()["risk"] <= 1
    assert collect_by_key(
        models.error_code_prediction(spark, folder), "role", "predicted_code"
    ) == {"unlabeled": None}
    assert collect_by_key(
        models.error_cause_clusters(spark, folder), "run_id", "cause"
    ) == {"r": "(no words)"}


def test_error_code_model_is_accurate_on_holdout_and_can_be_reloaded(
    spark, ordinary, tmp_path
):
    path = str(tmp_path / "model")
    predictions_df = models.error_code_prediction(spark, ordinary, model_path=path)
    holdout_rows = collect_rows(predictions_df.filter("role = 'test'"))
    assert len(holdout_rows) > 50
    assert (
        fmean(row["predicted_code"] == row["error_code"] for row in holdout_rows) > 0.95
    )
    assert_same_rows(
        collect_rows(
            ErrorCodeModel.load(path).predict(predictions_df.drop("predicted_code"))
        ),
        collect_rows(predictions_df),
    )


def test_run_logged_on_holdout_day_is_excluded_from_training(spark, folder_with):
    failure_log = [
        stored_run(
            "old",
            None,
            error_code="FULL",
            error_message="disk full",
            as_of_date=YESTERDAY,
        ),
        stored_run(
            "both",
            None,
            error_code="GONE",
            error_message="file gone",
            as_of_date=YESTERDAY,
        ),
        stored_run("both", None),
        stored_run("flow", None, error_message="file gone"),
        stored_run(
            None,
            None,
            error_code="GONE",
            error_message="file gone",
            as_of_date=YESTERDAY,
        ),
    ]
    predictions_df = models.error_code_prediction(
        spark, folder_with(failure_log=failure_log * 2)
    )
    expected = {
        "old": ("train", "FULL"),
        "both": ("test", "FULL"),
        "flow": ("unlabeled", "FULL"),
    }
    assert (
        collect_by_key(predictions_df, "run_id", "role", "predicted_code") == expected
    )


def test_error_causes_match_holdout_error_codes(spark, ordinary):
    tables = Tables(spark, ordinary)
    failure_log_df = tables.read("failure_log")
    train_df = failure_log_df.filter("as_of_date < '2025-03-18'")
    holdout_df = failure_log_df.filter("as_of_date = '2025-03-18' AND error_code != ''")
    input_df = train_df.unionByName(
        holdout_df.drop("error_code"), allowMissingColumns=True
    )
    causes_df = assign_error_causes(
        get_known_failures(input_df, tables.read("run_history"))
    )
    codes_by_cause = defaultdict(Counter)
    for row in collect_rows(
        causes_df.join(holdout_df, ["run_id", "error_message"]).select(
            "cause", "error_code"
        )
    ):
        codes_by_cause[row["cause"]][row["error_code"]] += 1
    correct_count = sum(codes[cause] for cause, codes in codes_by_cause.items())
    assert correct_count > 0.95 * sum(
        codes.total() for codes in codes_by_cause.values()
    )


def test_clustering_handles_shared_headers_stack_frames_and_mixed_languages(
    spark, folder_with
):
    header = "Run aborted with these details:\n"
    messages = {
        "a": ("FULL", "Disk 1 is full on orders"),
        "b": ("", "disk 22 is FULL on invoices\n  in write at line 5"),
        "c": ("FULL", "Kein Platz mehr auf /data/7"),
        "d": ("", "Kein Platz mehr auf /data/9"),
        "e": ("", header + "  in read at line 7\nNobody answered at db1.example"),
        "f": ("", header + "Nobody answered at db2.example"),
        "g": ("", header + "Column c5 changed its type"),
    }
    failure_log = [
        stored_run(run_id, None, error_code=code, error_message=text)
        for run_id, (code, text) in messages.items()
    ]
    folder = folder_with(
        failure_log=[*failure_log, *failure_log, stored_run("silent", None)]
    )
    clusters = defaultdict(str)
    for run_id, cause in sorted(
        collect_by_key(
            models.error_cause_clusters(spark, folder), "run_id", "cause"
        ).items()
    ):
        clusters[cause] += run_id
    assert sorted(clusters.values()) == ["abcd", "ef", "g"]
    summary = collect_by_key(
        models.error_cause_summary(spark, folder),
        "cause",
        "pattern_count",
        "run_count",
        "example",
    )
    assert summary["FULL"] == (2, 4, "Disk 1 is full on orders")


def test_clustering_distinguishes_indented_causes_and_exception_names(
    spark, folder_with
):
    messages = {
        "a": "Task failed:\n    Disk 1 is full",
        "b": "Task failed:\n    Disk 2 is full",
        "c": "Task failed:\n    Nobody answered",
        "d": "Step 3 threw java.lang.OutOfMemoryError",
        "e": "Step 4 threw java.lang.OutOfMemoryError",
        "f": "Step 3 threw java.io.IOException",
        "g": "Query ended with error 1205",
        "h": "Query ended with error 2627",
    }
    folder = folder_with(
        failure_log=[
            stored_run(run_id, None, error_message=text)
            for run_id, text in messages.items()
        ]
    )
    clusters = defaultdict(str)
    for run_id, cause in sorted(
        collect_by_key(
            models.error_cause_clusters(spark, folder), "run_id", "cause"
        ).items()
    ):
        clusters[cause] += run_id
    assert sorted(clusters.values()) == ["ab", "c", "de", "f", "g", "h"]


def test_predicts_error_code_from_exception_name_or_error_number(spark, folder_with):
    messages = {
        "MEMORY": "Step threw java.lang.OutOfMemoryError",
        "IO": "Step threw io_error",
        "LOCK": "Step threw 1205",
    }
    failure_log = [
        stored_run(
            code, None, error_code=code, error_message=text, as_of_date=YESTERDAY
        )
        for code, text in messages.items()
    ]
    failure_log += [
        stored_run(text, None, error_message=text) for text in messages.values()
    ]
    unlabeled_df = models.error_code_prediction(
        spark, folder_with(failure_log=failure_log)
    ).filter("role = 'unlabeled'")
    assert collect_by_key(unlabeled_df, "predicted_code", "error_message") == messages


def test_discovered_schedules_match_registered_schedules(spark, ordinary):
    def parse_schedule_minutes(schedule_text: str | None) -> set[int]:
        return {
            60 * int(hhmm[:2]) + int(hhmm[3:])
            for hhmm in (schedule_text or "").split(",")
            if hhmm
        }

    def match_within_tolerance(times: set[int], candidates: set[int]) -> list[bool]:
        return [
            any(
                abs((time - candidate + 720) % 1440 - 720) <= 5
                for candidate in candidates
            )
            for time in times
        ]

    slots = defaultdict(set)
    precision_hits = []
    recall_hits = []
    for slot in query_reference_rows(ordinary, "slot_times"):
        if slot["time_of_day"] is not None:
            slots[slot["platform"], slot["instance"], slot["job_id"]].add(
                slot["time_of_day"].seconds / 60
            )
    for *key, _, schedule in models.schedule_discovery(spark, ordinary).collect():
        if registered := slots[tuple(key)]:
            precision_hits += match_within_tolerance(
                parse_schedule_minutes(schedule), registered
            )
            recall_hits += match_within_tolerance(
                registered, parse_schedule_minutes(schedule)
            )
    assert (
        len(recall_hits) > 2000
        and fmean(precision_hits) > 0.93
        and fmean(recall_hits) > 0.93
    )


def test_schedule_discovery_wraps_at_midnight_and_ignores_outliers(spark, folder_with):
    start_times = [
        utc_time("23:59", 14),
        utc_time("00:01", 16),
        utc_time("00:00", 17),
        utc_time("12:34", 15),
    ]
    feed = [
        flow_answer(str(start), "Queued", utc_time("12:00"), start)
        for start in start_times
    ]
    for day in (14, 15):
        feed.append(
            flow_answer(
                f"r{day}",
                None,
                utc_time("12:00"),
                utc_time(f"{day}:00", day),
                pipeline_name="manual",
            )
        )
    schedules_df = models.schedule_discovery(spark, folder_with(flow_feed=feed * 2))
    assert collect_by_key(schedules_df, "job_id", "run_count", "schedule") == {
        "load": (4, "23:59"),
        "manual": (2, None),
    }
