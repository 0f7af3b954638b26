"""Process registration requests and failures in one stream, so that requests take effect without a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.operators import notifications, registry_changes
from runwatch.operators.keyed import anti_join, first_per_key, union_all
from runwatch.operators.registry import filter_by_jobs, to_platform_registry
from runwatch.plans import notify
from runwatch.plans.registration import record_rejected_requests
from runwatch.plans.views import StreamingViews, Views
from runwatch.schemas import JOB_KEY, get_table_columns
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, upsert
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start

_RUN_KEY = ["platform", "run_id"]
_FIRST_SEEN_ORDER = ["detected_at", "poll_id", "position"]
_FAILURE_COLUMNS = [*_RUN_KEY, *JOB_KEY, *_FIRST_SEEN_ORDER, "error_message"]
_REQUEST_COLUMNS = get_table_columns("registration_requests")


def stream_config_changes(
    store: StateStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain both registries and ``judged_failures``, and alert once per failure of a job tracked at that time.

    A request registers a new job or updates an existing one. A job's registrations are snapshotted on its first
    request and then rebuilt by replaying its requests on that snapshot, so late requests are applied in order.
    """
    observations = StreamingViews(
        store, options=pace.source_options
    ).failed_observations()
    failures = observations.withColumnRenamed("observed_at", "detected_at").select(
        *_FAILURE_COLUMNS
    )
    input_stream = union_all(
        [failures, store.stream("registration_requests", pace.source_options)]
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        applied_requests = store.read("applied_requests")
        registry = Views(store).registry
        new_requests = anti_join(
            batch.dropna(subset="request_id").select(*_REQUEST_COLUMNS).distinct(),
            applied_requests,
            ["request_id"],
        )
        parsed_requests = materialize(registry_changes.parse_changes(new_requests))
        valid_requests = parsed_requests.filter(F.isnull("reason"))
        affected_failures = _get_affected_failures(
            store.read("judged_failures"), batch.dropna(subset="run_id"), valid_requests
        )

        affected_jobs = union_all([affected_failures, valid_requests])
        unmodified_registrations = filter_by_jobs(
            registry, applied_requests, "left_anti", "job_url"
        )
        previous_changes = registry_changes.parse_changes(
            filter_by_jobs(
                applied_requests, affected_jobs, spread_by="request_id"
            ).select(*_REQUEST_COLUMNS)
        )
        changes = materialize(union_all([previous_changes, valid_requests]))
        original_registrations = filter_by_jobs(
            union_all([unmodified_registrations, store.read("original_registrations")]),
            affected_jobs,
            spread_by="job_url",
        )
        base_registrations = materialize(
            registry_changes.with_requested_jobs(original_registrations, changes)
        )

        evaluated_failures = materialize(
            registry_changes.evaluate_failures(
                affected_failures, base_registrations, changes, store.rules
            )
        )
        updated_registrations = registry_changes.apply_changes(
            filter_by_jobs(base_registrations, valid_requests, spread_by="job_url"),
            changes,
        )
        return [
            *(
                upsert(
                    f"{platform}_registry",
                    to_platform_registry(updated_registrations, platform),
                )
                for platform in PLATFORMS
            ),
            append("applied_requests", valid_requests),
            append(
                "original_registrations",
                filter_by_jobs(
                    unmodified_registrations, valid_requests, spread_by="job_url"
                ),
            ),
            record_rejected_requests(
                store, "refused_requests", [parsed_requests.dropna(subset="reason")]
            ),
            upsert("judged_failures", evaluated_failures),
            notify.enqueue_messages(
                store,
                [
                    notifications.build_failure_messages(
                        evaluated_failures.filter("alert")
                    )
                ],
            ),
        ]

    return start("config-changes", input_stream, store, process_batch, pace)


def _get_affected_failures(
    evaluated_failures: DataFrame, batch_failures: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the first failure of each run that is reported in the batch or whose job has a request in it."""
    to_reevaluate = [
        evaluated_failures.join(
            batch_failures.select(*_RUN_KEY).distinct(), _RUN_KEY, "left_semi"
        ),
        filter_by_jobs(evaluated_failures, requests),
    ]
    return materialize(
        first_per_key(
            union_all([batch_failures, *to_reevaluate]).select(*_FAILURE_COLUMNS),
            _RUN_KEY,
            _FIRST_SEEN_ORDER,
        )
    )
