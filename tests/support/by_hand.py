"""Row-by-row Python reference implementation of the monitors and the recheck."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from runwatch.schemas import get_table_columns
from runwatch.sources.store import StateStore
from tests.support.builders import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    query_reference_rows,
)

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
_INCIDENT_KEY = ("instance", "job_id", "created_at")
_MESSAGE_KEY = ("channel", "run_id", "job_id", "instance", "cycle_time")


def _job_key(row: dict) -> tuple:
    return row["instance"], row["job_id"]


def _status(row: dict | None) -> str:
    return ((row or {}).get("status") or "").upper()


def _to_local_date(timestamp: datetime) -> date:
    return (timestamp + timedelta(minutes=330)).date()


def _sort_latest_first(observations: Iterable[dict]) -> list[dict]:
    return sorted(
        observations,
        key=lambda obs: (obs["start_time"] or _MIN_TIMESTAMP, obs["run_id"]),
        reverse=True,
    )


def _select_columns(row: dict, columns: Iterable[str]) -> dict:
    return {name: row[name] for name in columns}


class ReferenceModel:
    """In-memory model of the tables in a folder. Feeds are parsed with DuckDB SQL, so no Spark code is involved."""

    def __init__(self, folder: str):
        self.observations = query_reference_rows(folder, "detailed_observations")
        self.observations.sort(
            key=lambda obs: (obs["observed_at"], obs["poll_id"], obs["position"])
        )
        self.slots = [
            slot
            for slot in query_reference_rows(folder, "slot_times")
            if slot["time_of_day"] is not None
        ]
        self.slots.sort(key=lambda slot: (slot["position"], slot["slot"]))
        self.tracked = {
            (row["platform"], _job_key(row))
            for row in query_reference_rows(folder, "tracked_jobs")
        }
        self.incidents_on = {
            _job_key(row): row["incidents_on"]
            for row in query_reference_rows(folder, "flow_routes")
        }
        self.runs = {
            row["run_id"]: row for row in query_reference_rows(folder, "live_runs")
        }
        self.failure_log = query_reference_rows(folder, "logged_failures")
        self.incidents = [
            row | {"created_at": row["opened_at"]}
            for row in query_reference_rows(folder, "logged_incidents")
        ]
        self.alerted = [
            row["run_id"]
            for row in query_duckdb(folder, "SELECT run_id FROM alert_log")
        ]
        self.messages: list[dict] = []

    def run_ticks(self, tick_time: datetime, end_time: datetime) -> None:
        while tick_time <= end_time:
            self.monitor("flow", tick_time)
            self.monitor("job", tick_time)
            if tick_time.minute % 15 == 0:
                self.recheck(tick_time)
            tick_time += timedelta(minutes=5)

    def monitor(self, platform: str, now: datetime) -> None:
        snapshot = self._snapshot(platform, now)
        for run_id, schedule in sorted(self._work(platform, snapshot, now).items()):
            audit_fields = {
                "created_at": now,
                "modified_at": now,
                "failed_time": now,
                "as_of_date": now.date(),
            }
            obs = snapshot[run_id] | audit_fields | {"schedule": schedule}
            existing_run = self.runs.get(run_id)
            upsert_columns = (
                ("status", "end_time", "job_parameters", "modified_at")
                if existing_run
                else get_table_columns("runs")
            )
            self.runs[run_id] = (existing_run or {}) | _select_columns(
                obs, upsert_columns
            )
            if obs["status"] == "FAILURE":
                self._log_failure(obs)
                self._notify(obs, existing_run, now)

    def repairs(self, platform: str, now: datetime) -> dict[str, dict]:
        """Map each failed run ID to its successful rerun, omitting failures that have none."""
        snapshot = self._snapshot(platform, now)
        reruns = {}
        failures = [
            (run["end_time"] or run["start_time"], run_id)
            for run_id, run in self.runs.items()
            if _status(run) == "FAILURE"
            and run["as_of_date"] == now.date()
            and (platform, _job_key(run)) in self.tracked
        ]
        for cutoff, run_id in sorted(failure for failure in failures if failure[0]):
            candidates = _sort_latest_first(
                obs
                for obs in snapshot.values()
                if _job_key(obs) == _job_key(self.runs[run_id])
            )
            if platform == "flow":
                candidates = [
                    obs
                    for obs in candidates[::-1]
                    if obs["updated_at"] and cutoff <= obs["updated_at"] <= now
                ]
            else:
                candidates = candidates[:10]
            for obs in candidates:
                is_unmatched = (
                    obs["run_id"] not in self.runs and obs not in reruns.values()
                )
                if (
                    is_unmatched
                    and obs["status"] == "SUCCESS"
                    and obs["start_time"]
                    and obs["start_time"] >= cutoff
                ):
                    reruns[run_id] = obs
                    break
        return reruns

    def recheck(self, now: datetime) -> None:
        for run_id, rerun in [
            *self.repairs("flow", now).items(),
            *self.repairs("job", now).items(),
        ]:
            if run_id in self.runs and rerun["run_id"] not in self.runs:
                rerun_fields = _select_columns(
                    rerun, ("run_id", "status", "start_time", "end_time", "run_url")
                )
                self.runs[rerun["run_id"]] = (
                    self.runs.pop(run_id) | rerun_fields | {"modified_at": now}
                )
                self.failure_log = [
                    entry for entry in self.failure_log if entry["run_id"] != run_id
                ]

    def assert_matches(self, store: StateStore) -> None:
        assert_same_rows(collect_rows(store.read("runs")), self.runs.values())
        assert_same_rows(collect_rows(store.read("failure_log")), self.failure_log)
        expected_incidents = (
            _select_columns(incident, _INCIDENT_KEY) for incident in self.incidents
        )
        assert_same_rows(
            collect_rows(store.read("incident_log").select(*_INCIDENT_KEY)),
            expected_incidents,
        )
        expected_alerts = ({"run_id": run_id} for run_id in self.alerted)
        assert_same_rows(
            collect_rows(store.read("alert_log").select("run_id")), expected_alerts
        )
        assert_same_rows(
            collect_rows(store.read("outbox").select(*_MESSAGE_KEY)), self.messages
        )

    def _snapshot(self, platform: str, now: datetime) -> dict[str, dict]:
        observations = (
            obs
            for obs in self.observations
            if obs["platform"] == platform and obs["observed_at"] <= now
        )
        return {obs["run_id"]: obs for obs in observations}

    def _work(
        self, platform: str, snapshot: dict[str, dict], now: datetime
    ) -> dict[str, str]:
        """Return the run IDs to poll, each mapped to its schedule slot or an empty string."""
        runs_to_poll = {}
        runs_today = [
            run for run in self.runs.values() if run["as_of_date"] == now.date()
        ]
        logged_slots = {
            (_job_key(run), (run["schedule"] or "").strip(" ")) for run in runs_today
        }
        for slot in self.slots:
            slot_start = now.replace(hour=0, minute=0, second=0) + slot["time_of_day"]
            slot_start -= timedelta(days=slot_start > now)
            is_due = (
                slot["platform"] == platform and now <= slot_start + slot["stays_due"]
            )
            if is_due and (_job_key(slot), slot["slot"]) not in logged_slots:
                candidates = [
                    obs for obs in snapshot.values() if _job_key(obs) == _job_key(slot)
                ]
                for match in self._match(platform, candidates, slot_start, now):
                    runs_to_poll.setdefault(match["run_id"], slot["slot"])
        active_statuses = (
            ("RUNNING", "QUEUED", "INPROGRESS")
            if platform == "flow"
            else ("RUNNING", "QUEUED")
        )
        for run_id, run in self.runs.items():
            is_evening_run = run["start_time"] and run["start_time"].hour >= 18
            as_of_date = run["as_of_date"]
            is_current = as_of_date == now.date() or (
                is_evening_run and as_of_date == now.date() - timedelta(days=1)
            )
            is_observed = (
                run_id in snapshot and snapshot[run_id]["instance"] == run["instance"]
            )
            if (
                is_current
                and is_observed
                and _status(run) in active_statuses
                and (platform, _job_key(run)) in self.tracked
            ):
                runs_to_poll.setdefault(run_id, "")
        return runs_to_poll

    @staticmethod
    def _match(
        platform: str, candidates: list[dict], slot_start: datetime, now: datetime
    ) -> list[dict]:
        if platform == "job":
            return [
                obs
                for obs in _sort_latest_first(candidates)[:1]
                if (obs["start_time"] or slot_start) >= slot_start
            ]
        started = [
            obs
            for obs in candidates
            if obs["start_time"] and obs["start_time"] >= slot_start
        ]
        recent = [
            obs
            for obs in started
            if now - timedelta(days=2) <= (obs["updated_at"] or _MIN_TIMESTAMP) <= now
        ]
        return sorted(recent, key=lambda obs: (obs["updated_at"], obs["run_id"]))[-1:]

    def _log_failure(self, obs: dict) -> None:
        if all(entry["run_id"] != obs["run_id"] for entry in self.failure_log):
            message = (
                obs["error_message"][:4000]
                if obs["platform"] == "job"
                else obs["error_message"]
            )
            self.failure_log.append(
                _select_columns(obs, get_table_columns("failure_log"))
                | {"error_message": message}
            )

    def _notify(self, obs: dict, existing_run: dict | None, now: datetime) -> None:
        channels = []
        if obs["platform"] == "job" and obs["run_id"] not in self.alerted:
            self.alerted.append(obs["run_id"])
            channels.append("job_alert")
        if (
            obs["platform"] == "flow"
            and _status(existing_run) != "FAILURE"
            and _job_key(obs) in self.incidents_on
        ):
            channels.append("flow_alert")
            incident_times = (
                row["created_at"]
                for row in self.incidents
                if _job_key(row) == _job_key(obs)
            )
            incident_dates = {
                _to_local_date(timestamp) for timestamp in incident_times if timestamp
            }
            if (
                self.incidents_on[_job_key(obs)]
                and _to_local_date(now) not in incident_dates
            ):
                self.incidents.append(obs)
                channels.append("incident")
        self.messages += [
            _select_columns(obs | {"channel": channel, "cycle_time": now}, _MESSAGE_KEY)
            for channel in channels
        ]
