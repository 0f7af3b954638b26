"""Generate random test tables with frequent key and timestamp collisions.

IDs and timestamps are sampled from small pools. The data includes ties, duplicates, runs whose job ID
changes, IDs shared across platforms, last-update times earlier than start times, cyclic parent
references and nulls in every nullable column.
All values, including the passwords and malformed payloads, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.builders import TODAY, feed_row, utc_time, epoch_millis

JOB_IDS = ("1", "2", "3", "4", "5", " 1")
INSTANCES = ("north", "south")
PRODUCTS = ("Billing", "Fleet", "Unlisted", "", None)
SLOTS = (
    "21:30,21:45,21:50,22:00,22:0:0,19:00,18:59:59,23:40,23:55,0:0,00:05,25:00,".split(
        ","
    )
)
STORED_STATUSES = (
    "SUCCESS",
    "Success",
    "FAILURE",
    "FAILURE",
    "failure",
    "FAILED",
    "RUNNING",
    "InProgress",
    "QUEUED",
)
FLOW_STATUSES = (
    "Succeeded",
    "Succeeded",
    "SUCCEEDED",
    "Failed",
    "failed",
    "InProgress",
    "In progress",
    "Queued",
    None,
)
LIFE_CYCLES = (
    *["TERMINATED"] * 6,
    "terminated",
    "RUNNING",
    "PENDING",
    "INTERNAL_ERROR",
)
OVERSIZED_TEXT = "x" * 4100
ERROR_MESSAGES = (
    "Disk 7 is full",
    "disk  12 is FULL\n  in write",
    'It\'s "gone"\r\nnow',
    "größe 🚫",
    "",
    None,
    OVERSIZED_TEXT,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "<html>",
    "[1]",
    "null",
    '{"run_id": "1", "job',
    '{"error": {}}',
    '{"job_id": 1}',
)


class RandomDataset:
    """Seeded generator for a reproducible set of tables, with most activity in the hours before ``end``."""

    def __init__(
        self,
        seed: int,
        end: datetime | None = None,
        shared_ids: bool = True,
        runs: int = 150,
    ):
        self.random = Random(seed)
        self.end = end or utc_time("22:30")
        self.shared_ids = shared_ids
        self.run_ids = [str(run_number) for run_number in range(1, runs + 1)]

    def tables(self) -> dict[str, list[dict]]:
        n_runs = len(self.run_ids)
        return {
            "flow_registry": self._many(14, lambda: self._registration("flow")),
            "job_registry": self._many(12, lambda: self._registration("job")),
            "product_config": [
                {
                    "data_product": "Billing",
                    "owner": "",
                    "assignee_id": "",
                    "config_item": None,
                },
                {
                    "data_product": "Fleet",
                    "owner": "Fleet crew",
                    "assignee_id": "u1",
                    "config_item": "fleet",
                },
                {
                    "data_product": "Default",
                    "owner": "Night crew",
                    "assignee_id": None,
                    "config_item": "misc",
                },
            ],
            "status_dim": self._many(5, self._status),
            "registration_requests": self._repeat(
                [self._request(request_id) for request_id in range(60)]
            ),
            "runs": [
                self._stored(run_id)
                for run_id in self.random.sample(self.run_ids, n_runs // 3)
            ],
            "run_history": self._many(
                n_runs, lambda: self._stored(self._or_null(*self.run_ids), days_back=9)
            ),
            "failure_log": self._many(
                n_runs // 4, lambda: self._stored(self._or_null(*self.run_ids))
            ),
            "incident_log": self._many(6, self._incident),
            "alert_log": self._many(
                n_runs // 5, lambda: self._stored(self._or_null(*self.run_ids))
            ),
            "flow_feed": self._many(2 * n_runs, lambda: self._answer("flow")),
            "job_feed": self._many(n_runs, lambda: self._answer("job")),
        }

    def _pick(self, *values):
        return self.random.choice(values)

    def _rarely(self) -> bool:
        return self.random.random() < 0.07

    def _or_null(self, *values):
        return None if self._rarely() else self._pick(*values)

    def _many(self, count: int, row_factory) -> list[dict]:
        return self._repeat([row_factory() for _ in range(count)])

    def _repeat(self, rows: list[dict]) -> list[dict]:
        return rows + [row for row in rows if self._rarely()]

    def _time(self, minutes_back: int = 240) -> datetime:
        days = self.random.randrange(4) if self._rarely() else 0
        millis = self._pick(0, 0, 0, 0, 1, 30_500)
        return self.end - timedelta(
            days, minutes=self.random.randrange(0, minutes_back, 5), milliseconds=millis
        )

    def _instance(self, platform: str) -> str:
        return (
            self._pick(*INSTANCES) if self.shared_ids else INSTANCES[platform == "job"]
        )

    def _home(self, run_id: str | None) -> tuple[str, str]:
        """Return the instance and job ID that a run ID usually maps to. Even IDs are usually flow runs."""
        run_number = int(run_id or 0)
        job_id = (
            self._pick(*JOB_IDS)
            if self._rarely()
            else JOB_IDS[min(run_number % 7, run_number % 5)]
        )
        return INSTANCES[run_number % 2], job_id

    def _registration(self, platform: str) -> dict:
        job_id = self._pick(*JOB_IDS)
        instance = self._instance(platform)
        return {
            "pipeline_name": job_id,
            "job_id": job_id,
            "data_factory": instance,
            "workspace_id": instance,
            "subscription_id": self._or_null("s1", "s2"),
            "resource_group": self._or_null("r1", "r2"),
            "data_product": self._pick(*PRODUCTS),
            "schedule": self._or_null(
                self._pick(",", " , ").join(self.random.choices(SLOTS, k=5))
            ),
            "job_type": self._or_null(platform),
            "is_tracking": self._or_null(*"YYYYYYYN"),
            "job_url": self._or_null("link"),
            "job_name": self._or_null("Nightly"),
            "estimated_duration": self._or_null(0, 20, 119, 120, 240, 241),
            "incident_creation": self._or_null(1, 1, 1, 0, 2),
        }

    def _status(self) -> dict:
        return {
            "status": self._or_null(*STORED_STATUSES),
            "status_desc": self._pick(*PRODUCTS),
        }

    def _request(self, request_id: int) -> dict:
        kind = self._or_null("flow", "job", "product", "product", "Flow")
        fields = self._registration(kind) | {"owner": self._or_null("Someone")}
        fuzzed_fields = {
            name: self._pick(7, "7") if self._rarely() else value
            for name, value in fields.items()
        }
        payload = json.dumps(
            {
                name: value
                for name, value in fuzzed_fields.items()
                if self.random.random() < 0.85
            }
        )
        malformed_payload = self._pick(*MALFORMED_PAYLOADS)
        request = {
            "request_id": request_id,
            "kind": kind,
            "requested_at": self._time(20),
        }
        return request | {"payload": self._pick(*[payload] * 9, malformed_payload)}

    def _stored(self, run_id: str | None, days_back: int = 3) -> dict:
        instance, job_id = self._home(run_id)
        start = self._time(360)
        timestamps = {
            name: self._or_null(self._time())
            for name in ("created_at", "modified_at", "failed_time")
        }
        return timestamps | {
            "run_id": run_id,
            "job_id": self._or_null(job_id),
            "instance": self._or_null(instance),
            "workspace_id": instance,
            "status": self._or_null(*STORED_STATUSES),
            "start_time": self._or_null(start),
            "end_time": self._or_null(
                start + timedelta(minutes=self._pick(-5, 0, 5, 10, 31, 179))
            ),
            "as_of_date": self._or_null(
                TODAY, TODAY - timedelta(self.random.randrange(days_back + 1))
            ),
            "run_url": self._or_null("url"),
            "schedule": self._or_null("", "", "", " 21:45 ", *SLOTS),
            "job_parameters": self._or_null(
                "", "{}", '{"a": 1', "[]", json.dumps(self._parameters())
            ),
            "error_code": self._or_null("", "FULL", "GONE"),
            "error_message": self._pick(*ERROR_MESSAGES),
        }

    def _incident(self) -> dict:
        return self._stored(self._pick(*self.run_ids)) | {
            "incident": self._or_null("T1", "T2", "T3")
        }

    def _parameters(self) -> dict:
        pool = {
            "Db_Password": "x",
            "auth": None,
            "token": "***MASKED***",
            "deep": {"secret": [1, True]},
            "n": 0.25,
        }
        params = dict(
            self.random.sample(sorted(pool.items()), self.random.randrange(3))
        )
        parent_run_id = self._pick(*self.run_ids[:24], "unknown")
        return params if self._rarely() else params | {"parent_run_id": parent_run_id}

    def _answer(self, platform: str) -> dict:
        platform_run_ids = (
            self.run_ids if self.shared_ids else self.run_ids[platform == "flow" :: 2]
        )
        run_id = self._pick(*platform_run_ids)
        if self._rarely():
            payload = self._pick(*MALFORMED_PAYLOADS)
        elif platform == "flow":
            payload = self._flow_record(run_id)
        else:
            page_run_ids = [
                run_id,
                *self.random.choices(platform_run_ids, k=self.random.randrange(3)),
            ]
            page = {
                "runs": [
                    (
                        self._pick(5, None)
                        if self._rarely()
                        else self._job_record(page_run_id)
                    )
                    for page_run_id in page_run_ids
                ]
            }
            payload = self._pick(self._job_record(run_id), page)
        instance = self._instance(platform) if self._rarely() else self._home(run_id)[0]
        return feed_row(payload, self._time(90), instance)

    def _flow_record(self, run_id: str) -> dict:
        timestamps = {
            name: self._or_null(self._time(150).isoformat())
            for name in ("run_start", "run_end", "last_updated")
        }
        return timestamps | {
            "run_id": self._or_null(run_id),
            "pipeline_name": self._home(run_id)[1],
            "status": self._pick(*FLOW_STATUSES),
            "message": self._pick(*ERROR_MESSAGES, 5),
            "parameters": self._or_null(self._parameters()),
        }

    def _job_record(self, run_id: str) -> dict:
        param_list = [
            {self._pick("name", "key"): name, "value": value}
            for name, value in self._parameters().items()
        ]
        timestamps = {
            name: self._or_null(epoch_millis(self._or_null(self._time(120))))
            for name in ("start_time", "end_time")
        }
        tasks = [
            self._states() | {"task_key": self._or_null(*"abc")}
            for _ in range(self.random.randrange(9))
        ]
        return (
            self._states()
            | timestamps
            | {
                "run_id": self._pick(run_id, int(run_id)),
                "job_id": self._home(run_id)[1],
                "run_name": self._or_null("", "Scoring"),
                "run_page_url": self._or_null(f"page/{run_id}"),
                "tasks": self._or_null(tasks, [*tasks, "junk"]),
                "job_parameters": self._or_null(
                    self._parameters(),
                    param_list,
                    [*param_list, 4, {"z": 3}, *param_list],
                    "--full",
                    [],
                ),
            }
        )

    def _states(self) -> dict:
        return {
            "status": self._pick(None, "text", {}, self._state()),
            "state": self._or_null(self._state()),
        }

    def _state(self) -> dict:
        return {
            "life_cycle_state": self._or_null(*LIFE_CYCLES),
            "result_state": self._or_null(
                "SUCCESS", "SUCCESS", "Success", "FAILED", "TimedOut", "CANCELED"
            ),
            "state_message": self._pick("", "", None, 5, *ERROR_MESSAGES),
            "termination_details": self._pick(
                None,
                "text",
                {"code": self._pick("FULL", 5), "message": self._pick(*ERROR_MESSAGES)},
            ),
        }
