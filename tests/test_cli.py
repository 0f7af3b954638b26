"""Tests for CLI commands against a state store that persists between invocations."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from runwatch import StateStore
from runwatch.cli import main
from tests.support.builders import (
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
)


def test_end_to_end_from_registration_to_archive(spark, folder_with, tmp_path, capsys):
    payload = json.dumps(flow_registration(schedule="9:00"))
    request = {
        "request_id": 1,
        "kind": "flow",
        "requested_at": utc_time("08:00"),
        "payload": payload,
    }
    feed = [
        flow_answer(
            "r1", "Failed", utc_time("09:29"), utc_time("09:01"), utc_time("09:28")
        ),
        flow_answer(
            "r2", "Succeeded", utc_time("10:21"), utc_time("10:00"), utc_time("10:20")
        ),
    ]
    folder = folder_with(registration_requests=[request], flow_feed=feed)
    root = tmp_path / "store"
    Path(folder, "rules.json").write_text('{"default_owner": "Night crew"}')

    def run_cli(*args) -> StateStore:
        main([*map(str, args), "--store", str(root)])
        return StateStore(spark, root)

    run_cli("register", "--tables", folder)
    store = run_cli("monitor", "flow", "--now", "2025-03-18T15:00+05:30")
    assert (
        "Night crew"
        in collect_by_key(store.read("outbox"), "channel", "payload")["flow_alert"]
    )

    run_cli(
        "query",
        "open_failures",
        "--now",
        "2025-03-18T10:00",
        "--output",
        tmp_path / "open",
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "open")), "run_id", "cutoff"
    ) == {"r1": utc_time("09:28")}

    run_cli("recheck", "--now", "2025-03-18T10:30")
    run_cli(
        "dashboard", "--now", "2025-03-18T11:00", "--output", tmp_path / "dashboard"
    )
    assert "run_report" in capsys.readouterr().out
    assert run_cli("stream", "hourly-status").read("hourly_status").count() == 2

    assert len(run_cli("compact").read("feed_files").inputFiles()) == 1
    run_cli("show", "runs", "--output", tmp_path / "export", "--format", "csv")
    store = run_cli("archive", "--now", "2025-03-20T01:00")
    assert store.read("runs").isEmpty()
    assert collect_by_key(store.read("run_history"), "run_id", "status") == {
        "r2": "SUCCESS"
    }
    assert collect_by_key(
        run_cli("load", f"runs={tmp_path / 'export'}").read("runs"),
        "run_id",
        "schedule",
    ) == {"r2": "9:00"}


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest job", "job_observations"),
        ("merge flow --now 2025-03-18T22:00", "runs"),
        ("tick --now 2025-03-18T22:00", "repaired_failures"),
        ("update --changes {}/registration_requests.parquet", "flow_registry"),
        (
            "import-registries job={}/job_registry.parquet --job-type JOB=job",
            "job_registry",
        ),
        ("compact-history", "run_history"),
        ("scrub", "failure_log"),
        ("repair --now 2025-03-18T22:00", "repairs"),
        ("catch-up --first 2025-03-18T22:05 --last 2025-03-18T22:05", "outbox"),
        ("live --first 2025-03-18T22:30", "outbox"),
    ],
)
def test_each_command_commits_its_table(
    spark, tangled, tmp_path, capsys, command, table
):
    main(
        [
            *command.format(tangled).split(),
            "--store",
            str(tmp_path),
            "--tables",
            tangled,
        ]
    )
    main(["folders", "--store", str(tmp_path)])
    assert f"{tmp_path}/{table}/" in capsys.readouterr().out
    assert not StateStore(spark, tmp_path).read(table).isEmpty()


def test_loads_orc_with_renamed_column(spark, tangled, tmp_path):
    source = str(tmp_path / "source")
    root = str(tmp_path / "store")
    StateStore(spark, tangled).read("product_config").withColumnRenamed(
        "owner", "contact"
    ).limit(1).write.orc(source)
    path_args = ["--store", root, "--tables", tangled]
    main(
        [
            "load",
            f"product_config={source}",
            "--format",
            "orc",
            "--rename",
            "contact=owner",
            *path_args,
        ]
    )
    assert collect_by_key(
        StateStore(spark, root).read("product_config"), "data_product", "owner"
    ) == {"Billing": ""}


def test_rejects_unknown_table_before_execution():
    with pytest.raises(SystemExit):
        main(["load", "nothing=/nowhere", "--store", "/nowhere"])
