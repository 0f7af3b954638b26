"""Tests for adding, updating and importing registrations, using hand-written expected rows."""

from __future__ import annotations

from collections import Counter

from runwatch import FLOW, JOB
from runwatch.plans import loading, registration
from runwatch.plans.views import Views
from runwatch.queries import state
from tests.support.builders import (
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_registration,
    job_registration,
    registration_request,
    collect_rows,
)

PIPELINE_IDENTIFIERS = {"pipeline_name": "load", "data_factory": "fac"}


def test_defaults_apply_only_to_omitted_fields(spark, folder_with):
    requests = [
        registration_request(1, "flow", PIPELINE_IDENTIFIERS),
        registration_request(1, "flow", PIPELINE_IDENTIFIERS),
        registration_request(
            2,
            "flow",
            PIPELINE_IDENTIFIERS
            | {
                "is_tracking": None,
                "incident_creation": "1",
                "estimated_duration": 2**31,
            },
        ),
        registration_request(
            3, "job", {"job_id": "7", "workspace_id": "ws", "estimated_duration": 5}
        ),
        registration_request(4, "job", {"job_id": 7, "workspace_id": "ws"}),
        registration_request(5, "Flow", PIPELINE_IDENTIFIERS),
    ]
    registered_df = state.register_jobs(
        spark,
        folder_with(
            registration_requests=requests, flow_registry=[flow_registration()]
        ),
    )
    setting_columns = (
        "job_type",
        "is_tracking",
        "incident_creation",
        "estimated_duration",
    )
    assert collect_by_key(registered_df, "request_id", *setting_columns) == {
        None: ("flow", "Y", 1, None),
        1: ("flow", "Y", 1, None),
        2: ("flow", None, None, None),
        3: ("job", "Y", None, 5),
    }


def test_new_product_is_registered_from_earliest_request(spark, folder_with):
    requests = [
        registration_request(
            1, "product", {"data_product": "New", "owner": "late"}, "09:00"
        ),
        registration_request(3, "product", {"data_product": "New", "owner": "tied"}),
        registration_request(2, "product", {"data_product": "New", "owner": None}),
        registration_request(4, "product", {"data_product": "Old", "owner": "usurper"}),
        registration_request(5, "product", {"data_product": None}),
    ]
    folder = folder_with(
        registration_requests=requests,
        product_config=[{"data_product": "Old", "owner": "keeper"}],
    )
    products = collect_by_key(
        state.register_products(spark, folder), "data_product", "owner", "request_id"
    )
    assert products == {"Old": ("keeper", None), "New": (None, 2)}


def test_pausing_flow_updates_all_duplicates_and_removes_it_from_worklist(
    folder_with, store_on
):
    changes = [
        registration_request(
            3,
            "flow",
            PIPELINE_IDENTIFIERS
            | {"is_tracking": "N", "job_name": None, "schedule": 9},
        ),
        registration_request(
            2,
            "flow",
            PIPELINE_IDENTIFIERS | {"is_tracking": "Y", "estimated_duration": 30},
        ),
        registration_request(
            4, "flow", PIPELINE_IDENTIFIERS | {"pipeline_name": "load "}
        ),
        registration_request(5, "job", "{broken"),
        registration_request(6, "product", {"data_product": "Fleet"}),
    ]
    flows = [
        flow_registration(schedule=slot_time, job_name="Load")
        for slot_time in ("09:00", "09:05")
    ]
    folder = folder_with(
        registration_requests=changes,
        flow_registry=flows,
        job_registry=[job_registration(schedule="9:00")],
    )
    store = store_on(folder)
    assert Views(store).worklist(utc_time("09:10")).count() == 3
    for _ in range(2):
        updated_df = registration.update_registrations(
            store, store.read("registration_requests")
        )
        assert collect_by_key(
            updated_df,
            "schedule",
            "is_tracking",
            "job_name",
            "estimated_duration",
            "change_id",
        ) == {
            "09:00": ("N", None, 30, 3),
            "09:05": ("N", None, 30, 3),
            "9:00": ("Y", None, None, None),
        }
    assert list(
        collect_by_key(Views(store).worklist(utc_time("09:10")), "job_id", "status")
    ) == ["7"]
    rejection_reasons = collect_by_key(
        store.read("refused_changes"), "request_id", "reason"
    )
    assert rejection_reasons == {4: "unregistered", 5: "bad_json", 6: "unknown_kind"}


def test_large_registry_updates_preserve_duplicates_and_null_ids(
    folder_with, store_on, as_if_large
):
    def make_change_request(request_id: int, name: str | None, **fields) -> dict:
        return registration_request(
            request_id, "flow", PIPELINE_IDENTIFIERS | {"pipeline_name": name} | fields
        )

    names = ["", *(f"load{i}" for i in range(1, 30))]
    flows = [
        flow_registration(name, job_name="Old")
        for name in [*names, *names, None, None, "untouched"]
    ]
    changes = [
        make_change_request(i, name, job_name=None, estimated_duration=i)
        for i, name in enumerate(names)
    ]
    undated_request = make_change_request(
        40, "load1", job_name="Undated", is_tracking="N"
    ) | {"requested_at": None}
    unmatched_requests = [make_change_request(i, f"unknown{i}") for i in range(50, 70)]
    invalid_requests = [
        make_change_request(41, None),
        registration_request(42, None, PIPELINE_IDENTIFIERS),
        make_change_request(43, "load1") | {"payload": None},
    ]
    requests = [*changes, undated_request, *unmatched_requests, *invalid_requests] * 2
    job_with_same_key = job_registration("load1", workspace_id="fac", job_name="Old")
    store = store_on(
        folder_with(
            registration_requests=requests,
            flow_registry=flows,
            job_registry=[job_with_same_key],
        )
    )

    expected = [
        ("flow", name, None, "N" if i == 1 else "Y", i, i)
        for i, name in enumerate(names)
    ]
    unchanged_keys = [
        ("flow", None),
        ("flow", None),
        ("flow", "untouched"),
        ("job", "load1"),
    ]
    columns = (
        "platform",
        "job_id",
        "job_name",
        "is_tracking",
        "estimated_duration",
        "change_id",
    )
    for _ in range(2):
        updated_df = registration.update_registrations(
            store, store.read("registration_requests")
        )
        actual = Counter(map(tuple, updated_df.select(*columns).collect()))
        assert actual == Counter(
            expected * 2 + [(*key, "Old", "Y", None, None) for key in unchanged_keys]
        )
    expected_reasons = dict.fromkeys(range(50, 70), "unregistered") | {
        41: "missing_id",
        42: "unknown_kind",
        43: "bad_json",
    }
    assert (
        collect_by_key(store.read("refused_changes"), "request_id", "reason")
        == expected_reasons
    )
    assert (
        registration.update_registrations(
            store, store.read("registration_requests").limit(0)
        ).count()
        == 64
    )


def test_updates_to_empty_registries_are_rejected(folder_with, store_on, as_if_large):
    store = store_on(
        folder_with(
            registration_requests=[
                registration_request(1, "flow", PIPELINE_IDENTIFIERS)
            ]
        )
    )
    assert registration.update_registrations(
        store, store.read("registration_requests")
    ).isEmpty()
    assert collect_by_key(store.read("refused_changes"), "request_id", "reason") == {
        1: "unregistered"
    }


def test_import_maps_columns_and_job_types_and_drops_credentials(
    spark, folder_with, store_on, tmp_path
):
    job_types = {"007": "NOTEBOOK  ", "8": " notebook", "9": None, "10": None}
    source_store = store_on(
        folder_with(
            job_registry=[
                job_registration(job_id, job_type=job_type)
                for job_id, job_type in job_types.items()
            ]
        )
    )
    # The secret is a dummy value for this test.
    export_df = (
        source_store.read("job_registry")
        .withColumnRenamed("job_id", "JobId")
        .selectExpr("*", "'dummy' AS ClientSecret")
    )
    export_df.write.parquet(path := str(tmp_path / "export"))
    store = store_on(folder_with())
    for _ in range(2):
        loading.import_registries(
            store, {JOB: path}, {"JobId": "job_id"}, {"Notebook": JOB, "pipeline": FLOW}
        )
    assert collect_by_key(
        store.read("job_registry"), "job_id", "job_type"
    ) == job_types | {"007": JOB}
    assert (
        "ClientSecret"
        not in spark.read.parquet(*store.read("job_registry").inputFiles()).columns
    )
    expected_unmapped = [
        {"job_type": " notebook", "row_count": 1},
        {"job_type": None, "row_count": 2},
    ]
    assert_same_rows(
        collect_rows(store.read("unmapped_job_types").drop("platform")),
        expected_unmapped,
    )
