"""Tests for the physical plans of high-volume queries."""

import re

import pytest

from skyledger.catalog import all_queries


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's physical plan as text."""

    def explain(name, mode="formatted"):
        all_queries()[name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("derive_columns", 0),
        ("distinct_rows", 1),
        ("file_audit", 1),
        ("daily_average", 2),
        ("rolling_temperature", 2),
        ("fog_episodes", 2),
        ("pressure_fall_warnings", 2),
        ("neighbour_temperature_check", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_cross_joins_or_python_udfs(
    plan_of, name, shuffles
):
    operators = extract_plan_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        node
        for node in operators
        if re.search("Cartesian|NestedLoop|Python|Arrow", node)
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("neighbour_temperature_check", "observations.parquet"),
        ("monthly_files_to_hottest_day", "curated"),
    ],
)
def test_job_scans_large_table_once(spark, small_dir, setting, name, table):
    setting("spark.sql.maxMetadataStringLength", "1000")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    first_execution_id = get_last_execution_id() + 1
    all_queries()[name](spark, small_dir).collect()
    scan_count = 0
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(index).desc() for index in range(nodes.size()))
        scan_count += sum(
            text.startswith("FileScan") and f"/{table}]" in text
            for text in descriptions
        )
    assert scan_count == 1


def test_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of("reporting_gaps"))
    scanned_columns = re.findall(r"(\w+):", schema)
    assert scanned_columns == [
        "forecast_site_code",
        "observation_time",
        "observation_date",
    ]


def test_station_hours_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("temperature_spikes")
    assert plan.index("partial_max(struct(received_at") < plan.index("hashpartitioning")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert (
        extract_plan_operators(plan_of("hottest_days_by_region")).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_each_string_column_is_trimmed_once(plan_of):
    assert plan_of("cast_columns").count("trim(") == 4


@pytest.mark.parametrize(
    "name", ["derive_columns", "distinct_rows", "validate_batches"]
)
def test_validation_codegen_stays_below_jit_method_size_limit(plan_of, setting, name):
    setting("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000
