import os

import pyarrow.parquet as pq
import pytest
from awkward_rows import write_edge_case_tables
from support import make_arrow_table, collect_sorted_tuples

from skyledger.session import build_session
from skyledger.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small dataset with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def region_countries(spark):
    return spark.sql(
        "VALUES ('Westrow', 'Westrow'), ('Isle of Man', 'Isle of Man') AS lookup(region, country)"
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given reports and tables; return sorted rows rounded to six decimals."""

    def run_query(query, reports=(), **tables):
        tables["observations"] = [tuple(row.values()) for row in reports]
        tables["region_countries"] = [("Westrow", "Westland"), ("Kelder", "Westland")]
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, ())),
                tmp_path / f"{name}.parquet",
            )
        rows = collect_sorted_tuples(query(spark, str(tmp_path)))
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)
