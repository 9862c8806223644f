"""Shared test fixtures: one Spark session and one small, deliberately messy dataset."""

import os
from pathlib import Path

import pytest

from edgewise.session import create_session
from tests import made_up
from tests.naive.archive import NaiveArchive
from tests.naive.biobank import NaiveBiobank
from tests.naive.findings import NaiveFindings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone far from UTC to expose dates mistakenly computed in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    return create_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("tables"), **made_up.make_all_tables()
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def naive_archive(data_dir):
    return NaiveArchive(data_dir)


@pytest.fixture(scope="session")
def naive_bank(data_dir):
    return NaiveBiobank(data_dir)


@pytest.fixture(scope="session")
def naive_findings(data_dir):
    return NaiveFindings(data_dir)


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` at a Hadoop ViewFs path that does not exist on the local file system."""
    mount_table = tmp_path.name.replace("_", "-")
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./made-up-mount"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/made-up-mount"
    spark.conf.unset(link_key)
