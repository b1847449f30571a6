"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from starforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The tests run thousands of tiny jobs, which are faster with only the JVM's C1 compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def working_folder(tmp_path_factory):
    """Use a temporary working directory, since Spark and its embedded database write logs there."""
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("working"))
        yield


@pytest.fixture(scope="session")
def sample_dir(pytestconfig):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(
        pytestconfig.invocation_params.dir / os.environ["TEST_DATA_DIR"] / "sf0.001"
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
