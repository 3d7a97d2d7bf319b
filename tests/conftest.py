import pytest

from hexmill.operators.running import GROUP_LIMIT_SETTING
from tests.support import get_data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole_groups", "groups_in_ranges"])
def any_group_size(request, configure):
    """Run a test twice: with each group in a single task, and with groups range-partitioned."""
    if request.param == "groups_in_ranges":
        configure(GROUP_LIMIT_SETTING, "6")
