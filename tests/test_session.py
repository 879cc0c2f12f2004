from types import SimpleNamespace

import pytest

from barsmith.session import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    get_shared_folder,
    shuffles_released,
)
from tests.builders import to_local_path


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_materialize_writes_checkpoint_to_shared_folder(spark):
    materialize(spark.range(1))
    checkpoint_dir = to_local_path(spark.sparkContext.getCheckpointDir())
    paths_before = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(5))
    assert checkpoint_dir.is_relative_to(to_local_path(get_shared_folder(spark)))
    assert set(checkpoint_dir.iterdir()) - paths_before and df.count() == 5


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first_context = shuffles_released(spark)
    second_context = shuffles_released(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
