"""Test that intermediate results go to shared storage and cleanup deletes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stallbook.files import ManagedDirectory
from stallbook.scratch import CHECKPOINT_DIR_KEY, materialize, shared_folder, staged
from stallbook.session import run_concurrently


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
        for file in get_input_files(df)
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(5), spark) as df:
        files = get_input_files(df)
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert shared_folder(mock_session_without_checkpoint_dir("local[2]")).startswith(
        "file://"
    )


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_concurrent_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
