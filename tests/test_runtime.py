"""Tests for the scratch space, storage and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.runtime import storage
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tallymill.runtime.session import overridden


def test_materialize_writes_to_session_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_missing_checkpoint_folder_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_folder(spark),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert Path(unscoped_folder).is_dir()


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, lambda: "second") == [
        2,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_create_text_file_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    storage.create_text_file(spark, path, "première")
    with pytest.raises(FileExistsError):
        storage.create_text_file(spark, path, "second")
    assert storage.read_text(spark, path) == "première"


def test_overridden_config_is_restored_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.tallymill.example"
    original_value = spark.conf.get(existing_key)
    with overridden(spark, {existing_key: "3", unset_key: "x"}):
        assert spark.conf.get(existing_key) == "3"
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
