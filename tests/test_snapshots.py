from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.jobs.expiry import expire_versions
from tallyhouse.sources.filesystem import ManagedFolder, read_text, write_text
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.snapshots import NotPublishedError
from tests.support import get_load_time, collect_sorted_rows


@pytest.fixture
def store(warehouse):
    return warehouse.store("things")


def test_writes_are_not_visible_until_commit(spark, store):
    with store.publishing() as draft:
        draft.write("a", spark.range(2))
        with pytest.raises(NotPublishedError):
            store.current()
    assert collect_sorted_rows(store.current().read("a")) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("ending", "leftovers"), [(RuntimeError, 0), (KeyboardInterrupt, 1)]
)
def test_failed_or_interrupted_write_preserves_current_snapshot(
    spark, store, ending, leftovers
):
    store.publish("a", spark.range(1))
    with pytest.raises(ending), store.publishing() as draft:
        draft.write("a", spark.range(5))
        raise ending
    assert store.current().read("a").count() == 1
    assert len(store.superseded()) == leftovers
    assert store.publish("a", spark.range(3)).count() == 3


def test_append_preserves_existing_rows_and_properties(spark, store):
    for start in (0, 10):
        with store.publishing(append=True) as draft:
            draft.write("a", spark.range(start, start + 1))
            draft.properties[str(start)] = True
    assert collect_sorted_rows(store.current().read("a")) == [(0,), (10,)]
    assert store.current().properties == {"0": True, "10": True}


def test_write_split_selects_columns_per_table(spark, store):
    source_df = spark.range(3).selectExpr("id", "id * 10 AS tens")
    columns_by_table = {"even": ["id"], "odd": ["tens", "id"], "none": ["tens"]}
    with store.publishing() as draft:
        draft.write_split(
            source_df, F.expr("IF(id % 2 = 0, 'even', 'odd')"), columns_by_table
        )
    rows_by_table = {
        name: collect_sorted_rows(df) for name, df in store.current().read_all().items()
    }
    assert rows_by_table == {"even": [(0,), (2,)], "odd": [(10, 1)], "none": []}


def test_write_split_avoids_sort_and_preserves_session_config(spark, store):
    original_conf = spark.conf.getAll
    target_table_expr = F.expr("IF(id % 2 = 0, 'even', 'odd')")
    columns_by_table = {"even": ["id"], "odd": ["id"]}
    with store.publishing() as draft:
        draft.write_split(spark.range(9), target_table_expr, columns_by_table)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf


def test_current_returns_latest_version(store):
    for version in range(1, 19):
        with store.publishing():
            pass
        assert store.current().version == version


@pytest.mark.parametrize(
    "name", ["raw", "staging/stg_orders", "streams/balances/tables"]
)
def test_expiry_removes_only_superseded_data_past_retention(spark, warehouse, name):
    store = warehouse.store(name)
    folders = []
    retention = timedelta(days=7)
    for day, append in [(0, False), (100, False), (101, True), (110, False)]:
        with store.publishing(append=append, at=get_load_time(day)) as draft:
            draft.write("a", spark.range(1))
        folders.append(draft.folder.path)
    Path(store.root, "data-foreign").mkdir()
    uncommitted_folder = ManagedFolder(spark, store.root, "data")

    def expire_as_of(day: float) -> set[str]:
        return {
            result.path
            for result in expire_versions(warehouse, retention, get_load_time(day))
            if result.removed
        }

    assert expire_as_of(107) == set()
    assert expire_as_of(109) == {folders[0]}
    assert store.version(3).read("a").count() == 2
    assert expire_as_of(999) == set(folders[1:3])
    assert expire_as_of(999) == set()
    assert set(store.superseded()) == {
        f"{store.root}/data-foreign",
        uncommitted_folder.path,
    }
    assert store.current().read("a").count() == 1


def test_expiry_lists_but_does_not_delete_folders_from_other_processes(
    spark, warehouse, monkeypatch, capsys
):
    for _ in range(2):
        warehouse.publish("a", spark.range(1))
    monkeypatch.setattr(ManagedFolder, "_made", {})
    assert main(["expire", warehouse.root, "0"], spark) == 0
    status, _, path = capsys.readouterr().out.split()
    assert (status, [path]) == ("due", warehouse.store("a").superseded())


def test_second_concurrent_writer_to_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.publishing() as stale_draft:
        stale_draft.write("a", spark.range(5))
        store.publish("a", spark.range(1))
    assert store.current().read("a").count() == 1


def test_write_text_overwrites_only_with_replace_and_rejects_directories(
    spark, tmp_path
):
    path = str(tmp_path / "deep" / "note.md")
    write_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        write_text(spark, path, "second")
    write_text(spark, path, "thîrd", replace=True)
    with pytest.raises(Exception, match="director"):
        write_text(spark, str(tmp_path / "deep"), "fourth", replace=True)
    assert read_text(spark, path) == Path(path).read_text(encoding="utf-8") == "thîrd"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (input_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in input_file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
