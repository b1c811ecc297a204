from types import SimpleNamespace

import pytest

from riskloom.functions.frames import create_local_dataframe, aggregate_by
from riskloom.models.registry import Registry
from riskloom.plans import release
from riskloom.sources.storage import Location, get_checkpoint_dir
from riskloom.sources.upsert import UpsertTable
from tests.helpers import assert_same_rows, collect_rows, read_table_rows

SCHEMA = "key string, total bigint"


def session_stub(master, checkpoint_dir=None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_dir(session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert get_checkpoint_dir(session_stub("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub("yarn"))


def test_write_table_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "mine.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path / "raw")).write_table(spark.range(1))
    assert (tmp_path / "raw" / "mine.csv").read_text() == "kept"


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    (tmp_path / "first").write_text("1")
    before = location.fingerprint()
    assert location.fingerprint() == before
    (tmp_path / "second").write_text("1")
    assert location.fingerprint() != before


def test_upserts_are_atomic_idempotent_and_compacted_into_snapshots(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    table = UpsertTable(
        location,
        SCHEMA,
        lambda df: aggregate_by(df, ["key"], total="sum(total)"),
        loads_per_snapshot=2,
    )
    batch_df = create_local_dataframe(spark, [{"key": "k", "total": 1}], SCHEMA)
    assert table.read().isEmpty()
    table.upsert(0, batch_df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            1,
            batch_df.repartition(2).selectExpr(
                "key", "bigint(raise_error('stopped')) AS total"
            ),
        )
    assert table.read().first().total == 1
    for load_id in (1, 2, 1, 0, 3):
        table.upsert(load_id, batch_df)
    assert any(name.endswith("snapshot") for name in location.finished_tables())
    assert table.load_ids() == ["0", "1", "2", "3"]
    assert (table.read().first().total, table.read(before=2).first().total) == (4, 2)


@pytest.mark.parametrize(
    "run",
    [
        release.staging_gate,
        release.promote_staging_to_production,
        release.compare_and_promote,
    ],
)
def test_release_jobs_are_idempotent(spark, tiny_data, tmp_path, run):
    registry = Registry(Location(spark, str(tmp_path / "registry")))
    first_result = collect_rows(run(spark, tiny_data, str(tmp_path)))
    history = collect_rows(registry.history.read())
    stages = collect_rows(registry.stages.read())
    assert len({event["change_id"] for event in history}) == len(history)
    assert len(history) > len(read_table_rows(tiny_data, "registry_events"))
    # Simulate a crash between writing the history and updating the current stages.
    max(tmp_path.glob("registry/stages/*/_SUCCESS")).unlink()
    assert_same_rows(run(spark, tiny_data, str(tmp_path)), first_result)
    assert_same_rows(registry.history.read(), history)
    assert_same_rows(registry.stages.read(), stages)
    if run is release.promote_staging_to_production:
        expected_stages = {
            (row["model_name"], row["model_version"], row["stage_after"])
            for row in first_result
        }
        assert {
            (row["model_name"], row["model_version"], row["stage"]) for row in stages
        } == expected_stages


def test_load_from_empty_registry_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="Production"):
        Registry(Location(spark, str(tmp_path))).load("card-main")
