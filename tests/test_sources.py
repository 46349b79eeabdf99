from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopledger import open_tables
from hopledger.jobs import (
    load_master_data,
    publish_price_list,
    table_counts,
    upsert_stock_receipts,
)
from hopledger.session import run_concurrently
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import (
    OutputConflictError,
    publishing,
    read_published,
    list_releases,
)
from hopledger.sources.scratch import (
    CHECKPOINT_SETTING,
    RollingTable,
    shared_folder,
    stage,
    stage_result,
    temporary_tables,
)
from hopledger.sources.tables import SchemaMismatchError
from tests.support.datasets import collect_sorted, collect_rows


@pytest.mark.parametrize("job", [table_counts, load_master_data])
@pytest.mark.parametrize(
    "damage",
    [
        lambda table: table.drop_columns("phone"),
        lambda table: table.append_column("surprise", pa.array([1])),
        lambda table: table.set_column(0, "employee_id", pa.array(["1"])),
    ],
)
def test_schema_mismatch_fails_job(spark, dataset, job, damage):
    data = dataset(employee=[{}])
    pq.write_table(
        damage(pq.read_table(data / "employee.parquet")), data / "employee.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="employee"):
        job(spark, data)


def test_uncommitted_release_is_not_visible(spark, out):
    with publishing(spark, out, job="count") as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), publishing(
        spark, out, job="count"
    ) as release:
        release.write("numbers", spark.range(2))
        raise InterruptedError
    assert read_published(spark, out, "numbers").count() == 1

    with publishing(spark, out, job="count") as release:
        release.write("numbers", spark.range(3))
    assert read_published(spark, out, "numbers").count() == 3
    assert [Path(release.folder).name for release in list_releases(spark, out)] == [
        "release-00000001",
        "release-00000003",
    ]


def test_rerun_supersedes_output_and_incremental_run_extends_it(spark, dataset, out):
    data = dataset(employee=[{}])

    def add_employee(source, employee_id):
        tables = open_tables(spark, source)
        new_employee_df = (
            tables["employee"].filter("employee_id = 1").replace(1, employee_id)
        )
        tables.publish(out, {"added_employee": new_employee_df}, job="add_employee")
        return [
            stored_id
            for (stored_id,) in collect_sorted(
                open_tables(spark, [data, out, out])["employee"], "employee_id"
            )
        ]

    assert add_employee(data, 2) == [1, 2]
    assert add_employee(data, 3) == [1, 3]
    assert add_employee([data, out], 4) == [1, 3, 4]


def test_store_upserts_and_appends_across_compactions(spark, out):
    keyed_table = StoredTable("keyed", "key long, step long", key=("key",))
    log_table = StoredTable("log", "key long, step long")
    assert IncrementalStore(spark, out).read(keyed_table).isEmpty()
    for step, keys in enumerate([[1, 2], [2], [3], [1, 1]]):
        changes_df = spark.createDataFrame(
            [(key, step) for key in keys], keyed_table.columns
        )
        IncrementalStore(spark, out, merge_width=2).commit(
            {keyed_table: changes_df, log_table: changes_df}, step=step
        )
    store = IncrementalStore(spark, out)
    assert collect_sorted(store.read(keyed_table), "key", "step") == [
        (1, 3),
        (1, 3),
        (2, 1),
        (3, 2),
    ]
    assert collect_rows(
        store.read(keyed_table, among=spark.range(2, 3).toDF("key"))
    ) == [(2, 1)]
    assert store.read(log_table).count() == 6 and store.notes["step"] == 3


def test_job_cannot_supersede_output_of_another_job(spark, dataset, out):
    data = dataset(
        beer=[{}],
        request_log=[dict(kind="move", warehouse_id=1, beer_id=1, quantity=5)],
    )
    upsert_stock_receipts(spark, data, out)
    with pytest.raises(OutputConflictError, match="upsert_stock_receipts"):
        publish_price_list(spark, data, out)
    publish_price_list(spark, [data, out], out)
    with pytest.raises(OutputConflictError, match="publish_price_list"):
        upsert_stock_receipts(spark, data, out)
    assert collect_rows(open_tables(spark, [data, out])["warehouse_stock"]) == [
        (1, 1, 5)
    ]


def test_compaction_limits_number_of_files_read(spark, out):
    log_table = StoredTable("log", "id long")
    store = IncrementalStore(spark, out)
    file_counts = []
    for step in range(16):
        store.commit({log_table: spark.range(step, step + 1, numPartitions=1)})
        file_counts.append(len(store.read(log_table).inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1]
    assert collect_sorted(store.read(log_table), "id") == [
        (step,) for step in range(16)
    ]


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert stage_result(spark, build).count() == 2
    assert not any(
        Path(urlparse(path).path).exists() for path in intermediate_dfs[0].inputFiles()
    )


def test_rolling_table_keeps_only_latest_version(spark):
    state = RollingTable()
    first_version_df = state.replace(spark.range(3))
    assert collect_sorted(
        state.replace(first_version_df.selectExpr("id + 1 AS id")), "id"
    ) == [(1,), (2,), (3,)]
    assert not any(
        Path(urlparse(path).path).exists() for path in first_version_df.inputFiles()
    )


def test_stage_writes_to_configured_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_temporary_tables_deletes_only_tables_staged_in_context(spark):
    outer_df = stage(spark.range(3))
    with temporary_tables(spark):
        staged_paths = [
            urlparse(path).path
            for df in run_concurrently(spark, stage, [outer_df, outer_df])
            for path in df.inputFiles()
        ]
    assert staged_paths and not any(Path(path).exists() for path in staged_paths)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_directory_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
