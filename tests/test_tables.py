from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit, raise_error

from barsmith.jobs.loading import LoadReport, upsert_rows
from barsmith.operators.skew import BROADCAST_SETTING
from barsmith.schemas import BAR_KEY
from barsmith.sources import layouts
from barsmith.sources.tables import (
    Table,
    choose_partition_period,
    read_table,
    resolve_table_folder,
)
from tests.builders import (
    Stopped,
    parse_utc,
    make_bars_df,
    list_data_files,
    to_local_path,
    stop,
)
from tests.compare import assert_same_rows

STORED = [
    ("A", parse_utc("2023-12-29"), 9.0, 10.0, 90.0),
    ("A", parse_utc("2024-01-02 06:00"), 10.0, 11.0, 100.0),
    ("A", parse_utc("2024-01-03 06:00"), 11.0, 12.0, 110.0),
]
BATCH = [
    ("A", parse_utc("2024-01-03 05:00"), 20.0, 21.0, 200.0),
    ("A", parse_utc("2024-01-03 07:00"), 22.0, None, 220.0),
    ("A", parse_utc("2024-01-04 06:00"), 23.0, 24.0, 230.0),
    ("B", parse_utc("2024-01-03 06:00"), 50.0, 49.0, 500.0),
    (None, parse_utc("2024-01-03 06:00"), 1.0, 1.0, 1.0),
]
MERGED = [
    *STORED[:2],
    ("A", parse_utc("2024-01-03"), 22.0, None, 220.0),
    ("A", parse_utc("2024-01-04"), 23.0, 24.0, 230.0),
    ("B", parse_utc("2024-01-03"), 50.0, 49.0, 500.0),
]


@pytest.fixture
def table(spark, work) -> Table:
    bars_table = layouts.BARS.open(spark, f"{work.namespace}.bars", "month")
    bars_table.seed(make_bars_df(spark, STORED))
    return bars_table


@pytest.fixture
def shuffled_writes(monkeypatch, capsys) -> list[bool]:
    """Record whether the plan of each subsequent Parquet write includes a shuffle."""
    shuffle_flags = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        writer._df.explain()
        shuffle_flags.append("Exchange hashpartitioning" in capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return shuffle_flags


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    december_files = {
        path for path in list_data_files(table) if "2023-12" in path.parent.name
    }
    for _ in range(2):
        assert upsert_rows(make_bars_df(spark, BATCH), table) == LoadReport(5, 1, 3, 5)
        assert_same_rows(read_table(spark, table.name), MERGED)
        assert_same_rows(spark.table(table.name).select(table.columns), MERGED)
    assert december_files and december_files < list_data_files(table)
    assert not list(
        to_local_path(resolve_table_folder(spark, table.name)).glob("copy_*")
    )


def test_insert_only_partitions_are_not_rewritten(spark, table):
    new_rows = [
        ("B", parse_utc("2023-12-29"), 1.0, 2.0, 3.0),
        ("B", parse_utc("2024-01-02"), 2.0, 3.0, 4.0),
    ]
    files_before = list_data_files(table)
    upsert_rows(make_bars_df(spark, new_rows), table)
    assert files_before < list_data_files(table)
    assert_same_rows(table.read(), STORED + new_rows)


def test_upsert_retry_recovers_from_failure_between_rewrite_and_append(
    spark, table, monkeypatch
):
    december_row = ("B", parse_utc("2023-12-29"), 1.0, 2.0, 3.0)
    batch_df = make_bars_df(spark, [*BATCH, december_row])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "append", stop)
        upsert_rows(batch_df, table)
    upsert_rows(batch_df, table)
    assert_same_rows(table.read(), [*MERGED, december_row])


def test_orphaned_files_from_interrupted_append_are_not_committed(spark, table):
    new_rows = [("B", parse_utc("2024-01-02"), 2.0, 3.0, 4.0)]
    orphaned_task_dir = (
        f"{resolve_table_folder(spark, table.name)}/data/_temporary/0/task_0"
    )
    make_bars_df(spark, new_rows).write.parquet(
        f"{orphaned_task_dir}/period=2024-01-01"
    )
    upsert_rows(make_bars_df(spark, new_rows), table)
    assert_same_rows(table.read(), STORED + new_rows)


def test_batch_without_valid_rows_and_repeated_seed_are_noops(spark, table):
    files_before = list_data_files(table)
    assert upsert_rows(make_bars_df(spark, BATCH[-1:]), table) == LoadReport(1, 1, 0, 3)
    table.seed(make_bars_df(spark, BATCH))
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("reopened", [True, False])
def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, table, monkeypatch, reopened
):
    def truncate_january_and_fail(*_):
        january_dir = table._period_folder(date(2024, 1, 1))
        make_bars_df(spark, []).write.mode("overwrite").parquet(january_dir)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "_write", truncate_january_and_fail)
        upsert_rows(make_bars_df(spark, BATCH), table)
    assert (
        spark.read.parquet(f"{resolve_table_folder(spark, table.name)}/data").count()
        == 1
    )
    with pytest.raises(RuntimeError, match="being rewritten"):
        read_table(spark, table.name)
    writable_table = layouts.BARS.open(spark, table.name) if reopened else table
    assert_same_rows(writable_table.read(), MERGED)


def test_failed_replace_preserves_existing_data(spark, table):
    failing_df = table.read().withColumn("close", raise_error("made up for this test"))
    with pytest.raises(Exception, match="made up for this test"):
        table.replace(failing_df)
    table.replace(table.read().where("close > 10"))
    assert_same_rows(read_table(spark, table.name), STORED[1:])


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(make_bars_df(spark, STORED[:1]), BAR_KEY, deleted=lit(True))
    assert_same_rows(table.read(), STORED[1:])


def test_writes_update_catalog_and_row_count_without_repair_table(
    spark, table, monkeypatch
):
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    assert table.count() == 3
    table.append(
        make_bars_df(
            spark, [("A", parse_utc("2024-03-01"), 1.0, 1.0, 1.0), ("A", None, 1, 1, 1)]
        )
    )
    assert table.count() == spark.table(table.name).count() == 5
    assert not any("REPAIR" in query or "2023-12" in query for query in statements)
    table.upsert(make_bars_df(spark, STORED[:1]), BAR_KEY, deleted=lit(True))
    assert table.count() == spark.table(table.name).count() == 4
    table.replace(make_bars_df(spark, STORED[1:2]))
    assert table.count() == original_sql(f"SHOW PARTITIONS {table.name}").count() == 1


def test_table_can_be_read_and_reopened_after_catalog_entry_is_dropped(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(read_table(spark, table.name), STORED)
    assert layouts.BARS.open(spark, table.name, "day").period == "month"
    assert spark.table(table.name).count() == len(STORED)


def test_append_unseen_skips_existing_and_duplicate_rows(spark, table):
    batch_df = make_bars_df(spark, [STORED[0], BATCH[1], BATCH[1]])
    assert [table.append_unseen(batch_df) for _ in range(2)] == [1, 0]
    assert_same_rows(table.read(), [*STORED, BATCH[1]])


def test_open_rejects_foreign_table_layout_mismatch_and_invalid_name(
    spark, work, table
):
    make_bars_df(spark, STORED).write.saveAsTable(f"{work.namespace}.theirs")
    with pytest.raises(ValueError, match="created elsewhere"):
        layouts.BARS.open(spark, f"{work.namespace}.theirs")
    with pytest.raises(ValueError, match="has the layout"):
        layouts.PREDICTIONS.open(spark, table.name)
    with pytest.raises(ValueError, match="is named"):
        layouts.BARS.open(spark, "../bars")


def test_upsert_rejects_null_timestamps(spark, table):
    null_timestamp_df = make_bars_df(spark, STORED).withColumn(
        "timestamp", lit(None).cast("timestamp")
    )
    with pytest.raises(ValueError, match="without a timestamp"):
        table.upsert(null_timestamp_df, ["ticker"])


def test_larger_tables_use_finer_partition_granularity():
    assert [
        choose_partition_period(size) for size in (10**6, 10**11, 10**14)
    ] == ["year", "month", "day"]


@pytest.mark.parametrize(("n_months", "is_shuffled"), [(2, False), (13, True)])
def test_large_rewrite_shuffles_only_when_writing_many_partitions(
    spark, table, tiny_tasks, shuffled_writes, n_months, is_shuffled
):
    rows = [
        ("A", parse_utc(f"{2000 + year}-05-02"), 1.0, 2.0, 3.0)
        for year in range(n_months)
    ]
    table.replace(make_bars_df(spark, rows))
    assert shuffled_writes == [False, is_shuffled]
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize("time_column", ["day", None])
def test_large_upsert_does_not_shuffle_unchanged_rows(
    spark, work, shuffled_writes, time_column
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 100_000)
    table = Table(
        session, f"{work.namespace}.counts", "id bigint, day date, n int", time_column
    )
    df = session.range(0, 80_000, 1, 1).selectExpr(
        "id", "date'2024-01-02' AS day", "0 AS n"
    )
    table.seed(df.where("id < 70000"))
    shuffled_writes.clear()
    upsert_predicate = "(id % 3 = 0 AND id < 40000 OR id >= 70000)"
    table.upsert(df.where(upsert_predicate).withColumn("n", lit(1)), ["id"])
    assert not shuffled_writes[0]
    expected_df = df.withColumn("n", expr(f"int({upsert_predicate})"))
    assert table.count() == 80_000 and expected_df.exceptAll(table.read()).isEmpty()
