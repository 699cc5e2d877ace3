"""Tests for table storage, upserts and the delivery log."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from guestlist.session import ROWS_PER_TASK, overridden, shared_checkpoint_dir
from guestlist.storage import files
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import DeliveryLog
from guestlist.storage.tables import (
    DeliveryTable,
    LookbackTable,
    open_table,
    replace_table,
)
from guestlist.storage.workspace import Workspace
from tests.comparing import assert_same_rows


def make_sequence_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).toDF("seq")


def values(df):
    return sorted(row[0] for row in df.collect())


def get_scanned_delivery_ids(table):
    return {Path(file).parent.name.split(".")[1] for file in table.read().inputFiles()}


def test_workspace_rejects_database_registered_to_another_root(
    spark, workspace, tmp_path
):
    assert Workspace.open(spark, workspace.root, workspace.database) == workspace
    with pytest.raises(ValueError, match="belongs to"):
        Workspace.open(spark, str(tmp_path / "elsewhere"), workspace.database)


def test_scratch_workspace_uses_shared_checkpoint_dir(spark, tmp_path):
    shared_checkpoint_dir(spark)
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Workspace.scratch(spark).root.startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_replace_table_removes_stale_rows_and_preserves_data_on_failure(
    spark, workspace, partition_by
):
    replace_table(
        workspace,
        "days",
        make_sequence_df(spark, 0, 2).selectExpr("seq", "seq AS day"),
        partition_by,
    )
    replace_table(
        workspace,
        "days",
        make_sequence_df(spark, 5, 6).selectExpr("seq", "seq AS day"),
        partition_by,
    )
    failing_df = make_sequence_df(spark, 7, 8).selectExpr(
        "bigint(raise_error('no luck')) AS seq", "seq AS day"
    )
    with pytest.raises(PySparkException, match="no luck"):
        replace_table(workspace, "days", failing_df, partition_by)
    assert values(workspace.read("days")) == [5]


def test_open_table_recovers_latest_data_with_empty_catalog(spark, workspace):
    assert open_table(workspace, "latest", "seq bigint").isEmpty()
    replace_table(workspace, "latest", make_sequence_df(spark, 5, 6))
    reopened = Workspace.open(spark, workspace.root, f"{workspace.database}_again")
    assert values(open_table(reopened, "latest", "seq bigint")) == [5]


def test_retry_overwrites_only_its_own_delivery(spark, workspace):
    table = DeliveryTable(workspace, "log", "seq bigint").register()
    table.append(make_sequence_df(spark, 0, 2), 1)
    table.append(make_sequence_df(spark, 2, 9), 2)
    assert workspace.read("log").count() == 9
    table.append(make_sequence_df(spark, 0, 0), 2)
    assert values(table.read()) == values(workspace.read("log")) == [0, 1]


def test_write_without_success_marker_is_ignored(spark, workspace):
    table = DeliveryTable(workspace, "log", "seq bigint")
    table.append(make_sequence_df(spark, 0, 1), 1, clock=-5)
    table.append(make_sequence_df(spark, 1, 2), 2, clock=7)
    Path(table.deliveries[2].path.removeprefix("file:"), "_SUCCESS").unlink()
    reopened = DeliveryTable(workspace, "log", "seq bigint").register()
    assert [delivery.labels["clock"] for delivery in reopened.deliveries.values()] == [
        -5
    ]
    reopened.append(make_sequence_df(spark, 2, 3), 2, clock=7)
    assert values(workspace.read("log")) == [0, 2]


def test_lookback_reads_only_recent_deliveries(spark, workspace):
    table = LookbackTable(workspace, "recent", "seq bigint")
    for delivery in (1, 2, 3):
        table.append(
            make_sequence_df(spark, delivery, delivery + 1),
            delivery,
            last_arrival_ms=100 * delivery,
        )
    assert values(table.since(200, before=3)) == [2]
    assert table.open_from_ms(before=4, period_ms=60, settle_ms=10) == 240


@pytest.mark.usefixtures("small_limits")
def test_keyed_table_writes_are_idempotent_across_snapshots(spark, workspace):
    table = KeyedTable(
        workspace,
        "totals",
        "name string, total bigint",
        {"total": "sum(total)"},
        "name",
    ).register()
    changes = spark.sql("VALUES ('a', 1), ('a', 1), (NULL, 10)").toDF("name", "total")
    table.seed(changes)
    for delivery in (1, 2, 3, 3, 4, 5):
        table.upsert(changes, delivery)
    table.seed(changes.limit(0))
    assert_same_rows(workspace.read("totals"), [("a", 12), (None, 60)])
    assert_same_rows(
        table.lookup(changes.where("name IS NULL").select("name"), before=5),
        [(None, 50)],
    )
    assert get_scanned_delivery_ids(table) == {"delivery=4", "delivery=5"}


@pytest.mark.usefixtures("small_limits")
def test_small_upserts_do_not_rewrite_large_keyed_table(spark, workspace):
    def reopen():
        return KeyedTable(
            workspace, "totals", "seq bigint, total bigint", {"total": "sum(total)"}
        ).register()

    reopen().seed(make_sequence_df(spark, 0, 20_000).selectExpr("seq", "1 AS total"))
    for delivery in range(1, 6):
        reopen().upsert(
            make_sequence_df(spark, 0, 2).selectExpr("seq", "1 AS total"), delivery
        )
    assert get_scanned_delivery_ids(reopen()) == {
        "delivery=0",
        "delivery=4",
        "delivery=5",
    }
    assert_same_rows(
        workspace.read("totals").groupBy("total").count(), [(1, 19_998), (6, 2)]
    )


@pytest.mark.parametrize(
    ("limit", "is_passed_on"),
    [("4", True), ("3", False)],
    ids=["few changes", "many changes"],
)
def test_read_shuffles_only_updated_keys_when_delta_is_small(
    spark, workspace, capsys, limit, is_passed_on
):
    table = KeyedTable(
        workspace,
        "totals",
        "seq bigint, total bigint",
        {"total": "sum(total)"},
        lookup_by="seq",
    )
    table.seed(
        make_sequence_df(spark, 0, 5_000).selectExpr(
            "nullif(seq, 0) AS seq", "1 AS total"
        ),
        is_merged=True,
    )
    table.upsert(
        spark.sql("VALUES (7, 1), (7, 1), (NULL, 10), (-1, 5)")
        .toDF("seq", "total")
        .coalesce(1),
        1,
    )
    initial_totals = dict.fromkeys([None, *range(1, 5_000)], 1)
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: limit}
    ):
        table.read().explain()
        assert_same_rows(
            table.read(), (initial_totals | {7: 3, None: 11, -1: 5}).items()
        )
        assert_same_rows(table.read(before=1), initial_totals.items())
    assert ("LeftAnti, BuildRight" in capsys.readouterr().out) == is_passed_on


def test_delivery_log_delivers_out_of_order_rows_exactly_once(spark, workspace):
    deliveries = []
    for start, end in [(4, 6), (0, 2), (4, 6), (0, 0), (1, 7)]:
        DeliveryLog(workspace, "job").deliver(
            make_sequence_df(spark, start, end),
            lambda delivery: deliveries.append(
                (delivery.number, values(delivery.rows))
            ),
        )
    assert deliveries == [(1, [4, 5]), (2, [0, 1]), (3, [2, 3, 6])]


def test_delivery_log_prunes_reads_by_seq_when_time_ranges_overlap(
    spark, workspace, monkeypatch
):
    read = DeliveryTable.read_deliveries
    read_calls = []
    delivered = []
    monkeypatch.setattr(
        DeliveryTable,
        "read_deliveries",
        lambda table, ids: read_calls.append(ids) or read(table, ids),
    )
    for start, end in [(-3, 0), (0, 3), (2, 5)]:
        log = DeliveryLog(workspace, "job", clock="0")
        log.deliver(
            make_sequence_df(spark, start, end),
            lambda delivery: delivered.append(values(delivery.rows)),
        )
    assert delivered == [[-3, -2, -1], [0, 1, 2], [3, 4]]
    assert read_calls == [[2]]


def test_delivery_log_keeps_nulls_and_duplicates_within_delivery(spark, workspace):
    delivered = []
    for seqs in ([None], [None, 1, 1], [], [None, 1, 2], [None]):
        df = spark.createDataFrame(zip(seqs), "seq bigint")
        DeliveryLog(workspace, "job", clock="0").deliver(
            df, lambda delivery: delivered.extend(delivery.rows.collect())
        )
    assert_same_rows(delivered, zip([None, None, 1, 1, None, 2, None]))


@pytest.mark.usefixtures("small_limits")
def test_log_entry_without_max_seq_still_deduplicates_after_compaction(
    spark, workspace
):
    def deliver(start, end):
        DeliveryLog(workspace, "job", clock="0").deliver(
            make_sequence_df(spark, start, end), lambda _: None
        )

    deliver(0, 1)
    DeliveryTable(workspace, "job_receipts", "seq bigint").append(
        make_sequence_df(spark, 90, 91), 2, earliest=0, latest=0
    )
    for start in range(1, 6):
        deliver(start, start + 1)
    assert 2 not in DeliveryTable(workspace, "job_receipts", "seq bigint").deliveries
    deliver(90, 92)
    assert values(DeliveryLog(workspace, "job").read()) == [0, 1, 2, 3, 4, 5, 90, 91]


@pytest.mark.parametrize(
    ("keys", "evidence"),
    [
        (3, "PushedFilters: [In(key_hash"),
        (600, "BroadcastHashJoin [key_hash"),
        (1500, "SortMergeJoin"),
    ],
    ids=["pruned", "broadcast", "shuffled"],
)
def test_only_large_lookups_shuffle_stored_state(
    spark, workspace, capsys, keys, evidence
):
    table = KeyedTable(
        workspace,
        "totals",
        "seq bigint, total bigint",
        {"total": "sum(total)"},
        lookup_by="seq",
    )
    table.seed(make_sequence_df(spark, 0, 5_000).selectExpr("seq", "1 AS total"))
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "1000"}
    ):
        result = table.lookup(make_sequence_df(spark, 0, keys))
        result.explain()
        assert values(result) == list(range(keys))
    assert evidence in capsys.readouterr().out


@pytest.mark.usefixtures("small_limits")
def test_startup_lists_only_compacted_data_and_last_two_era_partitions(
    spark, workspace, monkeypatch
):
    table = DeliveryTable(workspace, "log", "seq bigint").register()
    for delivery in (1, 2, 3, 4, 5, 6, 6, 7):
        table.append(
            make_sequence_df(spark, delivery, delivery + 1),
            delivery,
            earliest=delivery,
            latest=delivery,
        )
    assert values(workspace.read("log")) == list(range(1, 8))

    listed_dirs, find = set(), files.find
    monkeypatch.setattr(
        files, "find", lambda *args: listed_dirs.add(Path(args[1]).name) or find(*args)
    )
    reopened = DeliveryTable(workspace, "log", "seq bigint").register()
    assert listed_dirs == {"log", "rollups", "era=4", "era=6"}
    assert reopened.deliveries[3].labels.items() >= {"earliest": 2, "latest": 3}.items()
    assert values(reopened.read()) == values(workspace.read("log")) == list(range(1, 8))
    assert spark.sql(f"SHOW PARTITIONS {reopened.name}").count() == 6
    assert (
        len(list(Path(workspace.root.removeprefix("file:")).glob("log/**/_SUCCESS")))
        == 10
    )


@pytest.mark.usefixtures("small_limits")
def test_failure_after_compaction_causes_no_data_loss_or_duplicates(spark, workspace):
    for delivery in range(1, 7):
        if delivery % 2 == 0:
            with pytest.raises(PySparkException):
                DeliveryTable(workspace, "log", "seq bigint").append(
                    spark.sql("SELECT array() AS seq"), delivery
                )
        DeliveryTable(workspace, "log", "seq bigint").append(
            make_sequence_df(spark, delivery, delivery + 1), delivery
        )
    assert values(DeliveryTable(workspace, "log", "seq bigint").read()) == list(
        range(1, 7)
    )


def test_move_partitions_handles_many_directories_and_merges_with_existing(
    spark, tmp_path
):
    for folder in [
        *(f"staged/folder=batch-{number}" for number in range(2_000)),
        "archive/batch-7",
    ]:
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / f"part-{folder[0]}").touch()
    for _ in range(2):
        files.move_partitions(
            spark, str(tmp_path / "staged"), str(tmp_path / "archive")
        )
    assert len(list(tmp_path.glob("archive/batch-*/part-*"))) == 2_001


@pytest.mark.parametrize(("text_bytes", "partitions"), [(10, 1), (40_000, 3)])
def test_small_delivery_partition_count_depends_on_row_size(
    spark, workspace, text_bytes, partitions
):
    df = spark.range(1_000, numPartitions=8).selectExpr(
        "id AS seq", f"repeat('x', {text_bytes}) AS text"
    )
    counts = []
    DeliveryLog(workspace, "job").deliver(
        df, lambda delivery: counts.append(delivery.rows.rdd.getNumPartitions())
    )
    assert counts == [partitions]
