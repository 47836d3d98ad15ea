"""Test Python worker memory usage in stateful streaming."""

import gc

import pandas as pd

from waybill.session import session_setting
from waybill.sources.topics import read_archived_topic
from waybill.streaming import overdue
from waybill.streaming.runs import StreamRun


def test_orders_without_alerts_do_not_accumulate_in_worker_memory(
    spark, many_tasks, tmp_path, monkeypatch
):
    original_update = overdue._update
    frame_counts = []

    def update_with_memory_check(key, *args, **kwargs):
        if key[0] % 25 == 0:
            gc.collect()
            frame_counts.append(
                sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            )
            if (retained_count := frame_counts[-1] - frame_counts[0]) > 100:
                raise MemoryError(f"{retained_count} frames have piled up")
        return original_update(key, *args, **kwargs)

    # Synthetic pickup events; only order 0 is old enough to trigger an alert.
    ts_expr = "if(id = 0, '2025-03-01T11:15:00Z', '2025-03-01T12:00:00Z')"
    event_expr = f"struct(id AS order_id, 'K1' AS courier_id, 'picked_up' AS status, {ts_expr} AS ts)"
    spark.range(300, numPartitions=1).selectExpr(
        "id AS message_id",
        "timestamp '2025-03-01 12:00:00' AS publish_time",
        f"binary(to_json({event_expr})) AS payload",
    ).write.parquet(str(tmp_path / "topic"))
    messages_df = read_archived_topic(spark, str(tmp_path / "topic"))
    alerts_table = overdue.alerts_table(spark, str(tmp_path / "alerts"))
    monkeypatch.setattr(overdue, "_update", update_with_memory_check)
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        overdue.raise_alerts(
            messages_df, alerts_table, StreamRun.drain(str(tmp_path / "progress"))
        )
    assert [row.order_id for row in overdue.read_alerts(alerts_table).collect()] == [0]
    assert alerts_table.row_count() == 1
