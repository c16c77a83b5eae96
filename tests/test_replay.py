"""Test that a backfill writes every row unchanged to compactly encoded files."""

from functools import partial

from barlake import Layout
from barlake.incremental.silver import MergedSilver
from barlake.incremental.views import PriceAlerts
from barlake.streaming.follow import follow_bronze
from barlake.streaming.replay import replay
from tests.builders import DAY, make_bar_series
from tests.support import rows, get_column_size_bytes


def test_alert_backfill_writes_all_rows_compactly(spark, tmp_path):
    raw_df = make_bar_series(
        spark, {"AAA": [100] * 3000 + [150] * 2000}, DAY / 288
    ).coalesce(1)
    silver = MergedSilver(spark, str(tmp_path / "bars"), "5m", Layout(1, "year"))
    alerts = PriceAlerts(silver, str(tmp_path))
    landing_dir = tmp_path / "landing"
    replay(
        raw_df,
        str(tmp_path),
        partial(follow_bronze, store=silver, views=[alerts]),
        ["ticker"],
        1,
    )
    assert rows(alerts.table.read(), "close", "previous_close") == [(150, 100)]
    assert rows(spark.read.parquet(f"{landing_dir}/*")) == rows(raw_df)
    assert (
        get_column_size_bytes(landing_dir, "date")
        + get_column_size_bytes(landing_dir, "row_pos")
        < raw_df.count()
    )
