"""Test what each refresh stage overwrites, preserves and reports."""

import math
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from barlake import STAGES, ClientProvider, refresh
from barlake.cli import main
from barlake.operators.tickers import to_ticker_df
from barlake.plans import dashboard
from barlake.plans.gold import build_gold, publish_gold, write_enriched_prices
from barlake.plans.ingest import import_snapshots
from barlake.plans.silver import build_silver
from barlake.plans.withdrawal import withdraw_snapshots
from barlake.sources.lake import ENRICHED_PRICES, GOLD_DATASETS, TOP_PERFORMERS
from barlake.sources.scratch import create_empty_df
from barlake.sources.switched import BlueGreenDataset
from tests.builders import at, bronze, copy, make_bar_series
from tests.support import assert_same_rows, rows, settings, list_data_files


def test_silver_overwrites_only_requested_tickers(spark, lake, caplog):
    closes = {name: [1.0] for name in ("NEW", "SPOILT", "UNLISTED", "VANISHED")}
    build_silver(
        lake, "1d", make_bar_series(spark, closes), to_ticker_df(spark, list(closes))
    )

    raw_df = make_bar_series(
        spark, {"NEW": [2.0, 3.0], "SPOILT": [math.nan], "UNLISTED": [9.0]}
    )
    tickers_df = to_ticker_df(spark, ["NEW", "SPOILT", "VANISHED"])
    for _ in range(2):
        result = build_silver(
            lake, "1d", raw_df.withColumn("Adj Close", lit(0.5)), tickers_df
        )
        assert rows(
            result.datasets["1d"], "ticker", "close", "daily_return", "adj_close"
        ) == [
            ("NEW", 2, None, 0.5),
            ("NEW", 3, 0.5, 0.5),
            ("UNLISTED", 1, None, None),
            ("VANISHED", 1, None, None),
        ]
    assert rows(result.skipped) == [
        ("bronze_to_silver", "VANISHED", None, "no_bronze", None)
    ]
    assert "bronze_to_silver skipped 1" in caplog.text


def test_gold_is_unchanged_when_no_requested_ticker_has_silver_data(
    spark, lake, caplog
):
    tickers_df = to_ticker_df(spark, ["AAA", "BBB"])
    assert build_gold(lake, "1d", tickers_df).datasets == {}
    assert not Path(lake.gold_path).exists()

    build_silver(lake, "1d", make_bar_series(spark, {"AAA": [1, 2]}), tickers_df)
    result = build_gold(lake, "1d", tickers_df)
    assert rows(result.skipped, "ticker", "cause") == [("BBB", "no_silver")]
    for name, schema in GOLD_DATASETS.items():
        assert result.datasets[name].dtypes == create_empty_df(spark, schema).dtypes

    files_before = list_data_files(lake.gold_path)
    assert build_gold(lake, "1d", to_ticker_df(spark, ["BBB"])).datasets == {}
    assert list_data_files(lake.gold_path) == files_before
    assert caplog.records[-1].levelname == "ERROR"


def test_publish_preserves_existing_table_when_dataset_is_missing(spark, lake):
    lake.warehouse.publish(TOP_PERFORMERS, spark.range(2))
    lake.write_gold(ENRICHED_PRICES, spark.range(5))
    result = publish_gold(lake)
    assert rows(result.skipped) == [("monthly_summary",), ("top_performers",)]
    assert rows(lake.warehouse.row_counts(lake.warehouse.names())) == [
        ("enriched_prices", 5),
        ("top_performers", 2),
    ]


def test_failed_publish_preserves_existing_table(spark, lake):
    lake.warehouse.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        lake.warehouse.publish(
            "numbers", spark.range(9).where(raise_error("lost").isNull())
        )
    assert lake.warehouse.table("numbers").count() == 2


def test_failed_write_preserves_gold_and_dashboard(spark, lake, tmp_path, monkeypatch):
    tickers_df = to_ticker_df(spark, ["AAA"])
    charts_dir = str(tmp_path / "charts")
    build_silver(lake, "1d", make_bar_series(spark, {"AAA": [1, 2]}), tickers_df)
    build_gold(lake, "1d", tickers_df)
    dashboard.write_dashboard(lake, "1d", charts_dir)
    failing_df = spark.range(9).where(raise_error("lost").isNull())
    monkeypatch.setattr(dashboard.charts, "legend", lambda tickers: failing_df)
    with pytest.raises(PySparkException, match="lost"):
        lake.write_gold(ENRICHED_PRICES, failing_df)
    with pytest.raises(PySparkException, match="lost"):
        dashboard.write_dashboard(lake, "1d", charts_dir)
    assert rows(lake.read_gold(ENRICHED_PRICES), "close") == [(1,), (2,)]
    assert rows(BlueGreenDataset(spark, f"{charts_dir}/legend").read()) == [("AAA", 1)]


def test_republishing_updates_table_data_and_schema(spark, lake):
    for row_count, column in [(1, "id"), (2, "id"), (3, "id"), (4, "renamed")]:
        lake.warehouse.publish("numbers", spark.range(row_count).toDF(column))
        assert rows(lake.warehouse.sql(f"SELECT count({column}) FROM numbers")) == [
            (row_count,)
        ]


def test_published_tables_can_be_opened_in_another_catalog(spark, lake):
    lake.warehouse.publish("numbers", spark.range(2))
    lake.warehouse.publish("numbers", spark.range(7))
    other_warehouse = replace(lake, database=f"{lake.database}_again").warehouse
    other_warehouse.open()
    assert rows(
        other_warehouse.sql("SELECT count(*) FROM numbers WHERE id > :n", {"n": 2})
    ) == [(4,)]
    assert spark.catalog.currentDatabase() == "default"

    for row_count in (5, 3):
        lake.warehouse.publish("numbers", spark.range(row_count))
    other_warehouse.open()
    assert other_warehouse.table("numbers").count() == 3


@pytest.mark.parametrize(
    "stages, message",
    [(["load_db", "polish"], "Unknown stage polish"), (None, "needs a provider")],
)
def test_invalid_arguments_are_rejected_before_any_write(
    lake, tmp_path, stages, message
):
    with pytest.raises(ValueError, match=message):
        refresh(lake, ["AAA"], stages=stages)
    assert not any(tmp_path.iterdir())


def test_refresh_resumes_from_silver_after_partial_gold_write(spark, lake):
    import_snapshots(lake, "1d", make_bar_series(spark, {"AAA": [11, 12]}))
    initial_report = refresh(lake, ["AAA"], stages=reversed(STAGES[1:]))
    assert tuple(initial_report.stages) == STAGES[1:]
    assert list(initial_report.stages["load_db"].row_counts.values()) == [2, 1, 1]
    published = {name: lake.warehouse.table(name).toArrow() for name in GOLD_DATASETS}

    import_snapshots(
        lake, "1d", bronze(spark, [copy("AAA", "2024-03-04", 15, "20240304")])
    )
    refresh(lake, ["AAA"], stages=["bronze_to_silver"])
    write_enriched_prices(lake, "1d", to_ticker_df(spark, ["AAA"]))
    with pytest.raises(RuntimeError, match="did not finish"):
        refresh(lake, ["AAA"], stages=["load_db"])
    for name, expected in published.items():
        assert_same_rows(lake.warehouse.table(name), expected)

    upstream_files = list_data_files(lake.bronze_path) | list_data_files(
        lake.silver_path
    )
    resumed_report = refresh(lake, ["AAA"], stages=["silver_to_gold", "load_db"])
    assert (
        list_data_files(lake.bronze_path) | list_data_files(lake.silver_path)
        == upstream_files
    )
    assert list(resumed_report.stages["load_db"].row_counts.values()) == [3, 2, 2]
    assert rows(resumed_report.latest["latest_month_top_performers"]) == [
        ("AAA", "2024-03", 0.5)
    ]


def test_refresh_prefixes_conflicting_provider_columns_and_uses_lake_scratch_dir(
    spark, lake
):
    def download(ticker, period, interval):
        fields = [
            "Open",
            "High",
            "Low",
            "Close",
            "Volume",
            "MA 7",
            "Previous Close",
            "_slice",
        ]
        return pd.DataFrame(
            dict.fromkeys(fields, [5]), pd.DatetimeIndex(["2024-01-30"])
        )

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": ""}):
            report = refresh(lake, ["AAA"], provider=ClientProvider(download, 1))
    assert report.status == "succeeded" and set(report.skip_counts.values()) == {0}
    columns = "ma_7", "provider_ma_7", "provider_previous_close", "provider__slice"
    assert rows(lake.read_gold(ENRICHED_PRICES), *columns) == [(None, 5, 5, 5)]
    scratch_dir = Path(lake.work_folder("scratch"))
    assert scratch_dir.exists() and not list_data_files(scratch_dir)


def test_every_failed_download_is_stored_with_its_cause(
    spark, tmp_path, caplog, monkeypatch
):
    def download(ticker, period, interval):
        raise PermissionError("bad api key")

    monkeypatch.setitem(
        sys.modules, "stand_in_client", SimpleNamespace(download=download)
    )
    tickers = [f"T{index:02d}" for index in range(40)]
    command = [
        "refresh",
        "--lake",
        str(tmp_path),
        "--download",
        "stand_in_client:download",
    ]
    with pytest.raises(SystemExit, match="40 downloads failed"):
        main([*command, "--tickers", *tickers])
    report_df = spark.read.parquet(f"{tmp_path}/reports/*/*")
    assert rows(
        report_df.where("stage = 'ingest'"), "ticker", "cause", "error_text"
    ) == [(ticker, "failed", "PermissionError: bad api key") for ticker in tickers]
    assert report_df.count() == 3 * 40 and "ingest skipped 40" in caplog.text


def test_withdrawal_falls_back_to_later_snapshots_and_is_idempotent(
    spark, lake, tmp_path
):
    closes = {
        "20240101": {1: 10, 2: 0, 4: 40},
        "20240102": {1: 10, 2: 20, 3: 30, 5: 60, 6: 90},
    }
    records = [
        copy("AAA", f"2023-06-0{day}", close, snapshot)
        for snapshot, closes_by_day in closes.items()
        for day, close in closes_by_day.items()
    ]
    import_snapshots(lake, "1d", bronze(spark, records))
    refresh(lake, ["AAA"], stages=STAGES[1:3])

    def withdraw(snapshot):
        snapshots_df = bronze(spark, [copy("AAA", None, None, snapshot)])
        return withdraw_snapshots(
            lake, "1d", snapshots_df, to_ticker_df(spark, ["AAA"])
        )

    assert [change[1:] for change in rows(withdraw("20240101"))] == [
        (at("2023-06-01"), "replaced", 10, 10, None),
        (at("2023-06-02"), "inserted", None, 20, 1),
        (at("2023-06-03"), "return_repaired", 30, 30, 0.5),
        (at("2023-06-04"), "deleted", 40, None, None),
        (at("2023-06-05"), "return_repaired", 60, 60, 1),
    ]
    assert rows(lake.read_gold(ENRICHED_PRICES), "close") == list(
        zip((10, 20, 30, 60, 90))
    )
    assert rows(lake.bronze("1d").read(), "snapshot") == [("20240102",)] * 5
    files_before = list_data_files(tmp_path)
    assert withdraw("20240101").isEmpty() and list_data_files(tmp_path) == files_before

    assert rows(withdraw("20240102"), "change") == [("deleted",)] * 5
    assert lake.silver("1d").read().isEmpty()
    assert all(lake.read_gold(name).isEmpty() for name in GOLD_DATASETS)


def test_cli_runs_refresh_sql_and_dashboard_commands(
    spark, tmp_path, capsys, caplog, monkeypatch
):
    def download(ticker, period, interval):
        prices = dict.fromkeys(["Open", "High", "Low", "Close", "Volume"], [10, 12])
        return pd.DataFrame(prices, pd.date_range("2024-01-30", periods=2, name="Date"))

    monkeypatch.setitem(
        sys.modules, "stand_in_client", SimpleNamespace(download=download)
    )
    lake_args = ["--lake", str(tmp_path), "--database", "command_line"]
    lake_args += ["--gold", str(tmp_path / "elsewhere")]
    with pytest.raises(SystemExit, match="no finished gold"):
        main(["dashboard", *lake_args])
    main(
        [
            "refresh",
            *lake_args,
            "--tickers",
            "AAA",
            "BBB",
            "--download",
            "stand_in_client:download",
        ]
    )
    assert "latest_month_top_performers" in caplog.text
    main(
        [
            "sql",
            *lake_args,
            "SELECT sum(trading_days) * 111 AS bars FROM monthly_summary",
        ]
    )
    assert "444" in capsys.readouterr().out
    assert list_data_files(tmp_path / "elsewhere") and not (tmp_path / "gold").exists()
    main(["dashboard", *lake_args, "--volume-tickers", "BBB", "BRK.B"])
    legend, volume = (
        BlueGreenDataset(spark, str(tmp_path / "dashboard" / name)).read()
        for name in ("legend", "volume_by_ticker")
    )
    assert rows(legend) == [("AAA", 1), ("BBB", 2)]
    assert volume.first().asDict() == {
        "year_month": "2024-01",
        "BBB": 11 / 1e6,
        "BRK.B": None,
    }
