"""CLI for refreshing a lake, importing snapshots, running SQL and writing dashboard datasets."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.tickers import to_ticker_df
from barlake.plans.dashboard import write_dashboard
from barlake.plans.ingest import import_snapshots
from barlake.plans.refresh import STAGES, refresh
from barlake.plans.withdrawal import withdraw_snapshots
from barlake.sources.lake import ENRICHED_PRICES, Lake
from barlake.sources.partitioning import PERIOD_DIGITS, Layout
from barlake.sources.providers import ClientProvider
from barlake.sources.snapshots import read_dated_snapshots

_LAYERS = ("bronze", "silver", "gold", "warehouse")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand on the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("barlake").getOrCreate()
    layout = Layout(options.ticker_buckets, options.folder_grain)
    lake = Lake.under(spark, options.lake, options.database, layout)
    path_overrides = {
        f"{layer}_path": path for layer in _LAYERS if (path := getattr(options, layer))
    }
    with lake.working():
        options.command(replace(lake, **path_overrides), options)


def _listed(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return to_ticker_df(
        lake.spark, options.tickers or lake.spark.read.parquet(options.watchlist)
    )


def _run_refresh(lake: Lake, options: argparse.Namespace) -> None:
    provider = None
    if options.download:
        provider = ClientProvider(
            pkgutil.resolve_name(options.download), options.concurrency
        )
    refresh_args = options.period, options.interval, options.stages
    report = refresh(lake, _listed(lake, options), *refresh_args, provider=provider)
    if report.failed_downloads:
        raise SystemExit(
            f"{report.failed_downloads} downloads failed; see {report.skips.path}"
        )


def _run_import(lake: Lake, options: argparse.Namespace) -> None:
    import_snapshots(
        lake, options.interval, read_dated_snapshots(lake.spark, options.folder)
    )


def _run_withdraw(lake: Lake, options: argparse.Namespace) -> None:
    snapshots_df = lake.spark.createDataFrame(
        options.snapshot, "ticker string, snapshot string"
    )
    changes_df = withdraw_snapshots(
        lake, options.interval, snapshots_df, _listed(lake, options)
    )
    changes_df.groupBy("change").count().show()


def _run_sql(lake: Lake, options: argparse.Namespace) -> None:
    lake.warehouse.open()
    result_df = lake.warehouse.sql(options.statement)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _run_dashboard(lake: Lake, options: argparse.Namespace) -> None:
    if not lake.has_gold(ENRICHED_PRICES) or lake.gold_is_unfinished():
        raise SystemExit(
            f"There is no finished gold in {options.lake}; refresh it first"
        )
    write_dashboard(
        lake, options.interval, lake.work_folder("dashboard"), options.volume_tickers
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--lake", required=True, help="folder that holds the layers"
    )
    for layer in _LAYERS:
        common_parser.add_argument(
            f"--{layer}", help=f"another folder for {layer} than LAKE/{layer}"
        )
    common_parser.add_argument(
        "--interval", default="1d", help="bar size, such as 5m, 1d or 1wk"
    )
    common_parser.add_argument(
        "--database", default="barlake", help="catalog database of the tables"
    )
    common_parser.add_argument(
        "--ticker-buckets", type=int, default=Layout.ticker_buckets
    )
    common_parser.add_argument(
        "--folder-grain", choices=PERIOD_DIGITS, default=Layout.grain
    )

    parser = argparse.ArgumentParser(
        prog="barlake",
        description=__doc__,
        epilog="@FILE reads further arguments from a settings file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _run_refresh, "download, clean, summarise and publish"
    )
    withdraw_parser = add_command(
        "withdraw", _run_withdraw, "remove faulty snapshots, and repair silver and gold"
    )
    withdraw_parser.add_argument(
        "--snapshot",
        required=True,
        nargs=2,
        action="append",
        metavar=("TICKER", "yyyyMMdd"),
    )
    for command_parser in (refresh_parser, withdraw_parser):
        ticker_group = command_parser.add_mutually_exclusive_group(required=True)
        ticker_group.add_argument("--tickers", nargs="+")
        ticker_group.add_argument(
            "--watchlist", help="Parquet data with a ticker column"
        )
    refresh_parser.add_argument(
        "--period", default="1y", help="look-back, such as 5d, 1y or max"
    )
    refresh_parser.add_argument("--stages", nargs="+", choices=STAGES)
    refresh_parser.add_argument(
        "--download", metavar="MODULE:FUNCTION", help="market-data client"
    )
    refresh_parser.add_argument(
        "--concurrency", type=int, default=ClientProvider.concurrency
    )

    import_parser = add_command(
        "import", _run_import, "add snapshot files named *_yyyyMMdd.parquet to bronze"
    )
    import_parser.add_argument("folder")

    sql_parser = add_command("sql", _run_sql, "run SQL over the published tables")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    sql_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    dashboard_parser = add_command(
        "dashboard", _run_dashboard, "write the chart datasets to LAKE/dashboard"
    )
    dashboard_parser.add_argument(
        "--volume-tickers",
        nargs="+",
        default=(),
        help="add a table of their monthly volume",
    )
    return parser
