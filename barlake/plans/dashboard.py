"""Write the datasets for the dashboard's four charts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, size

from barlake.operators import charts
from barlake.operators.slices import get_slices
from barlake.operators.tickers import distinct_tickers
from barlake.plans.concurrency import run_concurrently
from barlake.sources.lake import ENRICHED_PRICES, MONTHLY_SUMMARY, Lake
from barlake.sources.switched import BlueGreenDataset


def write_dashboard(
    lake: Lake, interval: str, path: str, volume_tickers: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the legend and chart datasets from gold and overwrite them at ``path``.

    If ``volume_tickers`` is given, also write monthly volume pivoted to one column per ticker.
    Each dataset is a ``BlueGreenDataset``, so a failed write leaves its previous version intact.
    """
    enriched = lake.read_gold(ENRICHED_PRICES)
    monthly = lake.read_gold(MONTHLY_SUMMARY)
    slices = get_slices(enriched, interval)
    builders = {
        "legend": partial(charts.legend, distinct_tickers(monthly)),
        "price_trend_series": partial(charts.price_trend_series, enriched, slices),
        "monthly_return_matrix": partial(charts.monthly_return_matrix, monthly),
        "return_histogram": partial(charts.return_histogram, enriched, slices),
        "monthly_volume_matrix": partial(charts.monthly_volume_matrix, monthly),
    }
    if volume_tickers:
        builders["volume_by_ticker"] = lambda: charts.volume_by_ticker(
            charts.monthly_volume_matrix(monthly), list(dict.fromkeys(volume_tickers))
        )

    def write_dataset(name: str) -> DataFrame:
        return BlueGreenDataset(lake.spark, f"{path}/{name}").write(builders[name]())

    written_dfs = run_concurrently(
        lake.spark, *(partial(write_dataset, name) for name in builders)
    )
    return dict(zip(builders, written_dfs))


def count_ticker_contributions(dashboard: dict[str, DataFrame]) -> DataFrame:
    """Count each ticker's price points, returns and matrix cells in the dashboard datasets."""
    returns = dashboard["monthly_return_matrix"]
    return_cells = array(*returns.drop("ticker", "months").columns)
    metrics = {
        "price_points": ("price_trend_series", count("*")),
        "histogram_returns": ("return_histogram", F.sum("bar_count")),
        "return_cells": (
            "monthly_return_matrix",
            F.sum(size(array_compact(return_cells))),
        ),
        "volume_cells": ("monthly_volume_matrix", count("avg_volume_millions")),
    }
    counts = (
        dashboard[dataset].groupBy("ticker").agg(agg_expr.alias(name))
        for name, (dataset, agg_expr) in metrics.items()
    )
    joined = reduce(
        lambda left, right: left.join(right, "ticker", "left"),
        counts,
        dashboard["legend"],
    )
    return joined.fillna(0, list(metrics))
