"""Forecasts from a global model across all tickers, using a time-based train/test split.

Features use only past data, and test-period labels are excluded from training to avoid leakage.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    expm1,
    greatest,
    hour,
    lead,
    lit,
    log,
    log1p,
    make_dt_interval,
    minute,
    stddev_samp,
    when,
)

from barlake.functions.columns import clip, integer_divide
from barlake.functions.time import is_session_start, month_number, year_month
from barlake.market.index import is_plausible_return
from barlake.models.linear import (
    LinearModel,
    fit_linear_regression,
    fit_logistic_regression,
)
from barlake.operators.series import daily_window, with_returns
from barlake.operators.slices import DAILY_SLICES, Slices
from barlake.sources.scratch import materialize

# Epsilon that keeps ratios and logarithms finite for tickers with a constant price.
_MIN_MOVE = 1e-3

# Higher monthly volatility indicates a stock split or bad data and is excluded from training.
_PLAUSIBLE_VOLATILITY = 0.1


def forecast_next_bar_direction(
    daily_bars: DataFrame, test_days: int = 180
) -> DataFrame:
    """Predict the probability of a higher next close for each bar in the last ``test_days``.

    Fits a logistic regression on the bar's return, that return relative to the ticker's recent
    mean absolute return, and a flat-price indicator. ``went_up`` is the observed outcome.
    """
    window = daily_window()
    clipped_return = col("move")
    mean_abs_return = col("usual_move")
    features_df = materialize(
        with_returns(daily_bars, DAILY_SLICES)
        .withColumn("move", clip(col("daily_return"), 0.05))
        .withColumn(
            "usual_move", avg(F.abs(clipped_return)).over(window.rowsBetween(-9, 0))
        )
        .select(
            "ticker",
            "date",
            "move",
            (clipped_return / (mean_abs_return + _MIN_MOVE)).alias("relative_move"),
            (mean_abs_return == 0).cast("double").alias("stalled"),
            lead("date").over(window).alias("next_date"),
            (lead("close").over(window) > col("close")).alias("went_up"),
        ),
        "direction-examples",
    )
    cutoff = _max_as_literal(features_df, "date") - make_dt_interval(
        days=lit(test_days)
    )
    labelled_df = features_df.dropna().withColumn(
        "label", col("went_up").cast("double")
    )
    train_df = labelled_df.filter(col("next_date") <= cutoff)
    model = fit_logistic_regression(train_df, ["move", "relative_move", "stalled"])
    probability = 1 / (1 + exp(-model.score()))
    return labelled_df.filter(col("date") > cutoff).select(
        "ticker", "date", "went_up", probability.alias("up_probability")
    )


def forecast_monthly_volatility(
    daily_bars: DataFrame, test_months: int = 7, min_returns: int = 10
) -> DataFrame:
    """Forecast each ticker's volatility for each of the last ``test_months``.

    Monthly volatility requires at least ``min_returns`` returns, and a month is scored only if it
    and the previous month both qualify. The model is linear in the log mean absolute return over
    three horizons: the end of the previous month, that whole month, and all prior history.
    """
    abs_return = when(is_plausible_return(), F.abs("daily_return"))
    weight = when(is_plausible_return(), exp(dayofmonth(col("date").cast("date")) / 7))
    has_min_returns = count("daily_return") >= min_returns
    monthly_df = (
        with_returns(daily_bars, DAILY_SLICES)
        .groupBy("ticker", year_month(col("date")).alias("year_month"))
        .agg(
            when(has_min_returns, stddev_samp("daily_return")).alias("volatility"),
            (F.sum(abs_return * weight) / F.sum(weight)).alias("late_move"),
            avg(abs_return).alias("move"),
        )
        .withColumn("month", month_number(col("year_month")))
    )

    def log_transform(value: Column) -> Column:
        return log(coalesce(value, lit(0.0)) + _MIN_MOVE)

    ticker_window = Window.partitionBy("ticker").orderBy("month")
    prev_month_window = ticker_window.rangeBetween(-1, -1)
    history_window = ticker_window.rangeBetween(Window.unboundedPreceding, -1)
    features = {
        "short_run": log_transform(F.max("late_move").over(prev_month_window)),
        "medium_run": log_transform(F.max("move").over(prev_month_window)),
        "long_run": log_transform(avg("move").over(history_window)),
    }
    features_df = materialize(
        monthly_df.withColumns(features)
        .withColumn("previous_volatility", F.max("volatility").over(prev_month_window))
        .withColumn("label", log_transform(col("volatility"))),
        "volatility-examples",
    )
    is_test_month = col("month") > _max_as_literal(features_df, "month") - test_months
    labelled_df = features_df.dropna(subset=["volatility", "previous_volatility"])
    train_df = labelled_df.filter(
        ~is_test_month & (col("volatility") < _PLAUSIBLE_VOLATILITY)
    )
    model = fit_linear_regression(
        train_df, list(features), prior=LinearModel({"long_run": 1.0})
    )
    forecast = greatest(exp(model.score()) - _MIN_MOVE, lit(0.0))
    return labelled_df.filter(is_test_month).select(
        "ticker",
        "year_month",
        "volatility",
        "previous_volatility",
        forecast.alias("forecast"),
    )


def forecast_next_bar_volume(
    bars: DataFrame, slices: Slices, test_hours: int = 72
) -> DataFrame:
    """Forecast the volume of each bar in the last ``test_hours`` from earlier bars.

    The model is linear in log volume. Its features are the means over the previous 4 and 16 bars
    (ignoring zero-volume bars), a session-start flag, and a 15-minute time-of-day effect. After
    four consecutive bars without trades, the ticker is treated as halted and the forecast is zero.
    """
    label = col("label")

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "short_run": avg(label).over(window.rowsBetween(-4, -1)),
                "long_run": avg(label).over(window.rowsBetween(-16, -1)),
                "after_pause": is_session_start(window).cast("double"),
            }
        )

    labelled_df = bars.select(
        "ticker",
        "date",
        "volume",
        when(col("volume") > 0, log1p("volume")).alias("label"),
        (hour("date") * 4 + integer_divide(minute("date"), 15)).alias("quarter_hour"),
    )
    features_df = materialize(
        slices.look_back(labelled_df, 16, add_window_features), "volume-examples"
    )
    cutoff = _max_as_literal(features_df, "date") - make_dt_interval(
        hours=lit(test_hours)
    )
    train_df = features_df.filter(col("date") <= cutoff).dropna()
    # One row per 15-minute bucket (96 per day), shrunk towards zero for buckets with few bars.
    seasonal_effect = F.sum(label - col("long_run")) / (count("*") + 20)
    profile_df = materialize(
        train_df.groupBy("quarter_hour").agg(seasonal_effect.alias("time_of_day")),
        "volume-profile",
    )

    def with_time_of_day(df: DataFrame) -> DataFrame:
        return df.join(broadcast(profile_df), "quarter_hour", "left").fillna(
            0, "time_of_day"
        )

    model = fit_linear_regression(
        with_time_of_day(train_df),
        ["short_run", "long_run", "after_pause", "time_of_day"],
        prior=LinearModel({"short_run": 1.0}),
    )
    # The score is null while a ticker is halted; greatest() skips nulls and returns zero.
    forecast = greatest(expm1(model.score()), lit(0.0))
    test_df = features_df.filter(
        (col("date") > cutoff) & col("after_pause").isNotNull()
    )
    return with_time_of_day(test_df).select(
        "ticker", "date", "volume", forecast.alias("forecast")
    )


def _max_as_literal(df: DataFrame, column: str) -> Column:
    """Return the column maximum as a literal, collected as a string to avoid time zone shifts."""
    (max_str,) = df.agg(F.max(column).cast("string")).first()
    return lit(max_str).cast(df.schema[column].dataType)
