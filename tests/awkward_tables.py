"""Small synthetic versions of the five input tables, covering every allowed data quality issue."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import DAY, at

NAN = math.nan
MINUTE = timedelta(minutes=1)

# The full-width letter sorts before the emoji in byte order, but after it in UTF-16 order.
EDGE_CASE_TICKERS = (
    "007",
    "BRK.B",
    "^IDX",
    "aaa",
    "AAA ",
    "",
    "ＡＡＡ",
    "\U0001f4c8",
    "a/b=c",
)

_BAR_FIELDS = [
    *((name, pa.float64()) for name in ("open", "high", "low", "close")),
    ("volume", pa.int64()),
    ("ingested_at", pa.string()),
    ("snapshot", pa.string()),
    ("row_pos", pa.int64()),
]
_TICKER = ("ticker", pa.string())
_LABEL = pa.struct([("field", pa.string()), ("symbol", pa.string())])
_FRAME_ROW = pa.struct([("bar_time", pa.string()), ("cells", pa.list_(pa.float64()))])
SCHEMAS = {
    "watchlist": [_TICKER],
    "bronze_daily": [_TICKER, ("date", pa.timestamp("us")), *_BAR_FIELDS],
    "bronze_intraday": [_TICKER, ("datetime", pa.timestamp("us", "UTC")), *_BAR_FIELDS],
    "fetch_requests": [
        ("request_id", pa.int64()),
        ("run_at", pa.timestamp("us", "UTC")),
        ("tickers", pa.list_(pa.string())),
        ("fetch_period", pa.string()),
        ("bar_interval", pa.string()),
    ],
    "provider_responses": [
        ("request_id", pa.int64()),
        _TICKER,
        ("error_text", pa.string()),
        ("index_name", pa.string()),
        ("header", pa.list_(_LABEL)),
        ("bars", pa.list_(_FRAME_ROW)),
    ],
}
_FAULTS = (
    {"date": None},
    {"open": None},
    {"high": NAN},
    {"close": NAN},
    {"close": 0.0},
    {"close": -3.0},
    {"volume": None},
    {"volume": -1},
    {"volume": 0},
    {"volume": 2**40},
    {"open": 0.0},
    {"open": -1.0},
    {"high": 0.5},
    {"close": 9000.0},
)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all five tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of all five tables, keyed by table name."""
    rng = Random(seed)
    watchlist = [
        "AAA",
        "AAA",
        None,
        "TWIN",
        "FLAT",
        "HOT",
        "GAPPY",
        "BROKEN",
        "ABSENT",
        *EDGE_CASE_TICKERS,
    ]
    return {
        "watchlist": [{"ticker": ticker} for ticker in watchlist],
        "bronze_daily": _generate_daily_rows(rng),
        "bronze_intraday": [
            {**row, "datetime": row["date"]} for row in _generate_intraday_rows(rng)
        ],
        **_generate_downloads(),
    }


def _generate_random_walk(
    rng: Random, length: int, volatility: float, market: list[float] | None = None
) -> list:
    closes = [50.0]
    for i in range(1, length):
        step_return = rng.gauss(0, volatility) + (
            market[i] / market[i - 1] - 1 if market else 0
        )
        closes.append(round(closes[-1] * (1 + step_return), 2))
    return closes


def _generate_daily_rows(rng: Random) -> list[dict]:
    days = [
        day for n in range(456) if (day := at("2023-01-02") + n * DAY).weekday() < 5
    ]
    market = _generate_random_walk(rng, len(days), 0.02)
    histories = {
        "AAA": zip(days, market),
        "NEAR": zip(days, _generate_random_walk(rng, len(days), 0.004, market)),
        "UNLISTED": zip(days[40:], _generate_random_walk(rng, len(days), 0.03)),
        "GAPPY": zip(
            days[:20] + days[150:170] + days[300:],
            _generate_random_walk(rng, len(days), 0.05),
        ),
        **{ticker: zip(days[-30:], market) for ticker in EDGE_CASE_TICKERS},
    }
    unperturbed_histories = {
        "TWIN": zip(days, market),
        "DOUBLE": zip(days, (2 * close for close in market)),
        "FLAT": zip(days[100:], [0.1] * 150),
        "THAWS": zip(days, [20.0] * 260 + market[:60]),
        "SINGLE": [(at("2024-03-31"), 5.0)],
        "BROKEN": [(days[0], NAN), (days[1], 0.0)],
    }
    return _generate_snapshots(rng, histories, 0.05) + _generate_snapshots(
        rng, unperturbed_histories, 0
    )


def _generate_intraday_rows(rng: Random) -> list[dict]:
    # DST starts on 10 March 2024 and ends on 3 November in the test session's time zone.
    overnight_times = [
        at(start) + n * 7 * MINUTE + timedelta(microseconds=n % 3)
        for start in ("2024-02-29 20:00", "2024-03-09 20:00", "2024-11-02 22:00")
        for n in range(170)
    ]
    session_times = [
        at(f"2024-{day} 14:30") + n * 5 * MINUTE
        for day in ("02-28", "03-01", "03-28", "11-01")
        for n in range(40)
    ]
    half_hourly_times = [
        at("2024-02-29 22:00") + n * 30 * MINUTE + n // 6 * MINUTE for n in range(20)
    ]
    closes_with_halt = (
        _generate_random_walk(rng, 200, 0.008)
        + [48.0] * 110
        + _generate_random_walk(rng, 200, 0.008)
    )
    histories = {
        "HOT": zip(overnight_times, closes_with_halt),
        "AAA": zip(session_times, _generate_random_walk(rng, 160, 0.004)),
        "UNLISTED": zip(session_times[30:], _generate_random_walk(rng, 160, 0.0002)),
        **{
            ticker: zip(session_times[-8:], closes_with_halt)
            for ticker in EDGE_CASE_TICKERS
        },
    }
    unperturbed_histories = {
        "FLAT": zip(session_times, [0.1] * 100),
        "GAPPY": zip(half_hourly_times, range(1, 21)),
        "BROKEN": [(session_times[0], -1.0)],
    }
    return _generate_snapshots(rng, histories, 0.05) + _generate_snapshots(
        rng, unperturbed_histories, 0
    )


def _generate_snapshots(rng: Random, histories: dict, fault_rate: float) -> list[dict]:
    """Generate overlapping snapshots of each ticker's history.

    A nonzero ``fault_rate`` also produces late, duplicate, revised and rescaled rows.
    """
    rows = []
    for ticker, history in histories.items():
        bars = list(history)
        end_offsets = [*range(45, len(bars), 45), len(bars)]
        snapshot_time = bars[0][0]
        for snapshot_index, end in enumerate(end_offsets):
            snapshot_time = max(bars[end - 1][0], snapshot_time + DAY)
            scale = 0.5 if fault_rate and snapshot_index >= 4 else 1.0
            snapshot_bars = bars[max(end - 70, 0) : end] if end < len(bars) else bars
            for position, (bar_time, close) in enumerate(snapshot_bars):
                row = {
                    "ticker": ticker,
                    "date": bar_time,
                    **dict(
                        zip(
                            ("open", "high", "low", "close"),
                            _ohlc_from_close(close * scale),
                        )
                    ),
                    "volume": (
                        int(rng.lognormvariate(8, 0.8)) if position % 5 == 0 else 3000
                    ),
                    "ingested_at": snapshot_time.isoformat(),
                    "snapshot": f"{snapshot_time:%Y%m%d}",
                    "row_pos": 2 * position,
                }
                rows += _inject_faults(rng, row, fault_rate)
    rng.shuffle(rows)
    return rows


def _ohlc_from_close(close: float) -> tuple[float, ...]:
    return close * 0.995, close * 1.01, close * 0.99, float(close)


def _inject_faults(rng: Random, row: dict, fault_rate: float) -> list[dict]:
    faulty = {**row, **rng.choice(_FAULTS)}
    outcomes = (
        [],
        [faulty],
        [faulty, faulty],
        [faulty, {**row, "row_pos": row["row_pos"] + 1}],
    )
    return rng.choice(outcomes) if rng.random() < 3 * fault_rate else [row]


def _generate_downloads() -> dict[str, list[dict]]:
    def make_request(
        request_id: int, timestamp: str, interval: str, *tickers: str | None
    ) -> dict:
        run_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        values = (request_id, run_at, tickers, "5d", interval)
        return dict(zip(pa.schema(SCHEMAS["fetch_requests"]).names, values))

    def make_response(
        request_id: int, ticker: str, fields: str | None, *bars: tuple, **overrides
    ) -> dict:
        return {
            "request_id": request_id,
            "ticker": ticker,
            "index_name": "Date",
            "header": fields
            and [{"field": name, "symbol": ticker} for name in fields.split(",")],
            "bars": [
                {"bar_time": bar_time, "cells": values} for bar_time, values in bars
            ],
            **overrides,
        }

    header = "Open,High,Low,Close,Volume"
    ohlcv = [10, 12, 9, 11, 500]
    reordered_header = "VOLUME,close,Adj Close,low,high,open"
    timestamps = (
        "2024-11-03 01:30:00-05:00",
        "2024-11-03T01:30:00-04:00",
        "2024-11-04T09:15+05:30",
        "2024-11-04 03:50:00.25Z",
        "2024-03-10 02:30:00",
        "2024-02-30",
        "NaT",
        "",
        None,
    )
    return {
        "fetch_requests": [
            make_request(
                9, "2024-04-01 08:00:00", "1d", "AAA", "AAA", None, "GAPPY", "007"
            ),
            make_request(
                2,
                "2024-04-01 23:59:59.5",
                "1d",
                "AAA",
                "GAPPY",
                "ABSENT",
                "FLAT",
                "007",
            ),
            make_request(3, "2024-04-01 23:59:59.5", "1d", "AAA", "ABSENT"),
            make_request(
                4, "2024-04-03 00:00:00", "1d", "FLAT", "", "a/b=c", "TWIN", "BRK.B"
            ),
            make_request(5, "2024-11-04 04:00:00", "5m", "HOT", "AAA"),
            make_request(6, "2024-11-04 05:00:00", "1wk", "AAA"),
            make_request(7, "2024-11-05 05:00:00", "5m"),
        ],
        "provider_responses": [
            make_response(
                9, "AAA", header, ("2024-03-29", ohlcv), ("2024-04-01", ohlcv)
            ),
            make_response(9, "GAPPY", reordered_header, ("2024-04-01", [7.9, *ohlcv])),
            make_response(
                9, "007", "Close,High,Low,Open", ("2024-04-01T00:00:00", ohlcv[:4])
            ),
            make_response(9, "UNASKED", header, ("2024-04-01", ohlcv)),
            make_response(2, "AAA", header, ("2024-04-01", [1, 1, 1, 1, 1])),
            make_response(2, "GAPPY", header),
            make_response(2, "ABSENT", None, bars=None),
            make_response(
                2, "FLAT", header, ("2024-04-01", ohlcv), error_text="timed out"
            ),
            *[
                make_response(
                    3, "AAA", header, ("2024-04-01", ohlcv), ("2024-04-01", [2] * 5)
                )
            ]
            * 2,
            make_response(3, "ABSENT", None, bars=None, error_text=""),
            make_response(
                4,
                "FLAT",
                f"{header},Dividends,Stock Splits",
                ("2024-04-02", [*ohlcv, 0.1, 2]),
            ),
            make_response(
                4,
                "",
                header,
                ("2024-04-02", [1, 2, None, 1, NAN]),
                ("2024-04-03", None),
            ),
            make_response(
                4, "a/b=c", f"close,{header},Volume", ("2024-04-02", [3, *ohlcv, 8])
            ),
            make_response(4, "TWIN", None, ("2024-04-02", ohlcv), index_name=None),
            make_response(4, "BRK.B", f"{header},P/E.ratio", ("2024-04-02", ohlcv[:3])),
            make_response(
                5,
                "HOT",
                header,
                *((ts, ohlcv) for ts in timestamps),
                index_name="Datetime",
            ),
            make_response(6, "AAA", header, ("2024-10-28", [1, 2, 1, 2, 2.0**62])),
        ],
    }
