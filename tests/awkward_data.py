"""Small synthetic edge-case tables. All data, including malformed lines, is generated for tests."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
VALUE_FIELDS = [
    ("open", pa.float64()),
    ("close", pa.float64()),
    ("volume", pa.float64()),
]
BAR_FIELDS = [("ticker", pa.string()), ("timestamp", UTC_TIMESTAMP), *VALUE_FIELDS]

HOT = "HOT"
TICKERS = ["A", "a", " A ", "", 'Q,"x"\\', "two\nlines", "Ö", "～", "\U0001f4c8", "#1"]
BAD_VALUES = [None, None, math.nan, math.inf, -math.inf, 0.0, -2.5]
LAST_DAY = datetime(2025, 6, 30, tzinfo=UTC)
HEADER = "ticker,timestamp,open,close,volume"

BAD_LINES = [
    "A,2025-06-02,1,2",
    "A,2025-06-02,1,2,3,4",
    "A;2025-06-02;1;2;3",
    "A,2025-02-30,1,2,3",
    "A,2025-6-2,1,2,3",
    "A,2025-06-02Z,1,2,3",
    "A,2025-06-02T24:00:00,1,2,3",
    "A,2025-06-02T06:00:60,1,2,3",
    "A,2025-06-02 06:00:00,1,2,3",
    "A,2025-06-02, 1,2,3",
    "A,2025-06-02,NaN,2,3",
    "A,2025-06-02,1d,2,3",
    "A,2025-06-02,1e999,2,3",
    "A,2025-06-02,١,2,3",
    "A,2025-06-02,1,2,3\r\r",
    " ",
    HEADER,
]
VALID_EDGE_CASE_LINES = [
    ",,,,",
    "A,,1,2,3",
    ",2025-06-02,1,2,3",
    '"A",2025-06-02,,,',
    " A ,2025-03-09T02:30:00,+1.5,-2E-1,3e2",
    "A,2024-02-29T23:59:59.999999Z,007,2.50,99999999999999999999",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = Random(7)
    bars = _generate_bars(rng)
    results_type = pa.list_(pa.struct([("timestamp", pa.int64()), *VALUE_FIELDS]))
    tables = {
        "daily_bars": (bars, BAR_FIELDS),
        "staged_bars": (
            _generate_staged_bars(rng),
            [("load_id", pa.int64()), ("loaded_at", UTC_TIMESTAMP), *BAR_FIELDS],
        ),
        "provider_responses": (
            _generate_responses(rng),
            [
                ("response_id", pa.int64()),
                BAR_FIELDS[0],
                ("fetched_at", UTC_TIMESTAMP),
                ("results", results_type),
            ],
        ),
        "landed_files": (
            _to_file_rows(_generate_landed_files(rng)),
            [
                ("file_id", pa.int64()),
                ("landed_at", UTC_TIMESTAMP),
                ("content", pa.string()),
            ],
        ),
        "analyst_uploads": (
            _to_file_rows(_generate_uploads(rng)),
            [
                ("upload_id", pa.int64()),
                ("uploaded_at", UTC_TIMESTAMP),
                ("content", pa.string()),
            ],
        ),
        "ingest_requests": (
            _generate_requests(rng),
            [("request_id", pa.int64()), BAR_FIELDS[0], ("start_date", pa.date32())]
            + [("end_date", pa.date32()), ("backfill_days", pa.string())]
            + [("backfill_done", pa.bool_())],
        ),
        "prediction_log": (
            _generate_prediction_log(rng, bars),
            [*BAR_FIELDS[:2], ("model_name", pa.string()), ("prediction", pa.int32())]
            + [("probability", pa.float64()), ("load_date", pa.date32())],
        ),
        "market_holidays": (
            [(date(2025, 6, day), "Closed") for day in (4, 5, 14, 23)],
            [("holiday_date", pa.date32()), ("holiday_name", pa.string())],
        ),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _random_values(
    rng: Random, bad_value_rate: float, cardinality: int = 200
) -> list[float | None]:
    return [
        (
            rng.choice(BAD_VALUES)
            if rng.random() < bad_value_rate
            else 8 + rng.randrange(cardinality) / 4
        )
        for _ in VALUE_FIELDS
    ]


def _random_recent_timestamp(rng: Random, lookback_days: int) -> datetime:
    time_of_day = rng.choice(
        [timedelta(0), timedelta(hours=6), timedelta(days=1, milliseconds=-1)]
    )
    return LAST_DAY - timedelta(days=rng.randrange(-2, lookback_days)) + time_of_day


def _generate_bars(rng: Random) -> list[tuple]:
    rows = []
    # Several bars per day, spanning a DST transition, with runs of nulls longer than any window.
    for i in range(700):
        open_price, close, volume = _random_values(rng, 0.004)
        ts = LAST_DAY - timedelta(hours=7 * i, microseconds=i % 3 * 250)
        rows.append(
            (
                HOT,
                ts,
                open_price,
                None if 200 < i < 330 else close,
                None if i > 640 else volume,
            )
        )
    for n, ticker in enumerate(TICKERS):
        days = [day for day in range(n % 3, 25 + 9 * n) if rng.random() < 0.8]
        for day in days + [400] * (n % 2):
            ts = LAST_DAY - timedelta(days=day, hours=-6 * (day % 7 == 3))
            rows.append((ticker, ts, *_random_values(rng, 0.01)))
    epoch = datetime(1970, 1, 1, 6, tzinfo=UTC)
    rows += [
        ("OLD", epoch + timedelta(days=day), *_random_values(rng, 0))
        for day in range(-70, 9, 3)
    ]
    rows += [
        ("FLAT", LAST_DAY - timedelta(days=day), 0.1, 0.1, 5.0) for day in range(30)
    ]
    rows.append(("SINGLE", LAST_DAY + timedelta(days=5), None, None, None))
    return rows


def _generate_staged_bars(rng: Random) -> list[tuple]:
    def random_load_time() -> datetime:
        return LAST_DAY - timedelta(
            days=rng.randrange(60), hours=-14.5, seconds=rng.randint(-1, 1)
        )

    rows = []
    for _ in range(500):
        ticker = rng.choice([*TICKERS[:6], HOT, "NEW", None])
        ts = _random_recent_timestamp(rng, 12) if rng.random() < 0.95 else None
        rows.append(
            (
                rng.randint(-2, 6),
                random_load_time(),
                ticker,
                ts,
                *_random_values(rng, 0.1, 2),
            )
        )
    rows += rows[:40]
    # One bar redelivered in many loads, plus corrections deep inside and just past a run of nulls.
    rows += [
        (load_id, random_load_time(), HOT, LAST_DAY, 1.0, load_id // 3 % 2, None)
        for load_id in range(10, 260)
    ]
    rows += [
        (300, random_load_time(), HOT, LAST_DAY - timedelta(days=day), 9.0, 9.5, 7.0)
        for day in (57, 70)
    ]
    rows.append(
        (
            300,
            random_load_time(),
            TICKERS[-1],
            LAST_DAY - timedelta(days=45),
            9.0,
            None,
            7.0,
        )
    )
    rows.append((301, random_load_time(), None, None, 1.0, 1.0, 1.0))
    return rows


def _generate_responses(rng: Random) -> list[tuple]:
    def random_bar() -> dict | None:
        if rng.random() < 0.03:
            return None
        open_price, close, volume = _random_values(rng, 0.1, 3)
        volume = rng.choice([volume] * 8 + [-0.7, 1e19, 2.0**62])
        epoch_ms = round(
            _random_recent_timestamp(rng, rng.choice([9, 90, 500])).timestamp() * 1000
        )
        ts = epoch_ms if rng.random() < 0.95 else None
        return {"timestamp": ts, "open": open_price, "close": close, "volume": volume}

    rows = [
        (
            i,
            rng.choice([*TICKERS, HOT, "NEW"]),
            _random_recent_timestamp(rng, 9),
            [random_bar() for _ in range(25)],
        )
        for i in range(60)
    ]
    pre_epoch_bar = {"timestamp": -1, "open": 1.0, "close": 2.0, "volume": 3.9}
    return rows + [
        (60, "A", LAST_DAY, None),
        (61, "A", LAST_DAY, []),
        (62, "OLD", LAST_DAY, [pre_epoch_bar]),
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    def random_date() -> date | None:
        return (
            _random_recent_timestamp(rng, 100).date() if rng.random() < 0.75 else None
        )

    raw_backfill_days = [
        None,
        "",
        " 7 ",
        "+10",
        "007",
        "0",
        "-5",
        "2.5",
        "1e2",
        "123456",
        "\t3",
        "3\n",
        "400",
    ]
    tickers = [*TICKERS, HOT, "NEW", "UNKNOWN"]
    rows = [
        (
            i,
            rng.choice(tickers),
            random_date(),
            random_date(),
            rng.choice(raw_backfill_days),
            rng.choice([None, True, False]),
        )
        for i in range(50)
    ]
    rows.append((50, "OLD", date(1969, 11, 5), date(1970, 1, 3), None, False))
    start_dates = [date(2025, 6, 20 + i % 2) for i in range(600)]
    return rows + [
        (100 + i, HOT, start, date(2025, 6, 21), None, True)
        for i, start in enumerate(start_dates)
    ]


def _generate_prediction_log(rng: Random, bars: list[tuple]) -> list[tuple]:
    keys = [bar[:2] for bar in rng.sample(bars, 500) if bar[0] != "Ö"] + [
        ("GHOST", LAST_DAY)
    ]
    edge_case_probabilities = [0.0, 0.3, 0.5, 1.0, math.nan, 1.5, -0.1]
    rows = [
        (
            *rng.choice(keys),
            rng.choice(["new", "New", "old"]),
            rng.choice([0, 1] * 10 + [2]),
            rng.choice(edge_case_probabilities) if rng.random() < 0.3 else rng.random(),
            date(2025, 5, 29) + timedelta(days=rng.randrange(5)),
        )
        for _ in range(1500)
    ]
    trial_model_row = (
        "FLAT",
        LAST_DAY - timedelta(days=3),
        "trial",
        1,
        0.61,
        date(2024, 12, 31),
    )
    return [*rows, *rows[:100], trial_model_row]


def _to_file_rows(contents: list[str]) -> list[tuple]:
    return [(i, LAST_DAY, content) for i, content in enumerate(contents)]


def _format_timestamp_randomly(rng: Random, ts: datetime) -> str:
    return ts.strftime(
        rng.choice(["%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%fZ"])
    )


def _generate_landed_files(rng: Random) -> list[str]:
    def random_line() -> str:
        numbers = [rng.choice(["", "1", "2", "2.0", "2.5"]) for _ in VALUE_FIELDS]
        ts = _format_timestamp_randomly(rng, _random_recent_timestamp(rng, 8))
        return ",".join([rng.choice(["A", "a", HOT, "NEW"]), ts, *numbers])

    def make_csv(lines: list[str], header: str = HEADER) -> str:
        line_sep = rng.choice(["\n", "\r\n"])
        return line_sep.join([header, *lines]) + rng.choice(
            ["", line_sep, line_sep * 2]
        )

    return [
        make_csv([random_line() for _ in range(2500)]),
        make_csv([random_line() for _ in range(2100)] + BAD_LINES[:1]),
        *[
            "",
            "\n",
            HEADER,
            make_csv([]),
            make_csv([random_line()], header=""),
            make_csv(["1,2", "+3,x"], "n,,n"),
        ],
        make_csv([random_line(), "", random_line()], "ticker,date,open,close,volume"),
        make_csv([random_line()], HEADER.upper()),
        make_csv([random_line()], f"{HEADER},note"),
        make_csv(VALID_EDGE_CASE_LINES),
        *[
            make_csv([random_line(), "", bad_line, random_line()])
            for bad_line in BAD_LINES
        ],
        *[make_csv([random_line() for _ in range(12)]) for _ in range(8)],
    ]


def _generate_uploads(rng: Random) -> list[str]:
    def make_upload(header: str, n_rows: int = 70) -> str:
        lines = []
        for i in range(n_rows):
            ts = LAST_DAY - timedelta(days=i - i % 9 // 8)
            values_by_column = {
                "ticker": rng.choice(["A", "A", "A", "b"]),
                "timestamp": _format_timestamp_randomly(rng, ts),
                "return": str(rng.randint(-9, 9) / 100),
                "target": rng.choice("010101012"),
            }
            columns = [name.strip().lower() for name in header.split(",")]
            fields = [
                values_by_column.get(name, str(rng.randint(0, 90))) for name in columns
            ]
            if rng.random() < 0.04:
                fields[rng.randrange(len(fields))] = rng.choice(["", "n/a", " 1"])
            lines.append(",".join(fields[:3] if rng.random() < 0.01 else fields))
        return rng.choice(["\n", "\r\n"]).join([header, "", *rng.sample(lines, n_rows)])

    return [
        "",
        HEADER,
        make_upload(""),
        make_upload(HEADER, 1300),
        make_upload(" Volume ,\tCLOSE,Ticker,TimeStamp,Return"),
        make_upload(f"{HEADER},Target,my note"),
        make_upload(f"return,target,{HEADER}"),
        make_upload("ticker,date,close"),
        make_upload(f"{HEADER},Close"),
        make_upload(f"{HEADER},,"),
    ]
