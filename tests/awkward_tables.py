"""Small edge-case tables. All data, including the malformed JSON and the logs, is synthetic.

Values are sampled from short lists so that ties, duplicates and nulls occur in every combination.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_utc

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT, LONG = pa.string(), pa.int64()
DEVICE_TYPE = pa.struct([("serial", TEXT), ("model", TEXT), ("firmware", TEXT)])
MEASUREMENTS_SCHEMA = pa.schema(
    [
        ("measurement_id", LONG),
        ("startTime", TEXT),
        ("exercise_type", TEXT),
        ("year", LONG),
        ("user_id", LONG),
        ("muscle", TEXT),
        ("side", TEXT),
        ("weight_kg", pa.float64()),
        ("device", DEVICE_TYPE),
        ("sample_rate_hz", LONG),
        ("samples", pa.list_(LONG)),
        ("retest_of", LONG),
        ("note", TEXT),
        ("received_at", TIMESTAMP),
    ]
)
LINES_SCHEMA = pa.schema(
    [("file_path", TEXT), ("line_no", LONG), ("landed_at", TIMESTAMP), ("line", TEXT)]
)
REQUESTS_SCHEMA = pa.schema([("user_id", LONG), ("requested_at", TIMESTAMP)])
RULES_SCHEMA = pa.schema([("rule_no", LONG), ("old_text", TEXT), ("new_text", TEXT)])
RUNS_SCHEMA = pa.schema(
    [
        (name, TEXT)
        for name in (
            "job_run_id",
            "application_id",
            "state",
            "input_path",
            "output_path",
        )
    ]
    + [("created_at", TIMESTAMP), ("ended_at", TIMESTAMP)]
)
LOGS_SCHEMA = pa.schema(
    [("object_key", TEXT), ("modified_at", TIMESTAMP), ("body", TEXT)]
)

VALID_START_TIMES = [
    "2019-12-31T23:30:00-05:00",
    "2019-12-31T23:59:59.123456789Z",
    "2020-01-01T00:00:00+18:00",
    "2020-01-01T00:30:00+02:00",
    "2020-01-01 01:00:01",
    "2020-01-01T01:30:01+18:01",
    "2020-01-15T24:00:00Z",
    "2020-01-16",
    "2020-02-29T12:00:00Z\n",
    "2019-12-15t08:00:00z",
    "2019-12-14T10:00:00.1234567890Z",
    "2018-12-31T23:30:00-00:30",
    "1969-12-31T23:59:59Z",
    "2036-02-07T06:28:16Z",
]
INVALID_START_TIMES = [
    None,
    "",
    " 2020-01-01",
    "2019-02-29",
    "2019-1-5",
    "0000-01-01",
    "２０２０-０１-０１",
    "1546300800000",
    "😀",
]
LABELS = [
    None,
    "",
    " ",
    "METER.",
    "meter_endurance",
    "METER_ENDURANCE_ENDURANCE",
    "METER_ENDURANCE/METER_ENDURANCE",
    "￿",
    "😀",
]
CURVES = [
    None,
    [],
    [None],
    [None, None, 7],
    [0, 0, 0],
    [-3, -1, -2],
    [5, 5, 5, 5],
    [9, None, 1],
    [1, 8, 2, None, 8, 3, 4, 2, 7],
    [0, 4, 3, 4, 1, 2, 7, 7, 0, 32767, 5],
    [10, 50, 100, 25, 26, 49, 50, None, 30, 24, 60],
]


def _make_measurements(count: int, ids: list[int], seed: int) -> list[dict]:
    choice = random.Random(seed).choice
    received_times = [
        parse_utc("2020-01-01 00:00:00") + dt.timedelta(seconds=s)
        for s in (-1, 0, 1800, 3600.000001, 7 * 86400, 40 * 86400)
    ]
    devices = [
        None,
        *(
            {"serial": serial, "model": None, "firmware": " "}
            for serial in (None, "", "D1", "D1", "d1")
        ),
    ]
    records = [
        {
            "measurement_id": choice([None, *ids]),
            "startTime": choice(VALID_START_TIMES * 3 + INVALID_START_TIMES),
            "exercise_type": choice(
                ["METER", "METER_ENDURANCE", "REP_COUNT", "METER"] * 4 + LABELS
            ),
            "year": choice([None, 19, 2018, 2019, 2019, 2020, 2020, 2**40]),
            "user_id": choice([None, 7, 7, 7, 8, -1, 2**53 + 1]),
            "muscle": choice([None, "GRIP", "GRIP", "grip"]),
            "side": choice([None, "LEFT", "left", "RIGHT", "Right", "rıght", "LEFT "]),
            "weight_kg": choice([None, 0.0, 70.5, 7400.0]),
            "device": choice(devices),
            "sample_rate_hz": choice([None, 0, -5, 3, 10]),
            "samples": choice(CURVES),
            "retest_of": choice([None] * 8 + [999, *ids[:8]]),
            "note": choice([None, "", "  ", "\t", "é", "é", "two\nlines"]),
            "received_at": choice([None, *received_times]),
        }
        for _ in range(count)
    ]
    return (
        records
        + records[:20]
        + [{**record, "received_at": received_times[0]} for record in records[20:30]]
    )


def _make_upload(index: int, **fields) -> dict:
    start_time = (VALID_START_TIMES + INVALID_START_TIMES)[index % 23]
    return {
        "measurement_id": index,
        "startTime": start_time,
        "exercise_type": LABELS[index % 9],
        "year": 2019,
        **fields,
    }


def _make_lines() -> list[tuple]:
    edge_case_records = [
        _make_upload(
            1, year="2020", user_id=2**53 + 1, note='a "quoted" \\ note\n', samples=[]
        ),
        _make_upload(2, year="n/a"),
        _make_upload(3, year=2019.5),
        _make_upload(4, year=None, coach=None),
        _make_upload(5, year=2018, measurement_id="tmp-1"),
        _make_upload(6, measurement_id=10**23, startTime=1546300800000),
        _make_upload(7, year=" 2019", tags=[]),
        _make_upload(8, year=True, **{"odd.name": 1}),
        {},
    ]
    malformed_lines = [
        "",
        " \t",
        "null",
        "7",
        '"text"',
        "[]",
        "[1]",
        "[null]",
        '[{"year": 2019}, 2]',
        "{'year': 2019}",
        "<html>",
    ]
    valid_line = json.dumps(_make_upload(9, samples=[1, 2, 3]))
    trailing_data_lines = [
        valid_line + " x",
        valid_line + ",",
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"[{valid_line}] []",
    ]
    old_records = [
        _make_upload(
            n, weight_kg=70, device={"serial": "D1", "firmware": 1.8}, tags=None
        )
        for n in range(10, 20)
    ]
    calibrated_device = {
        "serial": "D2",
        "firmware": "2.10",
        "calibration": {"zero": 1, "gain": 0.98},
    }
    new_records = [
        _make_upload(
            n,
            weight_kg=70.25,
            device=calibrated_device,
            tags=["a"],
            battery_pct=n,
            samples=[1, None],
        )
        for n in range(20, 46)
    ]
    files = {
        "odd.json": (
            "2019-03-31 23:59:59",
            [
                *edge_case_records,
                *malformed_lines,
                valid_line[:-3],
                valid_line[:-1],
                "  " + valid_line,
            ],
        ),
        "early 100% + [1] (2).json": (
            "2019-04-01 00:00:00",
            [*old_records, old_records[:2], old_records[0]],
        ),
        "parts.json/é/chunk-0": ("2019-12-31 23:59:59", new_records[:10]),
        "late.json": ("2020-01-01 00:00:00", new_records[10:]),
        "followed~piece2~.json": (
            "2019-05-01 00:00:00",
            [*trailing_data_lines, valid_line],
        ),
        "nothing.json": ("2020-07-01 00:00:00", ["", "{broken"]),
    }
    ignored_paths = [
        "a.jsonl",
        "B.JSON",
        "c.json.gz",
        "_d.json",
        ".e.json",
        "old/f.json",
        "parts.json/_g",
        "_h.json/i",
        "parts.json/.j/k",
    ]
    files.update(
        {
            path: ("2019-06-01 00:00:00", [_make_upload(50), "{broken"])
            for path in ignored_paths
        }
    )
    return [
        (
            path,
            line_no,
            parse_utc(landed_at),
            line if isinstance(line, str) else json.dumps(line),
        )
        for path, (landed_at, lines) in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_runs() -> list[tuple]:
    choice = random.Random(3).choice
    start_time = parse_utc("2020-01-01 00:00:00")
    timestamps = [start_time + dt.timedelta(hours=hour) for hour in range(9)]
    states = [
        "SUCCESS",
        "FAILED",
        "FAILED",
        "failed",
        "CANCELLED",
        "CANCELLING",
        "RUNNING",
    ]
    return [
        (
            f"run {n}",
            f"app+{n % 3}",
            choice(states),
            None,
            choice([None, "a", "a", "A", "b"]),
            choice(timestamps),
            choice([None, *timestamps]),
        )
        for n in range(80)
    ]


def _make_logs() -> list[tuple]:
    rng = random.Random(4)
    stdout_lines = [
        "session opened",
        "reading and transforming x",
        "writing output",
        "job finished",
        " job finished",
        "Job finished",
        "",
    ]
    stderr_lines = [
        "20/01/01 10:59:59 ERROR Guard: gave up: twice",
        "20/01/01 11:00:00 ERROR Guard: ",
        "20/01/01 10:00:00 WARN Rows: the word ERROR in a message",
        "20/02/29 23:59:59 WARN Rows: é 名前",
        "99/12/31 00:00:00 INFO Board: done",
        "19/02/29 10:00:00 ERROR Guard: no such day",
        "20/01/01 24:00:00 INFO Board: no such time",
        "20/01/01 10:00:00 DEBUG Board: no such level",
        "20/01/01 10:00:00 INFO Board2: no such logger",
        "20/01/01 10:00:00 INFO Board:",
        "Caused by: a.Failure: first: second",
        "Caused by: b.Bare",
        "Caused by: ",
        "Caused by: c.Loud: an ERROR of its own",
        " Caused by: d.Indented",
        "",
    ]

    def generate_body(lines: list[str]) -> str:
        sampled_lines = rng.choices(lines, k=rng.randrange(8))
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r"]) for line in sampled_lines
        )
        return text.rstrip("\r\n") if rng.random() < 0.3 else text

    prefixes = [f"logs/applications/app+{n % 3}/jobs/run {n}" for n in range(10, 90)]
    logs = [
        (f"{prefix}/SPARK_DRIVER/stdout.gz", generate_body(stdout_lines))
        for prefix in prefixes
    ]
    logs += [
        (f"{prefix}/SPARK_DRIVER/stderr.gz", generate_body(stderr_lines))
        for prefix in prefixes
    ]
    other_log_paths = [
        "SPARK_EXECUTOR/1/stderr.gz",
        "spark_driver/stdout.gz",
        "SPARK_DRIVER/gc.log.gz",
        "SPARK_DRIVER/x/stderr.gz",
    ]
    logs += [
        (f"logs/applications/app+0/jobs/run 0/{path}", stderr_lines[0])
        for path in other_log_paths
    ]
    return [
        (key, parse_utc("2020-01-01 00:00:00") + dt.timedelta(minutes=n), text)
        for n, (key, text) in enumerate(logs)
    ]


def write(output_dir: Path, empty: bool = False) -> None:
    ids = [*range(1, 120), 2**53 + 1, 2**53 + 2, -4]
    rules = [
        (5, "X", "METER_ENDURANCE"),
        (1, "METER", "X"),
        (9, ".", "$1\\"),
        (2, "", "?"),
        (3, " ", None),
        (4, "X", "X"),
        (8, " ", ""),
    ]
    measurements = _make_measurements(400, ids, seed=1)
    tables = {
        "measurements": (MEASUREMENTS_SCHEMA, measurements),
        "measurement_resends": (
            MEASUREMENTS_SCHEMA,
            _make_measurements(40, [*ids[::3], 500, 501], seed=2)
            + measurements[100:130],
        ),
        "measurement_lines": (LINES_SCHEMA, _make_lines()),
        "erasure_requests": (
            REQUESTS_SCHEMA,
            [(7, None), (7, None), (None, None), (2**53, None), (12, None)],
        ),
        "label_rules": (RULES_SCHEMA, rules),
        "job_runs": (RUNS_SCHEMA, _make_runs()),
        "driver_logs": (LOGS_SCHEMA, _make_logs()),
    }
    for name, (schema, records) in tables.items():
        row_dicts = [
            record if isinstance(record, dict) else dict(zip(schema.names, record))
            for record in records
        ]
        pq.write_table(
            pa.Table.from_pylist([] if empty else row_dicts, schema),
            output_dir / f"{name}.parquet",
        )
