"""Small edge-case tables. All values, including the malformed ones, are synthetic test data."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from casecast.schema import (
    FEATURES,
    LEVEL,
    MEASURES,
    NUMERIC_COLUMNS,
    REPORT_FIELDS,
    TEXT_FIELDS,
)

NAN = float("nan")

DAYS = [
    "2020-02-28",
    "2020-02-29",
    *(f"2020-03-{day:02d}" for day in (1, 2, 3, 6, 8, 9, 10, 15)),
]
# 02:30 on March 8 falls in the DST gap of the test session's time zone.
CLOCK_TIMES = ["", "", "", " 00:00:00", " 02:30:00", " 23:59:59"]
INVALID_TIMES = [
    None,
    "",
    "2020-02-30",
    "2021-02-29",
    "2020-3-1",
    "20200301",
    " 2020-03-01",
    "2020-03-01 ",
    "2020-03-01T00:00:00",
    "2020-03-01 24:00:00",
    "2020-03-01 10:00:60",
    "2020-03-01 10:00",
    "2020-03-01 10:00:00Z",
    "0000-01-01",
    "２０２０-03-01",
]
# The last two names sort one way by code point and the other way in UTF-16.
COUNTRIES = [
    "alba",
    "alba",
    "alba",
    "Alba",
    "alba ",
    "st. b`ert",
    "côte",
    "côte",
    "NA",
    "",
]
COUNTRIES += [None, 'x, "y"', "～", "\U0001f600"]
SURVEYED = ["alba", "st. b`ert", "côte", "unreported", "silent"]
LOCATIONS = ["A", "A", "A", "a", "A ", "NA", "A_10", "A_2", "É", ""]
NUMERIC_STRINGS = ["", "", "0", "7", "-3", "+5", "007", "2.5", "1e2", "-1.5E-1"]
INVALID_NUMERIC_STRINGS = [
    "NA",
    "NaN",
    "<5",
    "1 204",
    " 5",
    "5.",
    ".5",
    "1d",
    "0x1F",
    "1,5",
    "Infinity",
    "٣",
]

REPORT_TYPES = [
    *((name, pa.string()) for name in TEXT_FIELDS),
    (LEVEL, pa.int32()),
    *((name, pa.float64()) for name in NUMERIC_COLUMNS),
]
FILE_TYPES = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("file_text", pa.string()),
]
START = datetime(2020, 3, 8)


def write(tables: dict[str, pa.Table], output_dir) -> str:
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    reports = _make_reports(rng)
    return {
        "case_reports": reports,
        "report_updates": _make_updates(rng),
        "mask_survey": _make_survey(rng),
        "report_files": _make_report_files(rng),
        "survey_files": _make_survey_files(rng),
        "model_runs": _runs(rng),
        "prediction_log": _make_prediction_log(rng, reports["row_id"].to_pylist()),
    }


def _table(rows, fields):
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _random_time(rng, days=DAYS):
    if rng.random() < 0.15:
        return rng.choice(INVALID_TIMES)
    return rng.choice(days) + rng.choice(CLOCK_TIMES)


def _random_number(rng):
    return rng.choice(
        [None, NAN, 0.0, -4.0, float(rng.randrange(200)), rng.random() * 50]
    )


def _random_report(rng, days=DAYS, countries=COUNTRIES):
    return {
        "location_key": rng.choice(LOCATIONS + [f"B_{i}" for i in range(20)]),
        "report_date": _random_time(rng, days),
        "country_code": rng.choice(["NA", "", None]),
        "country_name": rng.choice(countries),
        LEVEL: rng.choice([0, 1, 2, 3, None]),
        **{name: _random_number(rng) for name in NUMERIC_COLUMNS},
        "new_vaccinated": rng.choice([0.0, None]),
        "population": 1e9 + 0.1,
    }


def _make_reports(rng):
    rows = [_random_report(rng) for _ in range(400)]
    rows += rng.sample(rows, 30)
    rows += [
        _random_report(rng) | {"report_date": text}
        for text in [*INVALID_TIMES, "2020-03-01\n"]
    ]
    rows += [{"location_key": "undated", "country_name": "only undated"}]
    rows += [{"location_key": "stateless", "report_date": "2020-04-01"}]
    rows_with_ids = [row | {"row_id": 3 * i - 20} for i, row in enumerate(rows)]
    rng.shuffle(rows_with_ids)
    return _table(rows_with_ids, [("row_id", pa.int64()), *REPORT_TYPES])


def _make_updates(rng):
    rows = [
        _random_report(
            rng, [*DAYS[5:], "2020-03-12", "2020-04-02"], [*COUNTRIES, "newland"]
        )
        | {
            "update_id": update_id,
            "issued_at": START + timedelta(hours=rng.randrange(4)),
        }
        | ({"population": 2e9} if update_id % 9 == 0 else {})
        for update_id in range(90)
    ]
    rows += rng.choices(rows, k=25)
    rng.shuffle(rows)
    metadata_fields = [("update_id", pa.int64()), ("issued_at", pa.timestamp("us"))]
    return _table(rows, [*metadata_fields, *REPORT_TYPES])


def _make_survey(rng):
    days = [
        "2020-02-29",
        "2020-03-01",
        "2020-03-04",
        "2020-03-05",
        "2020-03-08",
        "2020-03-10",
    ]
    rows = [
        {"date_time": _random_time(rng, days)}
        | {name: _random_number(rng) for name in SURVEYED[:-1] if rng.random() < 0.5}
        for _ in range(30)
    ]
    rows += rng.sample(rows, 4)
    return _table(
        rows, [("date_time", pa.string()), *((name, pa.float64()) for name in SURVEYED)]
    )


def _format_line(rng, fields, separator):
    def format_field(field):
        if separator in field or '"' in field or rng.random() < 0.04:
            return '"' + field.replace('"', '""') + '"'
        return field

    return separator.join(format_field(field or "") for field in fields)


def _make_file_text(rng, header, records, separator):
    lines = [_format_line(rng, header, separator)]
    for fields in records:
        maybe_malformed = rng.choice(
            [fields] * 12 + [fields[:-1], fields[:2], [*fields, ""], [" "], []]
        )
        lines.append(_format_line(rng, maybe_malformed, separator))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _make_files_table(texts):
    rows = [
        {"file_id": 10 - i, "file_name": f"export {i}+é.csv", "file_text": text}
        for i, text in enumerate([*texts, texts[0], ""])
    ]
    return _table(rows, FILE_TYPES)


def _make_report_files(rng):
    def make_record():
        names = [
            "",
            "NA",
            "01",
            "a, b",
            '"',
            'say ""hi""',
            " pad ",
            "back\\",
            "#1",
            "x y",
        ]
        levels = ["0", "1", "+2", "03", "", "-2147483648"] * 4 + [
            "2147483648",
            "1.0",
            " 1",
        ]
        numbers = [rng.choice(NUMERIC_STRINGS) for _ in NUMERIC_COLUMNS]
        numbers[1], numbers[5] = rng.choice(["", "3", "-1"]), ""
        for location in rng.sample([0, 2, 3, 10], rng.choice([0, 0, 0, 0, 1, 2])):
            numbers[location] = rng.choice(INVALID_NUMERIC_STRINGS)
        location = [
            rng.choice(LOCATIONS),
            _random_time(rng),
            "",
            "7",
            "NA",
            rng.choice(COUNTRIES),
        ]
        return [
            *location,
            "001",
            *rng.choices(names, k=7),
            rng.choice(levels),
            *numbers,
        ]

    records_per_file = [
        [make_record() for _ in range(n_records)] for n_records in (60, 0, 90, 1)
    ]
    return _make_files_table(
        [
            _make_file_text(rng, REPORT_FIELDS, records, ",")
            for records in records_per_file
        ]
    )


def _make_survey_files(rng):
    def make_survey_text(countries, days, n_records):
        values = NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS + ["1;2"]
        n_countries = len(countries)
        records = [
            [_random_time(rng, days), *rng.choices(values, k=n_countries)]
            for _ in range(n_records)
        ]
        return _make_file_text(rng, ["DateTime", *countries], records, ";")

    return _make_files_table(
        [
            make_survey_text(["alba", "Alba", "st. b`ert"], DAYS[1:3], 12),
            make_survey_text(['x, "y"', "a;b", "alba", "alba"], [DAYS[2], DAYS[5]], 20),
            make_survey_text(["header only"], DAYS, 0),
            make_survey_text([], [DAYS[7]], 4),
        ]
    )


def _make_model(rng, inputs, hidden_layers):
    def random_weights(size):
        return [rng.uniform(-1, 1) for _ in range(size)]

    countries = sorted({name for name in COUNTRIES if name is not None})
    date_keys = [day.replace("-", "") for day in DAYS]
    means = dict.fromkeys(FEATURES, 9.0) | {"population": 1e9}
    return {
        "inputs": [
            {"name": name, "mean": means[name], "scale": 30.0} for name in inputs
        ],
        "countries": rng.sample(countries, len(countries) - 1),
        "date_keys": ["20200230", *rng.sample(date_keys, len(date_keys) - 1), DAYS[0]],
        "layers": [
            {
                "weights": [random_weights(n_out) for _ in range(n_in)],
                "bias": random_weights(n_out),
            }
            for n_in, n_out in pairwise([len(inputs), *hidden_layers, 1])
        ],
    }


def _runs(rng):
    runs = [
        (
            7,
            "my_experiment",
            1,
            _make_model(rng, rng.sample(FEATURES, len(FEATURES)), [8, 4]),
        ),
        (5, "my_experiment", 1, _make_model(rng, FEATURES, [3])),
        (9, "my_experiment", 0, _make_model(rng, FEATURES[:-1], [3])),
        (11, "my_experiment", 2, None),
        (2, "My_Experiment", 3, _make_model(rng, MEASURES, [])),
        (3, "trials/one", 3, _make_model(rng, ["date_label"], [2, 2])),
    ]
    return pa.Table.from_pylist(
        [
            {
                "run_id": run_id,
                "experiment": experiment,
                "started_at": START + timedelta(hours=hour),
                "run_status": "FINISHED" if model else "FAILED",
                "stored_model": model,
            }
            for run_id, experiment, hour, model in runs
        ]
    )


def _make_prediction_log(rng, row_ids):
    orphan_ids = [9001, 9002]
    row_ids_by_run = {
        1: row_ids[:150] + orphan_ids,
        2: row_ids[100:160],
        3: row_ids[:1],
        4: orphan_ids,
    }
    rows = [
        {
            "row_id": row_id,
            "run_id": run_id,
            "prediction": 1.0 if run_id == 3 else _random_number(rng),
            "scored_at": START + timedelta(minutes=30 * rng.randrange(9)),
        }
        for run_id, ids in row_ids_by_run.items()
        for row_id in ids
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)
