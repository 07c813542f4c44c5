"""A small snapshot of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.support import LOCATION_HEADER, OBSERVATION_HEADER, make_export_text

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 8)

LOCATIONS = [
    (1, 10.0, 20.0, 100.0, "UTC", "UTC", "b6ffaf4cf6ff788f93daeec5f033047dea5f5c6b"),
    (2, 10.0000001, 20.0, None, None, None, "b6ffaf4cf6ff788f93daeec5f033047dea5f5c6b"),
    (4, 10.006, 20.0, 140.0, "utc", "", None),
    (5, 10.013, 20.0, NAN, None, None, "stale"),
    (7, 10.2, 20.1, 900.0, "UTC", "UTC", None),
    (10, -0.0, -0.0000001, 0.0, None, None, None),
    (11, 0.0005, -0.0005, 3.0, None, None, None),
    (12, 0.0078125, 0.0, INF, None, None, None),
    (20, -16.5, 179.999, 5.0, None, None, None),
    (21, -16.5, -179.999, 6.0, None, None, None),
    (22, -16.6, 180.0, 7.0, None, None, None),
    (30, 90.0, 0.0, 1.0, None, None, None),
    (31, 90.0, 135.0, 2.0, None, None, None),
    (32, 89.9, -45.0, 3.0, None, None, None),
    (33, -89.8, 60.0, 2800.0, None, None, None),
    (40, 95.0, 1200.0, 1.0, None, None, None),
    (-3, NAN, 10.0, 1.0, None, None, None),
]

EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "NA",
        "nan",
        "None",
        "inf",
        "-Infinity",
        "61F",
        "1d",
        "0x1p2",
        "12,5",
        "1e999",
    ),
    *(
        "-0",
        "0",
        "5.",
        ".5",
        "+2",
        " 12e-1 ",
        "\t4",
        "1_0",
        "٣",
        ".",
        "-99.9",
        "60.0",
        "-90",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *("", "NA", " ", "pending", "2024-04"),
    *("2024-02-30T00:00", "2024-03-10T24:00", "2024-3-9T01:00"),
    *(
        "2024-03-09T01:00:60",
        "2024-03-09T01:00:00.5",
        "2024-03-09t01:00",
        "2024-03-09T01:00+0300",
    ),
    *(" 2024-03-10T02:30 ", "2024-03-10 02:30:15Z", "2024-11-03T01:30-05:00"),
    "1969-12-31T23:59:59",
]
EDGE_CASE_PAYLOADS = [
    *(
        "{}",
        "",
        "null",
        "7",
        '"text"',
        '[{"temperature": 1}]',
        "{'temperature': 1}",
        "{broken",
    ),
    *(
        '{"temperature": 1} and more',
        '{"temperature": 1},{"a": 2}',
        '{"temperature": 1}}',
    ),
    '{"temperature_2m": null, "temperature": 5}',
    '{"temperature_2m": "warm", "temperature": 5, "precipitation": " 2.5e0 "}',
    '{"temperature": true, "precipitation": [1], "remark": 12, "pm2.5": {"a": 1}}',
    ' {\n"Temperature" : 3, "temperature " : 4, "": 1, "remark": "NA", "pm2.5": "1e2"} ',
    '{"rem\\u0061rk": " a \\"b\\" \\u00f1\\n", "utc_offset_seconds": -16200, "temperature": 1E2}',
    '{"temperature": 0.1234567890123456789012345678901234567890123, "remark": null}',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    files = _make_export_files(rng)
    lines = [
        (path, 7 * i - 20, line)
        for path, text in {**files, "unlisted.csv": "a\n"}.items()
        for i, line in enumerate(text.split("\n") if text else [])
    ]
    rng.shuffle(lines)
    return {
        "export_files": [(path, START + timedelta(rng.randrange(6))) for path in files],
        "export_lines": lines,
        "station_rows": _station_rows(),
        "observation_rows": _make_observation_rows(rng),
        "locations": LOCATIONS,
        "raw_climate": _make_raw_rows(rng),
        "climate_metrics_staging": _make_staged_rows(rng),
        "climate_metrics": _make_curated_rows(rng),
    }


def _make_export_files(rng: random.Random) -> dict[str, str]:
    def make_rows(ids: list[str], n_rows: int, step_minutes: int) -> list[str]:
        return [
            f"{rng.choice(ids)},{START + timedelta(minutes=step_minutes * i):%Y-%m-%dT%H:%M},"
            f"{rng.gauss(10, 3):.1f},{rng.choice([0, 0, 0.4])}"
            for i in range(n_rows)
        ]

    valid_export = make_export_text(
        ["0,10,20,100,0,UTC,UTC", "1,30,40,,3600,NA,"], make_rows(["0", "1"], 90, 240)
    )
    dirty_rows = [f'3,2024-03-09T01:00,"{text}","{text}"' for text in EDGE_CASE_NUMBERS]
    dirty_rows += [f"3.0,{time},1,2" for time in EDGE_CASE_TIMESTAMPS]
    dirty_rows += [
        "",
        "   ",
        "3",
        "3,2024-03-09T02:00,1,2,surplus",
        OBSERVATION_HEADER,
        ",,,",
    ]
    dirty_rows += [
        f"{local_id},2024-03-09T03:00,4,5"
        for local_id in ("", "x", "3.5", "9", "8", "-0", "1e0")
    ]
    no_id_header = "time,temperature"
    single_observation = ["2024-03-09T01:00,7"]
    return {
        "usual.csv": valid_export,
        "usual (1).csv": valid_export.replace("\n", "\r\n"),
        "Ärger [2]+%20{a}*.csv": valid_export.replace("100", "101") + "\n",
        "\U0001f327.csv": valid_export.rpartition("\n")[0],
        "～.csv": valid_export.upper(),
        "_hidden.csv": make_export_text(["0,-16.5,179.999"], make_rows(["0"], 5, 60)),
        ".dotted.csv": make_export_text(["0,-0.0,-0.0000001"], make_rows(["0"], 5, 60)),
        "at 12:30.csv": make_export_text(["0,0.0078125,0"], make_rows(["0"], 5, 60)),
        "mast.csv": make_export_text(
            ["5,10.0000004,20,55"], make_rows(["5"], 2500, 10)
        ),
        "dirty.csv": make_export_text(
            [
                "3,north,1",
                "3,50,60",
                "3,51,61",
                "8,,2",
                "0,1,2,x,1.5",
                "1,3,4",
                ",5,6",
                " ",
            ],
            dirty_rows,
        ),
        "aliases.csv": make_export_text(
            ['7,"Hill, ""top""",50,60,9,"A,B",kept,lost,60,1'],
            [
                '2024-03-09 04:00:00,7,"wet, ""very""",0.5,1,2,3,4,5,,a""b',
                '2024-03-09 05:00:00,7,"",NA,,9,null,x,,-60.0,\\ø\t',
            ],
            'Station ID,Site Name,Lat,LNG,Elev (m),"TZ",Owner,Remark,utc_offset_seconds,lat',
            "\n\n Timestamp ,Station ID,Remark,Precipitation (mm),Temperature,temperature_2m (°C),"
            "PM2.5,pm2.5,,UTC_OFFSET_SECONDS,Wind (km/h) %",
        ),
        "no ids.csv": make_export_text(
            ["1,1", "x,1"], single_observation, "lat,lon", no_id_header
        ),
        "no ids, two sites.csv": make_export_text(
            ["1,2", "1,3"], single_observation, "lat,lon", no_id_header
        ),
        "no id in rows.csv": make_export_text(
            ["0,1,4"], single_observation, observation_header=no_id_header
        ),
        "no time.csv": make_export_text(
            ["0,2,2"], ["0,1"], LOCATION_HEADER, "location_id,temperature"
        ),
        "no measure.csv": make_export_text(
            ["7,2,3"], single_observation, observation_header="time,location_id"
        ),
        "no rows.csv": make_export_text(["0,2,4"], ["", ""]),
        "no second header.csv": f"{LOCATION_HEADER}\n0,2,5\n\n",
        "no locations.csv": make_export_text([], ["0,2024-03-09T01:00,1,1"]),
        "blank first.csv": "\n" + valid_export,
        "plain.csv": 'A b,a B,"c,d"\r\n1,NA\r\n1,NA\r\n  \r\n"x""y",a\rb,3,4',
        "header only.csv": "a,b",
        "empty.csv": "",
        "empty too.csv": "",
        "old/usual.csv": valid_export,
        "year=2024/usual.csv": valid_export,
        "folder.csv/usual.csv": valid_export,
        "usual.CSV": valid_export,
        "usual.csv.tmp": valid_export,
        "_SUCCESS": "",
        ".usual.csv.crc": "not a checksum",
    }


def _station_rows() -> list[tuple]:
    def make_file_rows(file_name: str, day_offset: int, *rows: str) -> list[tuple]:
        padded_rows = ([*row.split("|"), *[None] * 7][:7] for row in rows)
        return [
            (file_name, 2 + i, *row, START + timedelta(day_offset))
            for i, row in enumerate(padded_rows)
        ]

    return [
        *make_file_rows(
            "a.csv", 0, "0|10|20|100|0|UTC|UTC", "1|30|40|5|19800|X|", "1|31|41|6|0"
        ),
        *make_file_rows(
            "B.csv",
            0,
            "4|10.0000004|20|100.0|-16200|UTC|UTC",
            "5|30|40||64801",
            "6|x|1",
        ),
        *make_file_rows(
            "c.csv", 1, "0.0|10|20|1e2|64800|utc|UTC", "2|-0|-0.0000001|-0|x", "|7|7"
        ),
        *make_file_rows("d.csv", 3, "|10|20|100|0|UTC|UTC", "|bad|20"),
        *make_file_rows(
            "e.csv",
            4,
            "0|0|-0.0000001|0",
            "1|-16.5|179.999|5",
            "9007199254740992|8|8|8",
        ),
        *make_file_rows("f.csv", 9, "0|30.0000002|40|5|0|X"),
    ]


def _make_observation_rows(rng: random.Random) -> list[tuple]:
    rows, line_no = [], count(10)

    def add_row(
        file_name: str,
        local_id: str | None,
        time: datetime | str | None,
        *measures: object,
    ) -> None:
        time_text = f"{time:%Y-%m-%dT%H:%M:%S}" if isinstance(time, datetime) else time
        extras = [
            f"{rng.gauss(60, 9):.0f}",
            rng.choice(["3.5", "9", None, "calm"]),
            None,
        ]
        fields = [None if value is None else str(value) for value in measures]
        received_at = START + timedelta(
            hours=rng.choice([0, 5, 30, 31, 100, 400]), microseconds=5
        )
        rows.append(
            (
                file_name,
                next(line_no),
                local_id,
                time_text,
                *fields,
                *extras,
                received_at,
            )
        )

    for step in range(2500):
        temperature = rng.choice(
            [round(rng.gauss(10, 1), 1)] * 30 + [35, -15, -99.9, None]
        )
        add_row(
            "a.csv",
            "0",
            START + timedelta(minutes=7 * step),
            temperature,
            rng.choice([0, 0.3]),
        )
    for file_name, local_id in [
        ("a.csv", "1"),
        ("B.csv", "4"),
        ("B.csv", "5.0"),
        ("d.csv", None),
    ]:
        for step in range(150):
            time = START + timedelta(hours=rng.randrange(240))
            add_row(
                file_name,
                local_id,
                time,
                rng.choice([1, 12, 23, None]),
                rng.choice([0, 4, 9, -30]),
            )
    # Use long flatlines at irregular intervals so runs and spikes hit midnight and the gap limits.
    for file_name, local_id in [("c.csv", "2"), ("e.csv", "1")]:
        time, temperature = START, "0"
        for step in range(400):
            time += timedelta(
                seconds=rng.choice([3600] * 9 + [10800, 10801, 21600, 21601])
            )
            if rng.random() < 0.15:
                temperature = rng.choice(
                    ["0", "-0", "5.", "5.0", "15.1", "25.1", "25.2"]
                )
            add_row(
                file_name,
                local_id,
                time,
                rng.choice([temperature] * 12 + ["NA", "40"]),
                "-0",
            )
    for text in [*EDGE_CASE_NUMBERS, None]:
        add_row("f.csv", "0", START, text, "1")
        add_row("f.csv", "0", START, "1", text)
    for text in [*EDGE_CASE_TIMESTAMPS, None]:
        add_row("f.csv", "0", text, "61F", 25)
    for file_name in ("a.csv", "c.csv", "d.csv", "e.csv", "unknown.csv"):
        for local_id in (
            None,
            "",
            "NA",
            "x7",
            "1.5",
            "6",
            "9007199254740992",
            " +0e3 ",
        ):
            add_row(file_name, local_id, START, 1, 1)
    return rows


def _make_raw_rows(rng: random.Random) -> list[tuple]:
    def make_row(location_id: int, hours: float, payload: str) -> tuple:
        file_name = rng.choice(["a.csv", "usual.csv", "no rows.csv", "gone.csv"])
        loaded_at = START + timedelta(rng.randrange(4))
        return (
            location_id,
            START + timedelta(hours=hours),
            payload,
            file_name,
            loaded_at,
        )

    rows = [make_row(4, i, payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)]
    for _ in range(900):
        temperature = rng.randrange(9)
        precipitation = rng.choice([0, 1, 2.5])
        payload = {"temperature_2m": temperature, "precipitation_mm": precipitation}
        hours = rng.randrange(200) * 3 + rng.choice([0] * 9 + [1 / 3600])
        rows.append(make_row(rng.choice([1, 1, 2, 99]), hours, json.dumps(payload)))
    return [(3 * i + 1, *values) for i, values in enumerate(rows)]


def _make_staged_rows(rng: random.Random) -> list[tuple]:
    coordinates = [location[1:3] for location in LOCATIONS] + [
        (None, 1.0),
        (9.0, INF),
        (9.0, 20.0),
    ]
    measures = [None, NAN, -INF, 0.0, -0.0, -0.04, 0.05, 0.25, 0.35, 7.0, 1234.55]
    rows = [
        (
            date(2023, 12, 29) + timedelta(rng.randrange(5)),
            rng.choice([None, 0, 1]),
            *rng.choice(coordinates + [(10.0, 20.0)] * 10),
            rng.choice([None, NAN, 1.5]),
            rng.choice([None, "", ' Øst "x", y ']),
            None,
            *rng.choices(measures, k=2),
            rng.choice(["day"] * 9 + ["month"]),
        )
        for _ in range(400)
    ]
    return rows + rows[:40]


def _make_curated_rows(rng: random.Random) -> list[tuple]:
    anomalies, rows = [0.0], []
    for _ in range(1095):
        anomalies.append(
            0.8 * anomalies[-1] + rng.gauss(0, 2) * rng.choice([1] * 30 + [4])
        )
    day_ranges = {
        location[0]: range(rng.randrange(500), 1095) for location in LOCATIONS[:-4]
    }
    day_ranges |= {99: range(600, 1095), 40: range(900, 1095)}
    day_ranges |= {33: range(1), 12: range(0), 5: range(1095)}
    for location_id, day_range in day_ranges.items():
        for offset in day_range:
            if rng.random() < 0.03 or offset % 200 < location_id % 10:
                continue
            seasonal_mean = 10 * math.cos(offset / 58.1) + location_id / 3
            temperature = round(
                seasonal_mean + anomalies[offset] + rng.gauss(0, 0.5), 1
            )
            temperature += 2 * (location_id == 4 and offset > 700)
            precipitation = rng.choice(
                [0.0, 0.0, 0.0, 0.9, 1.0, round(rng.expovariate(0.2), 1)]
            )
            precipitation *= not (location_id % 2 and 820 < offset < 900)
            day = date(2021, 1, 1) + timedelta(offset)
            measures = (0.1, 0.0) if location_id == 5 else (temperature, precipitation)
            rows.append((location_id, day, "day", *measures, None))
            if rng.random() < 0.04 and location_id != 5:
                revised_measures = rng.choices([None, NAN, INF, 55.0, -0.0], k=2)
                aggregations = [("day", None)] * 3 + [("month", None), ("day", "7d")]
                level, window = rng.choice(aggregations)
                rows.append((location_id, day, level, *revised_measures, window))
    for offset in range(40):
        rows.append(
            (
                -3,
                date(1969, 12, 20) + timedelta(offset),
                "day",
                offset % 7 + 0.0,
                1.0,
                None,
            )
        )
    return [
        (2 * i, *row, datetime(row[1].year, row[1].month, rng.choice([1, row[1].day])))
        for i, row in enumerate(rows)
    ]
