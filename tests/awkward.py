"""A small set of edge-case input tables. All data, including the malformed text, is synthetic.

Reports cluster around year ends, month ends, DST transitions and time block boundaries. A third of the observations
are duplicates of one report, timestamps have fractional seconds, and stations lie at the poles, on both sides of the
date line and at identical coordinates.
"""

import random
from datetime import datetime, timedelta

from tests.support import (
    CSV_HEADER,
    STATION_HISTORY_ROW,
    at,
    csv_line,
    make_observation,
    make_raw_report,
)

HOT_STATION = "00000000001"
POSITIONS = {
    HOT_STATION: (40.0, -100.0),
    "00000000002": (40.0, -100.0),
    "00000000003": (40.005, -100.0),
    "00000000004": (41.0, -101.0),
    "0000000000é": (39.2, -98.5),
    "EAST": (10.0, 179.999),
    "WEST": (10.0, -179.999),
    "POLE": (90.0, 15.0),
    "NEAR POLE": (89.2, -170.0),
    "": (-33.0, 151.0),
    "NOWHERE": (0.0, 0.0),
    "BEYOND": (91.0, float("nan")),
}
PERIOD_STARTS = [
    "1969-12-31",
    "2022-12-31",
    "2023-03-11 12:00",
    "2023-11-04 12:00",
    "2023-12-31",
    "2024-03-09 12:00",
]
PERIOD_STARTS += ["2024-08-31", "2024-09-21", "2024-09-30"]

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T01:00:00",
    "2024-09-03T24:00:00",
    "2024-09-03T01:00:60",
    " 2024-09-03T01:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-09-03T01:00:00\n",
    "2024-09-03 01:00:00",
    "24-09-03T01:00:00",
    "2024-09-03T01:00:00Z",
    "2024-09-03",
]
INVALID_TIMESTAMPS += [
    "0000-01-01T00:00:00",
    "2024-09-03T01:00:00.5",
    "２０２４-09-03T01:00:00",
]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "NaN",
    "5d",
    "1e3",
    ".5",
    "5.",
    "+",
    "--1",
    "1 2",
    "\t12",
    "12\n",
    "١٢",
    " +12 ",
    "-0",
    "012.3",
]
UNEXPECTED_PATHS = [
    "2024/a.old.csv",
    "2024/a.csv.bak",
    "2024/a.CSV",
    "2024/old/a.csv",
    "temp/a.csv",
    "2024_old/a.csv",
    "a",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_reports = _make_raw_reports(rng)
    return {
        "observations": _make_observations(rng),
        "raw_observations": raw_reports,
        "station_file_lines": _make_file_lines(rng, raw_reports),
        "station_history": _make_station_list(),
        "locations": _make_locations(),
        "regions": [
            (1, "AA", "OLD", "OLD", "T1"),
            (2, "AA", "NORTH", None, "T1"),
            (3, "BB", "NORTH", "COAST", "T2"),
            (4, "CC", None, "LOST", "T1"),
            (5, None, "NONE", "NONE", None),
            (6, "", "BLANK", "", "T9"),
        ],
        "region_lines": list(
            enumerate(
                [
                    "AA,NORTH,,T1",
                    "AA,NORTH,,T1",
                    '"BB","S, ""W""",é,T2,more',
                    "",
                    "CC,x",
                    'DD,a,b,c,"d',
                    ",,,",
                ]
            )
        ),
        "raw_time_zones": [
            ("T1", "ONE | TWO", "UTC - 6"),
            ("T1", 'QUOTED "TAB"\t', "UTC - 07"),
            ("T2", "", "UTC +12"),
            (None, None, "5"),
            (None, None, None),
            ("T3", " LINE\nBREAK\\ ", "UTC + 0"),
            *[
                ("T4", "ODD", offset)
                for offset in ("", "UTC -3", "UTC +5:30", "UTC - 6 ", "UTC +123", "+")
            ],
        ],
        "watched_stations": [
            (HOT_STATION,),
            (HOT_STATION,),
            ("00000000003",),
            ("UNKNOWN",),
            ("",),
        ],
    }


def make_edge_case_files() -> dict[str, list[str]]:
    """Return the lines in `station_file_lines`, grouped by file path."""
    files: dict[str, list[str]] = {}
    for path, _, line in sorted(make_edge_case_tables()["station_file_lines"]):
        files.setdefault(path, []).append(line)
    return files


def _make_timestamps(rng: random.Random, station: str | None) -> list[datetime]:
    step_minutes = (
        [20, 60, 60]
        if station == HOT_STATION
        else [0, 30, 120, 121, 240, 420, 480] + [60] * 90
    )
    timestamps = []
    for start in map(at, PERIOD_STARTS):
        ts = start
        while ts < start + timedelta(days=2):
            timestamps.append(
                ts + timedelta(microseconds=rng.choice([0] * 40 + [1, -1, 500_000]))
            )
            ts += timedelta(minutes=rng.choice(step_minutes))
    return timestamps


def _make_observations(rng: random.Random) -> list[dict]:
    rows = []
    for station in [*POSITIONS, "UNLISTED", None]:
        slp, tmp = 29.7, 50.0
        for ts in _make_timestamps(rng, station):
            slp = round(
                slp
                + rng.choice([-0.04, -0.03, -0.02, 0, 0.02, 0.03, 0.04])
                + (29.7 - slp) * 0.05,
                2,
            )
            tmp = rng.choice([tmp] * 9 + [round(rng.uniform(0, 100), 2)])
            row = make_observation(
                0, ts, station=station, slp=slp, tmp=tmp, wnd=rng.randrange(40) / 2
            )
            row |= {
                "prp": rng.choice([0.0] * 7 + [0.01, 0.25]),
                "vis": rng.choice([0.61, 0.62, 3.0, 10.0]),
            }
            if rng.random() < 0.1:
                edge_values = [
                    None,
                    float("nan"),
                    float("inf"),
                    float("-inf"),
                    -1.0,
                    10.0,
                    20.0,
                    35.0,
                    295.3,
                    39.37,
                    1831.82,
                ]
                row[rng.choice(["wnd", "cig", "vis", "tmp", "dew", "slp", "prp"])] = (
                    rng.choice(edge_values)
                )
            if rng.random() < 0.02:
                row[rng.choice(["obs_date", "source", "report_type", "loaded_at"])] = (
                    None
                )
            rows.append(row)
            if rng.random() < 0.1:
                nearby_ts = ts + timedelta(minutes=rng.choice([0, 10, 30, -30, 31]))
                rows += [
                    row
                    | {
                        "obs_date": nearby_ts,
                        "report_type": "FM-12",
                        "slp": round(slp + 0.03, 2),
                    }
                ] * 2
    hot_key_row = make_observation(0, "2024-09-01 00:00", station=HOT_STATION)
    rows += [
        hot_key_row | {"slp": rng.choice([29.5, 29.7, 29.9])}
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return [row | {"id": 3 * i - 100} for i, row in enumerate(rows)]


def _make_raw_reports(rng: random.Random) -> list[dict]:
    rows = []
    for station in [HOT_STATION, "00000000002", "00000000009", None]:
        slp_tenths = 10100
        for ts in _make_timestamps(rng, station):
            slp_tenths += rng.randrange(-12, 11)
            direction = rng.choice([0, 22, 23, 337, 338, 360, 361, 999])
            row = make_raw_report(
                f"{ts.year}-{ts.month}-{ts.day}T{ts.hour}:{ts.minute}:{ts.second}",
                station=station,
                source=rng.choice(["7", "7", None]),
                slp=f"{slp_tenths:05d},{rng.choice('1237')}",
                wnd=f"{direction:03d},1,N,{rng.choice([0, 22, 23, 112, 9999])}",
                aa1=rng.choice([None, "", "01", "01,0003,9,5", "99,9999,9,9"]),
                file_year=rng.choice([max(ts.year, 2023)] * 30 + [2023, 2024]),
                landed_at=ts.replace(microsecond=0)
                + timedelta(minutes=rng.choice([10] * 20 + [360, 361, 3000])),
            )
            rows.append(row)
            if rng.random() < 0.1:
                resent_at = row["landed_at"] + timedelta(minutes=rng.choice([0, 5]))
                rows.append(
                    row
                    | rng.choice(
                        [
                            {},
                            {"slp": f"{slp_tenths - 9},1", "landed_at": resent_at},
                            {"tmp": "+0160"},
                        ]
                    )
                )
    rows += [make_raw_report(ts) for ts in INVALID_TIMESTAMPS]
    rows += [
        make_raw_report(report_type=report_type)
        for report_type in (None, "FM-12", "FM-15 ", "fm-15", "SOD  ")
    ]
    for number in EDGE_CASE_NUMBERS:
        rows += [
            make_raw_report(tmp=number),
            make_raw_report(wnd=f"{number},,,{number},1"),
            make_raw_report(aa1=f"01,{number}"),
        ]
    rows += [
        make_raw_report(**{field: None})
        for field in ("wnd", "cig", "vis", "tmp", "dew", "slp")
    ]
    rng.shuffle(rows)
    return rows


def _make_file_lines(rng: random.Random, raw_reports: list[dict]) -> list[tuple]:
    files: dict[str, list[str]] = {}
    for report in raw_reports:
        line = csv_line(report)
        if "\n" not in line:
            files.setdefault(
                f"{report['file_year']}/{report['station'] or '00000000009'}.csv",
                [CSV_HEADER],
            ).append(line)
    valid_line = csv_line(make_raw_report(station="00000000008"))
    files[f"2024/{HOT_STATION}.csv"] += [
        "",
        CSV_HEADER,
        valid_line[:-3],
        valid_line + ",extra",
        valid_line + ',"open',
        " ",
    ]
    files["2024/00000000008.csv"] = [
        '"REM",DATE,"STATION",TMP,TMP,REPORT_TYPE,tmp',
        '"says ""FM-15"", é",2024-09-03T01:00:00, 008 ,"+0010,1",second,"",x',
        '"' + 'long, ""remark"" ' * 5000 + '",2024-09-03T02:00:00,"""",,,FM-12,',
    ]
    files["2024/header only.csv"] = [CSV_HEADER]
    files["2022/error+page.csv"] = ["<html>", "FM-15 feed is down", "</html>"]
    for unexpected_path in UNEXPECTED_PATHS:
        files[unexpected_path] = [CSV_HEADER, valid_line]
    lines = [
        (path, 5 + 2 * i, line)
        for path, content in files.items()
        for i, line in enumerate(content)
    ]
    rng.shuffle(lines)
    return lines


def _make_station_list() -> list[dict]:
    overrides = [
        {},
        {},
        {"station_name": None},
        {"wban": "0002", "station_name": ' A "B",\r\nC\\ '},
        {"wban": "003"},
    ]
    overrides += [
        {"wban": "00009", "state": "BB"},
        {"usaf": None, "wban": None},
        {"wban": "00004", "state": ""},
    ]
    overrides += [
        {"usaf": f"9{i:05d}", "elev_m": f"{metres:+.1f}"}
        for i, metres in enumerate(range(-875, 9000, 250))
    ]
    for field in ("lat", "lon", "elev_m"):
        overrides += [
            {"usaf": "888888", field: number} for number in [*EDGE_CASE_NUMBERS, None]
        ]
    overrides += [
        {"end_date": date}
        for date in (None, "", "2024", "20230229", "20241301", " 20240101", "202401011")
    ]
    return [STATION_HISTORY_ROW | override for override in overrides] + [{}]


def _make_locations() -> list[dict]:
    states = ["AA", "AA", "AA", "BB", "BB", "BB", "BB", "CC", "aa", "", None, "AA"]
    rows = [
        {
            "station": HOT_STATION,
            "station_name": "FORMER",
            "state": "BB",
            "lat": 1.0,
            "lon": 1.0,
        },
        {"state": "AA"},
    ]
    rows[0] |= {"begin_date": at("2023-01-01 12:00"), "end_date": at("2023-12-31")}
    periods = [
        ("2023-11-05", "2024-03-09"),
        (None, "2023-03-11"),
        ("2024-09-01", None),
        ("2024-01-01", "2023-01-01"),
    ]
    for i, ((station, (lat, lon)), state) in enumerate(zip(POSITIONS.items(), states)):
        begin, end = (day and at(day) for day in periods[i % 4])
        icao = {
            "POLE": "SAME",
            "NOWHERE": "SAME",
            "EAST": "SAME",
            "": "",
            "BEYOND": "",
        }.get(station)
        rows.append(
            {
                "station": station,
                "station_name": "ONE",
                "state": state,
                "icao": icao,
                "lat": lat,
                "lon": lon,
            }
        )
        rows[-1] |= {"begin_date": begin, "end_date": end}
    rows += [
        {
            "station": f"CHAIN{i:02d}",
            "lat": 50 + 0.0089 * i + 0.001 * (i // 12),
            "lon": 8.0,
        }
        for i in range(20)
    ]
    return [row | {"location_id": location_id} for location_id, row in enumerate(rows)]
