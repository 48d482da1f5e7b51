"""Small test tables covering edge cases. All data is synthetic, including the malformed lines."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scansift.functions.buckets import PACKET_SPLITS
from scansift.schemas import SCHEMAS
from scansift.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = "scanner_id,ports_scanned_str,Packets,Bytes,lifetime,numports,MinUniqueDests,mirai,Country"
START = datetime(2024, 2, 22)

PORT_FAMILIES = [
    ["23", "2323", "5555"],
    ["80", "8080", "443", "023"],
    ["22", "445", "3389"],
    ["icmp", "ICMP", " 23", "２３"],
    ['a,"b', "x.y`z", "😀", "70000"],
]
COUNTRIES = [None, "", "Aria", "aria", "Aria ", "Île", 'Bel, "Free"', "Ｚ", "😀"]
PACKETS = [None, -2, 0, 7, 35, 100_001, 100_000_001, *PACKET_SPLITS]


def write_table(path: str | Path, name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    buckets = [
        {"cluster_id": i, "feature": "Packets_B10", "weight": i * 0.75}
        for i in range(13)
    ]
    return {
        "scanner_profiles": _profiles(rng),
        "profile_feed": _make_feed(rng),
        "profile_lines": _make_lines(rng),
        "port_centers": _make_centers(rng, "port", ""),
        "bucket_centers": _make_centers(rng, "feature", "Port") + buckets[::2],
        "port_watchlist": [
            {"set_id": 100 - index, "ports_str": ports_str}
            for index, ports_str in enumerate(
                [
                    None,
                    "",
                    "--",
                    "23",
                    "23-2323",
                    "2323-23-23",
                    "nobody",
                    "23-nobody",
                    "icmp-ICMP",
                ]
                + ["80-443", "80-8080", "22-445-3389", "23-80", "1001-1150"]
            )
        ],
    }


def _make_profile(rng: random.Random) -> dict:
    family = rng.choice(PORT_FAMILIES)
    ports = rng.sample(family, rng.randint(1, len(family)))
    if rng.random() < 0.4:
        ports += rng.choices(
            ["", "0", "65535", "65536", ports[0], str(rng.randrange(9000, 9040))]
        )
    if rng.random() < 0.1:
        ports += rng.choices(rng.choice(PORT_FAMILIES))
    ports_str = (
        "-".join(ports)
        if rng.random() < 0.9
        else rng.choice([None, "", "-", "2000-11-23"])
    )
    return {
        "ports_scanned_str": ports_str,
        "packets": rng.choice(PACKETS),
        "bytes": rng.choice([None, 0, 1400, 5_000_000_000]),
        "lifetime": rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, 1.5, 60.0, 86400.0]
        ),
        "numports": rng.choice([None, 1, len(ports)]),
        "min_unique_dests": rng.choice([None, 1, 90]),
        "mirai": rng.choice(
            [None, False, "23" in ports, "2323" in ports, rng.random() < 0.3]
        ),
        "country": rng.choice(COUNTRIES),
    }


def _make_port_sweep(start: int, stop: int) -> str:
    return "-".join(["23", "80", *map(str, range(start, stop))])


def _profiles(rng: random.Random) -> list[dict]:
    rows = [
        {"scanner_id": 2**33 + index, **_make_profile(rng)} for index in range(1200)
    ]
    rows[1]["ports_scanned_str"], rows[2]["ports_scanned_str"] = _make_port_sweep(
        1, 3000
    ), _make_port_sweep(900, 1200)
    rows[3]["scanner_id"] = -10
    rows[0] |= {"ports_scanned_str": "23-2323", "mirai": True}
    # Skew the data: a third of all rows are duplicates of a single row.
    return rows + rows[5:25] + [rows[0]] * 600


def _make_feed(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(900):
        day = rng.choice([0, 1, 2, 3, 5, 6, 7, 8, 9, 20])
        seen_at = START + timedelta(days=day, hours=rng.choice([0, 6, 12, 23.9999]))
        report = {
            "report_id": rng.randrange(10**6) * 1000 + index,
            "scanner_id": 2**33
            + rng.choice([1, rng.randrange(60), rng.randrange(1100, 1400)]),
            "seen_at": None if index % 40 == 0 else seen_at,
            "sent_at": seen_at
            + timedelta(hours=rng.choice([0, 0, 0, 1, 30, 400, -30])),
            **_make_profile(rng),
        }
        if day == 8 and index % 2:
            report["ports_scanned_str"] = rng.choice(["7001", "7002", "7001-7002-23"])
        rows.append(report)
    rows[1]["ports_scanned_str"] = _make_port_sweep(1000, 1300)
    rows += rng.sample(rows, 80) + [rows[7]] * 100
    rng.shuffle(rows)
    return rows


def _make_centers(rng: random.Random, column: str, prefix: str) -> list[dict]:
    centers = {}
    for cluster_id, family in zip(
        [12, 0, 2, 4, 6, 8, 10, 60], PORT_FAMILIES * 2, strict=False
    ):
        centers[cluster_id] = {port: rng.randint(0, 8) / 8 for port in family}
    centers[61], centers[99] = centers[12], {"nobody": 9.0}
    return [
        {"cluster_id": cluster_id, column: prefix + port, "weight": weight}
        for cluster_id, center in centers.items()
        for port, weight in center.items()
    ]


def format_csv_line(values: list) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"') else f for f in fields
    )


def _make_lines(rng: random.Random) -> list[dict]:
    def make_record() -> list:
        return [rng.randrange(10**12), *_make_profile(rng).values()]

    malformed_lines = [
        "",
        HEADER,
        "sensor restarted",
        "1,23,5,6,1.0,1,1,true",
        "1,23,5,6,1.0,1,1,true,Aria,",
        ",23,5,6,1.0,1,1,true,Aria",
        '"",23,5,6,1.0,1,1,true,Aria',
        '1,23,5,6,1.0,1,1,true,"Aria',
        '1,23,5,6,1.0,1,1,true,Ar"ia',
        '1,23,5,6,1.0,1,1,true,"Aria" ',
        "1,23,12k,6,1.0,1,1,true,Aria",
        "1,23, 5,6,1.0,1,1,true,Aria",
        "1,23,+5,6,1.0,1,1,true,Aria",
        "1,23,５,6,1.0,1,1,true,Aria",
        "1,23,5\u2028,6,1.0,1,1,true,Aria",
        "1,23,5,1234567890123456789,1.0,1,1,true,Aria",
        "1,23,5,6,1.,1,1,true,Aria",
        "1,23,5,6,1e3,1,1,true,Aria",
        "1,23,5,6,1.0,1,1,yes,Aria",
    ]
    edge_case_lines = [
        '"-007","23","","",-0.50,"",,"TRUE",""""',
        '2,"",999999999999999999,,3,,,fAlSe,""","",\\"',
        "3,2000-11-23,,,,,,, $1\\n ",
    ]
    reversed_header = ",".join(reversed(HEADER.upper().split(",")))
    files = {
        "plain.csv": [
            HEADER,
            *(format_csv_line(make_record()) for _ in range(500)),
            *malformed_lines,
            *edge_case_lines,
        ],
        "backwards.csv": [
            f'"a, note",{reversed_header},flag,flag,blank',
            *(
                format_csv_line([1.5, *make_record()[::-1], "True", n or "false", ""])
                for n in range(300)
            ),
        ],
        "numbers.csv": [HEADER, "1,23,5,6,7,1,1,true,8", "2,80,5,6,7,1,1,,9"],
        "headless.csv": [format_csv_line(make_record()) for _ in range(3)],
        "header_only.csv": [HEADER],
        "junk_only.csv": ["sensor restarted"],
        "twice.csv": [HEADER + ",PACKETS", format_csv_line([*make_record(), 1])],
        "broken_header.csv": [HEADER + ',"', format_csv_line([*make_record(), 1])],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows.append({"file_name": "no_first_line.csv", "line_no": 2, "line": HEADER})
    rng.shuffle(rows)
    return rows
