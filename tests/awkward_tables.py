"""Small edge-case tables. All names, addresses and malformed text are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from feedmill.feeds import FEEDS, Feed
from tests.support import make_landed_file

DAYS = [date(2025, 2, day) for day in (2, 3, 16, 17, 28)] + [
    date(2025, 3, 1),
    date(2025, 3, 7),
]

NULL_VALUES = [None, "", "  ", "NULL", " n/a\t", "None", "nil\r\n"]
AMOUNTS = """0 7 12.50 -3.10 0.005 -0.005 1.004 $1,234.56 (45.00) (€1,000,000.01) £1000000 ¥5 1e3
    NaN 1. .5 +4 (-4) () 9999999999999999.995 9999999999999999.99 2147483648 ١٢""".split()
DATES = """2025-02-03 2025-02-17 2025-03-09 3-feb-2025 03-FEB-2025 2/3/2025 13/2/2025 02/02/2025
    20250216 2-28-2025 2025-02-30 2/29/2024 2/29/2025 2025-2-3 3-Febr-2025 2/3/25 0000-01-01
    1500-06-15 soon""".split()
TIMESTAMPS = """2025-02-03T10:00:00Z 2025-02-28T23:30:00-05:00 2025-03-01T01:00:00+05:30
    2025-02-30T10:00:00Z 2025-02-03T10:00:00 2025-02-03T10:00:00.5Z""".split()
PHONES = [
    *(
        "(555) 010-0199",
        "555.010.0199",
        "(555)010-0100",
        "5550100101",
        " 555 010 0102 ",
    ),
    *("000-000-0000", "+15550100101", "+44 20 7946 0000", "555-0100", "555--010-0199"),
]
TEXT_VALUES = [
    *(
        "plain",
        " padded ",
        "none of it",
        "Zoë Łukasz-Ærø",
        "Straße – l’été",
        "e\u0301 東京 😀?",
    ),
    *(
        'say "hi", twice',
        "a|b",
        "shipped",
        "Cancelled",
        "DELIVERED",
        "TRUE",
        "false",
        "yes",
    ),
]


def _candidate_values(column: str) -> list[str]:
    if column.endswith("_id") or column in ("product_code", "order_reference"):
        return [*(f"K{n}" for n in range(25)), *["K0"] * 12, " K1", "k2", "Ｋ3", "😀"]
    if column.endswith("_date") or column == "last_updated":
        return DATES
    if column in ("timestamp", "counted_at"):
        return TIMESTAMPS
    if column == "email":
        return [
            *(f"user{n}@mail.test" for n in range(150)),
            " USER1@mail.test",
            "no at sign",
        ]
    if column == "phone":
        return [*PHONES, *(f"555-020-{n:04}" for n in range(20))]
    numeric_keywords = (
        "amount",
        "price",
        "cost",
        "value",
        "quantity",
        "qty",
        "lbs",
        "orders",
        "days",
    )
    return (
        [*AMOUNTS, *["1", "7"] * 4]
        if any(word in column for word in numeric_keywords)
        else TEXT_VALUES
    )


def _generate_record(feed: Feed, rng: random.Random) -> dict:
    return {
        c: rng.choice(NULL_VALUES if rng.random() < 0.12 else _candidate_values(c))
        for c in feed.columns
    }


def _generate_feed_table(feed: Feed, rng: random.Random) -> list[dict]:
    load_dates = rng.sample(DAYS, len(DAYS) - FEEDS.index(feed) % 2)
    records = [_generate_record(feed, rng) for _ in range(70)]
    return [
        dict(
            record,
            _load_date=rng.choice(load_dates),
            _source_file=rng.choice([None, "a.csv", "b.csv"]),
        )
        for record in records + rng.choices(records, k=20)
    ]


def _generate_csv_text(feed: Feed, rng: random.Random, delimiter: str) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=delimiter)
    writer.writerow(feed.columns)
    for _ in range(25):
        writer.writerow(
            (cell or "").replace("\r\n", "")
            for cell in _generate_record(feed, rng).values()
        )
    return buffer.getvalue()


_EDGE_CASE_FILES = {
    "vendor-a_orders_bom.csv": (
        '\ufeff\r\n\ufefforder_id , notes\r\n \t\r\nK1,"a, ""b"""\r\nK90,x\r'
    ),
    "vendor-a_orders_fillers.csv": "order_id,quantity\nK2,1\norder_id,quantity\n,\nK2,(2)\n",
    "vendor-a_orders_surplus.csv": 'order_id,total_amount\nK3,"$1,200",,\n,,,,\nK91,Zoë,\n',
    "vendor-a_orders_short.csv": 'order_id,status,notes\nK4,x\nK5,"open, quote\nK6,a,b,c\nK7,a,b',
    "vendor-a_orders_twice.csv": "order_id,Status,order_id,extra_date\nfirst,x,K92,never\n",
    "vendor-a_orders_quotes.csv": 'notes,order_id\n"a"b,K93\n5" nail,K94\n" x ",""\n"""",K95\n',
    "vendor-a_orders_header.csv": "order_id,notes\n",
    "vendor-a_orders_empty.csv": "",
    "vendor-a_orders_blank.json": "\ufeff \r\n\n",
    "vendor-a_orders_cut.json": '[{"order_id": "K8"}, {"order_id": "K',
    "vendor-a_orders_trailing.json": '[{"order_id": "K8"}] []',
    "vendor-a_orders_lenient.json": '[{"order_id": "K8", "quantity": NaN}]',
    "vendor-a_orders_bom.json": '\ufeff[{"order_id": "K96"}, 5]',
    "vendor-a_orders_scalar.json": "42",
    "vendor-a_orders_none.json": " [ ] ",
    "vendor-a_orders_numbers.json": (
        '{"order_id": 1.50, "quantity": 2.0, "unit_price": 1e2, "total_amount": 12345678901234.565,'
        ' "notes": {"z": [1.10, null], "a": "é\\n"}, "status": true}'
    ),
    "vendor-a_orders_mixed.json": '[null, "{}", {"order_id": "x", "order_id": "K97"}, [], {}]',
    "vendor-a_inventory_keys.json": (
        '[{"warehouse": "", "Warehouse": null, "a.b `c`": [1], "_load_date": "mine", "": 0,'
        ' "line\\nbreak": "x\\ny", "it\'s ${env:HOME} \\\\": 1}]'
    ),
    "vendor-a_inventory_page.json": "<html>Bad gateway</html>",
    "vendor-c_shipments_one.csv": 'shipment_id\nK1\n""\n',
    "customer_numbered.csv": "customer_id\n5550100199\n2/3/2025\n",
    "customer_keyless.csv": "email|zip|\nuser1@mail.test|00417|\n",
    "broker_rates.csv": (
        "lane\trate\tvalid from\nSão, Paulo\t(€1,200.5)\t31/1/2025\nx\t(...)\t20250131\n"
    ),
    "broker_rates_surplus.csv": "lane,rate\nx,1,,\n",
    'broker, "rates".json': '{"lane": " padded ", "rate": -0.0}',
    "customer_upper.CSV": "customer_id\nK1\n",
    "vendor-a_orders.csv.tmp": "order_id\nK1\n",
    "orders.dat.dat": (
        "\ufeffL1        Zoë 😀, Ltd\t         P1             2/3/2025         ($1,200)shipped   "
        + "a,b" * 40
        + "\r\n\n  \nL2        N/A                 P2             13/2/2025 junk\nL3\n"
    ),
}


def _generate_landed_files(rng: random.Random) -> list[dict]:
    files = list(_EDGE_CASE_FILES.items())
    for feed, delimiter in zip(FEEDS, ",|\t,,|"):
        records = [_generate_record(feed, rng) for _ in range(25)]
        files.append(
            (f"{feed.file_prefix}_1.csv", _generate_csv_text(feed, rng, delimiter))
        )
        files.append((f"{feed.file_prefix}_1.json", json.dumps(records, indent=1)))
    files += [files[1], files[1], files[7], ("other_name.csv", files[1][1])]
    folders = [
        "input",
        "ftp",
        "drops/2025/02/03",
        "drops/2025/02/16",
        "drops/2025/02/30",
        "drops/x",
    ]
    timestamps = [
        "2025-02-03 00:00",
        "2025-02-03 00:00",
        "2025-02-16 23:59:59",
        "2025-02-17 00:00",
    ]
    return [
        make_landed_file(
            1000 - index, name, content, rng.choice(timestamps), rng.choice(folders)
        )
        for index, (name, content) in enumerate(files)
    ]


def _generate_api_pages(rng: random.Random) -> list[dict]:
    def make_page(count: int, key: str = "data") -> str:
        return json.dumps(
            {key: [{"shipment_id": "K1", "transaction_id": n} for n in range(count)]}
        )

    payments_page = json.dumps(
        {
            "data": None,
            "results": [_generate_record(FEEDS[2], rng) for _ in range(30)] + [7],
        }
    )
    fetches = [
        (
            "vendor-b",
            "transactions",
            [
                (1, 1, 503, "busy"),
                (1, 2, 200, make_page(1000)),
                (2, 1, 200, payments_page),
            ],
        ),
        (
            "vendor-b",
            "transactions",
            [(1, 1, 200, make_page(1000)), (2, 1, 0, None), (3, 1, 200, make_page(1))],
        ),
        (
            "vendor-b",
            "transactions",
            [
                (1, 1, 200, make_page(2)),
                (1, 2, 200, make_page(3)),
                (2, 1, 200, make_page(4)),
            ],
        ),
        ("vendor-b", "transactions", [(1, 1, 200, '{"data": [], "results": [{}]}')]),
        ("vendor-b", "transactions", [(1, 1, 200, '{"data": false, "results": [{}]}')]),
        ("vendor-b", "transactions", [(1, 1, 200, make_page(5) + "junk")]),
        ("vendor-a", "orders", [(1, 1, 200, '[{"order_id": "K1"}]')]),
        ("vendor-a", "orders", [(1, 1, 200, None)]),
        ("vendor-a", "orders", [(0, 1, 200, make_page(1)), (2, 1, 200, make_page(1))]),
        ("vendor-a", "returns", [(1, 1, 200, make_page(3))]),
        (
            "vendor-c",
            "shipments",
            [(n, 1, 200, make_page(200, "records")) for n in range(1, 103)],
        ),
        ("vendor-d", "orders", [(1, 1, 200, make_page(1))]),
        ("customer", "list", [(1, 1, 200, make_page(1))]),
    ]
    columns = (
        "run_id",
        "vendor",
        "endpoint",
        "page_no",
        "attempt",
        "http_status",
        "body",
    )
    return [
        dict(
            zip(columns, (run_id, vendor, endpoint, *response)),
            fetched_at=datetime(2025, 2, 16, 23, 59, 59) + timedelta(seconds=index),
        )
        for run_id, (vendor, endpoint, responses) in enumerate(fetches)
        for index, response in enumerate(responses)
    ]


def _generate_access_log(rng: random.Random) -> list[dict]:
    def generate_log_line() -> str:
        requested_at = datetime(2025, 2, 28, 23, 58) + timedelta(
            seconds=rng.choice([1, 60, 300]) * rng.randrange(14)
        )
        timestamp = f"{requested_at:%d/%b/%Y:%H:%M:%S} {rng.choice(['+0000', '+0000', '-0500', '+0530'])}"
        client_ip = rng.choice(
            ["192.0.2.1"] * 4 + ["2001:db8::1", *(f"192.0.2.{n}" for n in range(9))]
        )
        url = rng.choice(["/a/17/b/4?x=/9", "/2fa", "/a/18/b/5", "/", "/v2/é%20", "?q"])
        status = rng.choice(["200", "200", "399", "400", "503", "099"])
        status_and_size = f"{status} {rng.choice(['-', '0', '512'])}"
        latency = rng.choice(["", " 12", " 0.5", " 830.25"])
        method = rng.choice(["GET", "POST"])
        return f'{client_ip} - - [{timestamp}] "{method} {url} HTTP/1.1" {status_and_size} "" "Bot 404 [x]"{latency}'

    lines = [generate_log_line() for _ in range(300)]
    valid_line = (
        '192.0.2.1 - - [28/Feb/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"'
    )
    corruptions = [
        ("28/", "30/"),
        ("Feb", "feb"),
        (":10:", ":25:"),
        ("GET", "get"),
        (" 1 ", f" {'9' * 16} "),
    ]
    lines += [
        valid_line,
        valid_line,
        valid_line[:-2],
        valid_line + " ",
        "",
        "junk",
        *(valid_line.replace(*c) for c in corruptions),
    ]
    return [dict(line_id=n, host="web", line=line) for n, line in enumerate(lines)]


_MESSAGES = [
    *(f"Starting ETL Pipeline: R{n}" for n in range(6)),
    *(
        f"ETL R{n} {outcome}"
        for n in range(4)
        for outcome in ("completed successfully", "FAILED (1)")
    ),
    *(
        f"[Step {n}/6] {suffix}"
        for n in (1, 2, 7)
        for suffix in ("Working...", "complete", "x")
    ),
    *(
        f"Loaded {n} rows into t{n % 2} (total: {m})"
        for n in (0, 5, 10)
        for m in (10, 15, 20)
    ),
    "Sending alert [WARNING]: ETL ETL R4 completed with errors, ETL R1 FAILED",
    'Sending alert [CRITICAL]: "quoted" \\ [x]: y',
    *(
        "Sending alert []: ",
        "Sending alert [warning]: low",
        "Starting ETL Pipeline: two words",
    ),
    *(
        "Loaded 999999999999999 rows into big",
        "showroom was KILLED: Disk Full",
        "",
        "ends in ]",
    ),
    "saw no [ERROR] lines \u2028 today ",
]


def _generate_job_log(rng: random.Random) -> list[dict]:
    rows = []
    for line_id in rng.sample(range(900), 900):
        base_time = rng.choice(
            [datetime(2025, 2, 28, 22)] * 4
            + [datetime(2025, 2, d, 1) for d in (2, 3, 16)]
        )
        logged_at = base_time + timedelta(seconds=rng.randrange(150) * 100)
        level = rng.choice(["INFO", "WARN", "ERROR"])
        status = rng.choice(["PASS", "WARN", "FAIL"])
        log_line = f"[{logged_at}] [{level}] [jobs/{rng.choice('ab')}.sh:7] {rng.choice(_MESSAGES)}"
        check_line = f"[{logged_at}] [{status}] rows:t{rng.randrange(3)}: seen: 4"
        malformed_line = rng.choice(
            ["", "====", "[ERROR] fatal", "[2025-02-30 01:00:00] [INFO] [a:1] x"]
        )
        rows.append(
            dict(
                line_id=line_id,
                host=rng.choice(["busy", "busy", "quiet/é"]),
                log_file=rng.choice(
                    ["console.log", "console.log", "etl 1.log", "report.txt"]
                ),
                rotation=rng.choice([0, 0, 2]),
                written_at=logged_at + timedelta(seconds=rng.choice([0, 0, 99])),
                line=rng.choices([log_line, check_line, malformed_line], [8, 1, 1])[0],
            )
        )
    error_burst_row = dict(rows[0], log_file="storm.log", line="[ERROR] again")
    return rows + [dict(error_burst_row, line_id=900 + n) for n in range(11)]


def _generate_health_runs(rng: random.Random) -> list[dict]:
    def generate_checks() -> list:
        names = rng.choices(["db", "db", "disk", "Api", None], k=rng.randrange(4))
        return [
            {"name": name, "ok": rng.choice([True, False, False, None])}
            for name in names
        ]

    start = datetime(2025, 2, 28, 21)
    minutes = [*rng.sample(range(0, 400, 5), 60), 3000, 6000]
    runs = [
        dict(
            host=host,
            checked_at=start + timedelta(minutes=minute),
            checks=generate_checks(),
        )
        for host in ("a", "b")
        for minute in minutes
    ]
    failing_checks = [{"name": "db", "ok": False}, None]
    runs += [
        dict(host="c", checked_at=start + timedelta(minutes=m), checks=failing_checks)
        for m in minutes[-4:]
    ]
    return runs + rng.choices(runs, k=10)


def _generate_stored_files(rng: random.Random) -> list[dict]:
    names = [
        "a.csv",
        "b c.json",
        "é.log",
        "d.log.gz",
        "e.tmp",
        "f.lock",
        ".DS_Store",
        "g.CSV",
        "x/a.csv",
    ]
    locations = [
        (area, "")
        for area in ("input", "staging", "output", "error", "archive", "logs")
    ]
    locations += [
        ("lake", f"{prefix}/")
        for prefix in ("archive/2025/01/01", "archive/2025/01/02")
    ]
    locations += [
        ("lake", "processed/2025/03/07/"),
        ("lake", "reference/"),
        ("input", "reference/"),
    ]
    paths = [(area, folder + name) for area, folder in locations for name in names]
    paths += [
        ("backup", f"{backup_type}/{backup_id}/{name}")
        for backup_type in ("full", "incremental", "Full")
        for backup_id in ["", *range(24)]
        for name in ("manifest.txt", "part/manifest.txt")
    ]
    paths += [("backup", "full/loose"), ("other", "/a//b/")]
    now = datetime(2025, 3, 8)
    ages = [
        timedelta(days=d, seconds=s) for d in (0, 4, 8, 31, 61, 91) for s in (-1, 0)
    ]
    return [
        dict(
            host=host,
            area=area,
            path=path,
            size_bytes=rng.randrange(3),
            modified_at=now - rng.choice(ages),
        )
        for host in ("a", "b", "c")
        for area, path in paths
        if rng.random() < 0.8
    ]


def _generate_disk_samples(rng: random.Random) -> list[dict]:
    samples = [
        dict(
            host=host,
            volume=volume,
            sampled_at=datetime(2025, 2, 3, 22) + timedelta(seconds=second),
            used_bytes=rng.choice([None, -1, 0, 800, 801, 950, 951, 951, 2**63 - 1]),
            total_bytes=rng.choice([None, 0, 1000, 1000, 1000, 1000]),
        )
        for host, volume in (("a", "/"), ("a", "/data"), ("A", "/"))
        for second in rng.sample(range(0, 15_000, 100), 70)
    ]
    return samples + samples[::7]


def build(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **{feed.table: _generate_feed_table(feed, rng) for feed in FEEDS},
        "landed_files": _generate_landed_files(rng),
        "api_pages": _generate_api_pages(rng),
        "access_log": _generate_access_log(rng),
        "job_log": _generate_job_log(rng),
        "health_runs": _generate_health_runs(rng),
        "stored_files": _generate_stored_files(rng),
        "disk_samples": _generate_disk_samples(rng),
    }
