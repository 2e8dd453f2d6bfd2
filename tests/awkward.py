"""Small test tables dominated by edge cases. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.tables import commit, txn, write_tables

NAN, INFINITY = float("nan"), float("inf")
HEADER = "transaction_id,customer_id,amount,timestamp,merchant"

CUSTOMERS = [
    *(f"C1000{n}" for n in range(9)),
    "C10007",
    "C10007",
    "c10001",
    " C10001",
    "",
    None,
]
EDGE_CASE_MERCHANTS = [
    *(f"STORE_{n}" for n in (1, 2, 9, 50, 51)),
    'A, "B"',
    " pad ",
    "Café",
    "🛒" * 33,
    "￿",
    "a\r\nb",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    0.01,
    0.1,
    9.99,
    9.99,
    50.0,
    50.01,
    450.0,
    500.0,
    0.0,
    -50.0,
    -50.01,
    None,
    NAN,
    INFINITY,
    -INFINITY,
]
LARGE_AMOUNTS = [131072.01, 16777217.0, 999999999.99]

# Midnights, the hours that daylight saving skips in New York and Berlin, and times around the epoch.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 23, 59, 59, 999999),
    datetime(2025, 3, 10),
    datetime(2025, 3, 23, 18, 30),
    datetime(2025, 3, 29, 23),
    datetime(2025, 3, 30, 22),
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    None,
]

# Versions have gaps, 12 is empty, and 14, 20 and 24 fall exactly on timestamps used by the queries.
COMMITS = [
    commit(3, "Append", datetime(2025, 3, 5)),
    commit(4, "Append", datetime(2025, 3, 7)),
    commit(6, "Overwrite", datetime(2025, 3, 11)),
    commit(7, "Overwrite", datetime(2025, 3, 12)),
    commit(10, "Append", datetime(2025, 3, 20)),
    commit(12, "Append", datetime(2025, 3, 19)),
    commit(14, "Append", datetime(2025, 3, 23)),
    commit(20, "ErrorIfExists", datetime(2025, 4, 1)),
    commit(21, "Append", datetime(2025, 4, 18)),
    commit(24, "Append", datetime(2025, 4, 21)),
    commit(25, "Overwrite", datetime(2025, 4, 22)),
    commit(26, "Append", datetime(2025, 4, 23)),
    commit(28, "Append", datetime(2025, 4, 24)),
    commit(29, "Append", datetime(2025, 4, 28)),
]
UNCOMMITTED_VERSIONS = (1, 27, 30)


def generate_random_rows(rng: random.Random, count: int) -> list[tuple]:
    def random_timestamp() -> datetime | None:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        offset = rng.choice([0, 0.5, 120, 120.5, 240.5, 1800, 3600, 3600.5, 5401])
        return datetime(2025, 3, 3, 11) + timedelta(
            days=rng.randrange(50), seconds=offset
        )

    def random_row() -> tuple:
        transaction_id = (
            rng.choice([None, "", "hot", "HOT"])
            if rng.random() < 0.1
            else f"t{rng.randrange(900)}"
        )
        amount = rng.choice(
            LARGE_AMOUNTS
            if rng.random() < 0.03
            else EDGE_CASE_AMOUNTS if rng.random() < 0.5 else EDGE_CASE_AMOUNTS[:8]
        )
        return (
            transaction_id,
            rng.choice(CUSTOMERS),
            amount,
            random_timestamp(),
            rng.choice(EDGE_CASE_MERCHANTS),
        )

    rows = [random_row() for _ in range(count)]
    return rows + rng.choices(rows, k=count // 10)


def lake_rows(rng: random.Random) -> list[tuple]:
    batches = {
        version: generate_random_rows(rng, 60)
        for version in (3, 4, 6, 10, 14, 20, 24, *UNCOMMITTED_VERSIONS)
    }
    batches[7] = batches[6]
    batches[21] = [*batches[20], batches[20][0]]
    batches[25] = batches[24] + batches[10] + generate_random_rows(rng, 400)
    batches[26] = generate_random_rows(rng, 400)
    batches[28] = batches[26][:300]
    start = datetime(2025, 3, 9, 1, 58)
    offsets = [0, 0, 0, 0, 0, 0, 120, 240.5, 300, 2100, 3901]
    charges = [
        txn(f"charge{n}", 5.0, "C20000", start + timedelta(seconds=s))
        for n, s in enumerate(offsets)
    ]
    linked_txns = [
        txn(f"link{n}", customer=f"L{n + endpoint:02d}")
        for n in range(40)
        for endpoint in (0, 1)
    ]
    unnormalized_txns = [
        txn(raw_id) for raw_id in (" Pad", "PAD ", "PAD ", "ALONE", "  ")
    ]
    batches[29] = (
        generate_random_rows(rng, 100) + charges + linked_txns + unnormalized_txns
    )
    return [(*row, version) for version, rows in batches.items() for row in rows]


VALID_CSV_LINES = [
    "t1,C10001,12.50,2025-04-29T23:59:59Z,STORE_1",
    "t1,C10001,12.50,2025-04-29T23:59:59Z,STORE_1",
    "t2,C10002,-0,2025-04-30T00:10:00+05:30,STORE_2",
    "n1,C10002,999999999.99,2025-03-09T02:30:00-00:30, padded ",
    '"n2","","3.100","2024-02-29T12:00:00-23:59","A, ""B"""',
    'n3,C10003,007,,""""',
    ",,,,",
    "hot,C10007,1,2025-04-30T01:00:00Z,\\back\\",
    'n4,C1,1.00,2025-04-30T01:00:00Z,"' + 'long, ""cell"" ' * 2000 + '"',
    "",
    "   ",
]
INVALID_CSV_LINES = [
    HEADER,
    "\t",
    "b1,C1,1.00",
    "b2,C1,1.00,2025-04-30T01:00:00Z,STORE_1,extra",
    'b3,C1,1.00,2025-04-30T01:00:00Z,"open',
    'b4,C1,1.00,2025-04-30T01:00:00Z,in"side',
    'b5,C1,1.00,2025-04-30T01:00:00Z,"closed"late',
    *(
        f"b6,C1,{amount},2025-04-30T01:00:00Z,M"
        for amount in ('"1,5"', "1.", ".5", "+1", " 1", "1e3", "NaN", "1" * 10, "١")
    ),
    *(
        f"b7,C1,1,{timestamp},M"
        for timestamp in (
            "2025-02-29T01:00:00Z",
            "2025-04-30T24:00:00Z",
            "2025-04-30T01:00:60Z",
            "2025-04-30T01:00:00",
            "2025-04-30 01:00:00Z",
            "2025-04-30T01:00:00.5Z",
            "2025-04-30T01:00:00+0100",
            "0000-01-01T00:00:00Z",
        )
    ),
]
LANDING_FILES = {
    1: (HEADER, VALID_CSV_LINES),
    2: (HEADER, VALID_CSV_LINES[2:] + INVALID_CSV_LINES),
    3: ("Amount,TRANSACTION_ID", ["5,t1", "6,n1", "7,n5", "8,n5"]),
    4: (HEADER, []),
    5: (None, ["orphan,line"]),
    6: ("  ", []),
    7: ("amount,Amount", ["1,2"]),
    8: (
        f"{HEADER},Channel,a.b`c,batch_version,",
        ["w1,C1,1,,M, app ,x,9,y", "w2,C1,oops,,M,till,x,9,y"],
    ),
    9: ("customer_id, merchant", ["C1,M"]),
    10: ("merchant", ["only", '""']),
}


def format_log_line(action: str, **fields) -> str:
    return json.dumps({action: fields})


def build_log_rows() -> list[tuple]:
    min_values = {"amount": -1.5, "timestamp": "2025-03-09T02:30:00.125Z"}
    stats = json.dumps(
        {
            "numRecords": 5,
            "minValues": min_values,
            "maxValues": {"amount": 7},
            "nullCount": {"amount": 2},
        }
    )
    commit_info = format_log_line(
        "commitInfo",
        timestamp=1741487400123,
        operation="WRITE",
        operationParameters={"mode": "Append"},
        isBlindAppend=False,
        operationMetrics={"numFiles": "2", "numOutputRows": "many"},
    )
    add_a = format_log_line("add", path="a", size=10, stats=stats)
    remove_a = format_log_line("remove", path="a")
    commits = {
        (1, 0): [
            format_log_line("protocol", minReaderVersion=1),
            commit_info,
            format_log_line("commitInfo", operation="LATER"),
            add_a,
        ],
        (1, 2): [
            format_log_line("add", path="b", size=10, stats=stats),
            format_log_line("add", path="c"),
            commit_info[:-1],
        ],
        (1, 3): [
            remove_a,
            format_log_line("remove", path="unknown"),
            format_log_line("add", size=10, stats=stats),
        ],
        (1, 5000): [
            add_a,
            remove_a,
            format_log_line("add", path="c", size=3, stats=stats[:30]),
        ],
        (1, 9000): [
            remove_a,
            add_a,
            add_a + " trailing",
            format_log_line("Add", path="d"),
            "{'add': {'path': 'e'}}",
        ],
        (2, 0): [
            "",
            add_a[:25],
            add_a + ',"x":1',
            add_a + '],"x":[1',
            f"{add_a},{add_a}",
            "3",
            "3,4",
            "[]",
            "null",
        ],
        (2, 1): [
            format_log_line(
                "commitInfo", operationMetrics="none", readVersion=0, Operation="X"
            ),
            add_a,
            add_a,
        ],
        (3, 0): [
            add_a.replace('"add"', r'"\u0061dd"'),
            remove_a.replace('"remove"', r'"rem\u006fve"'),
            add_a,
        ],
        (2, 2): [
            format_log_line(
                "add",
                path="A",
                size="big",
                stats=json.dumps({"minValues": 3, "numRecords": 1}),
            )
        ],
    }
    return [
        (*key, line_number, line)
        for key, lines in commits.items()
        for line_number, line in enumerate(lines, 1)
    ]


def build_tables_with_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Build two tables with the same paths, covering a partial delete, a restore, and missing, short and unlogged files."""

    def format_add(path: str, num_records: int | None = 4) -> str:
        return format_log_line(
            "add", path=path, stats=json.dumps({"numRecords": num_records})
        )

    commit_info = format_log_line("commitInfo", timestamp=1741487400123)
    remove_a = format_log_line("remove", path="a")
    commits = {
        (1, 0): [
            commit_info,
            format_add("a"),
            format_add("b"),
            format_log_line("add", size=1),
        ],
        (1, 1): [
            commit_info[:-1],
            format_add("c", 5),
            format_add("missing"),
            format_add("empty", 0),
        ],
        (1, 2): [
            format_log_line("commitInfo", timestamp="soon"),
            commit_info,
            remove_a,
        ],
        (1, 5): [commit_info],
        (1, 6): [
            format_add("a"),
            format_add("c"),
            format_add("d"),
            format_log_line("remove", path="d"),
            format_add("unlogged")[:-2],
        ],
        (1, 7): [
            *(
                format_log_line("remove", path=path)
                for path in ("a", "b", "c", "missing", "empty")
            ),
            format_add("d", None),
        ],
        (2, 3): [remove_a, format_add("a", 9), remove_a[:-1]],
        (2, 4): [remove_a],
    }
    lines = [
        (*key, line) for key, commit_lines in commits.items() for line in commit_lines
    ]
    files = [
        (table, path)
        for table in (1, 2, 3)
        for path in ("a", "b", "c", "d", "unlogged")
    ]
    sample_rows = generate_random_rows(rng, 15)
    rows = [(*file, *row) for file in files for row in rng.choices(sample_rows, k=4)]
    return [(n, *line) for n, line in enumerate(lines)], [
        (n, *row) for n, row in enumerate(rows)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    day = date(2025, 3, 10)
    lines = [
        (file_id, line)
        for file_id, (_, file_lines) in LANDING_FILES.items()
        for line in file_lines
    ] + [(99, "unlisted")]
    dump_lines = [
        " customer_id , transaction_date , daily_total\r",
        "\r",
        *["  C10001 ,  2025-03-10 ,1.504\r"] * 5,
        *(
            f"C10001,2025-03-10,{total}\r"
            for total in ("1.506", "null", "NaN", "", "1.5,1")
        ),
        *(
            f"{customer},2025-03-10,null"
            for customer in ("C10002", "C10003", "c10002", "", "\tC10002")
        ),
        "C10003,2025-03-10,1",
        "C10001,2025-02-30,1",
        "C10001,2025-3-10,1.5",
        " , ",
    ]
    import_lines, import_rows = build_tables_with_logs(random.Random(8))
    return write_tables(
        data_dir,
        lake_txns=lake_rows(rng),
        lake_commits=COMMITS,
        landing_files=[
            (
                file_id,
                f"{file_id}.csv",
                datetime(2025, 5, 2 if file_id == 1 else 1),
                header,
            )
            for file_id, (header, _) in LANDING_FILES.items()
        ],
        landing_lines=[(3 * index, *line) for index, line in enumerate(lines)],
        served_totals=[
            ("C10001", day, 1.5),
            ("C10002", day, None),
            ("C10003", day, NAN),
            ("C20000", date(2025, 3, 9), 55.0),
            ("gone", date(2024, 1, 1), INFINITY),
            *(("C10007", day + timedelta(days=n), float(n)) for n in range(-2, 16)),
        ],
        served_dump_lines=enumerate(dump_lines),
        commit_log_lines=build_log_rows(),
        import_log_lines=import_lines,
        import_file_rows=import_rows,
    )
