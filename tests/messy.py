"""Generate a small test warehouse with many nulls, duplicates, ties and malformed strings.

All data is synthetic, including the deliberately corrupted files. Values are drawn from very small
pools so that duplicate keys and ties are common.
"""

import random
from datetime import date, datetime, timedelta

from ridelake import schemas
from ridelake.schemas import BRONZE_SCHEMAS, without_lineage

CITY_IDS = (
    ["A"] * 8
    + ["B"] * 4
    + ["C", "C", "D", "a", " B", "É", "\U0001f695", "Ａ", "", None]
)
MONTHS = [date(2023, month, 1) for month in (2, 3, 11, 12)] + [
    date(2024, month, 1) for month in (1, 2, 3)
]
COUNTS = [
    "0",
    "1",
    "2",
    "7",
    "30",
    "400",
    "+5",
    "-3",
    " 12 ",
    "007",
    "1,250",
    "N/A",
    "",
    "4\n",
    "\t4",
    "2.5",
    None,
]
LOAD_TIMES = [
    datetime(2024, month, day, 23, 59) for month in (1, 2, 4) for day in (15, 16)
] + [None]
GRANT_TIMES = [datetime(2024, 1, day) for day in range(1, 7)]

FEEDS = [
    (5, schemas.TRIPS, "in/trips/", "done/trips/", "t?_*.csv", "CSV_FORMAT", "y"),
    (
        2,
        " DIM_CITY ",
        "in/city [1]/",
        "done/city/",
        "*.csv",
        " csv_format_with_header",
        " True ",
    ),
    (
        3,
        schemas.SUMMARY,
        "in/shared/",
        "done/shared/",
        "s*.csv",
        "CSV_FORMAT_WITH_HEADER",
        "1",
    ),
    (9, schemas.BUCKETS, "in/shared/", None, "*.csv", "CSV_FORMAT", "YES"),
    (
        6,
        schemas.TRIP_TARGETS,
        "in/goals/",
        "in/goals/done/",
        "trips+[^{!,*",
        "CSV_FORMAT_WITH_HEADER",
        "Y",
    ),
    (7, schemas.RATING_TARGETS, "in/missing/", "done/missing/", "*", "CSV_FORMAT", "Y"),
    (1, schemas.CITIES, "in/trips/", "done/never/", "*", "CSV_FORMAT", None),
    (4, "fact_refunds", "in/trips/", "done/never/", "*", "CSV_FORMAT", "Y"),
    (0, schemas.CITIES, "in/trips/", "done/never/", None, "CSV_FORMAT", "Y"),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        **_generate_bronze_tables(rng),
        **_generate_file_tables(rng),
        **_generate_access_tables(rng),
    }
    return tables | {
        schemas.RECORD_REPAIRS: _generate_repairs(
            rng, [path for path, *_ in tables[schemas.STAGED_FILES]]
        )
    }


def _generate_bronze_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    days = [
        month + timedelta(offset)
        for month in MONTHS
        for offset in range(28 if month.month == 2 else 30)
    ]
    days += [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]

    def generate_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def pick_month() -> date | None:
        return pick([*MONTHS * 3, date(2024, 1, 31), None])

    def pick_month_str() -> str | None:
        return pick(
            [
                *[str(pick(MONTHS))] * 15,
                f" {pick(MONTHS)} ",
                "2024-01-31",
                "2024-02-30",
                "2024-1-1",
                "",
                None,
            ]
        )

    def pick_lineage() -> tuple:
        return (
            pick(["f1", "f2", "F1", None]),
            pick([1, 2, 5, 0, -1, None]),
            pick(LOAD_TIMES),
        )

    def make_trip_row() -> tuple:
        return (
            pick([f"t{rng.randrange(500)}"] * 20 + ["hot"] * 5 + ["", None]),
            pick(
                [pick(days)] * 12
                + [
                    pick(MONTHS),
                    date(2024, 2, 14),
                    date(2023, 7, 4),
                    date(2099, 12, 31),
                    None,
                ]
            ),
            pick(CITY_IDS),
            pick(["new", "NEW_USER", "Repeated", "rep", " new", "renewed", "", None]),
            pick([rng.randrange(1, 35)] * 6 + [0, -1, None]),
            pick([rng.randrange(20, 400)] * 4 + [100, 0, -50, 10**9, None]),
            pick([*range(12), None]),
            pick([*range(12), None]),
        )

    def make_calendar_row(day: date | None) -> tuple:
        base_date = day or pick(days)
        day_type = "Weekend" if base_date.weekday() >= 5 else "Weekday"
        return (
            day,
            pick(
                [base_date.replace(day=1)] * 25
                + [pick(MONTHS), date(2024, 1, 31), None]
            ),
            pick([f"{base_date:%B}"] * 20 + [None]),
            pick([day_type] * 15 + ["Weekend", "weekday", None]),
        )

    bucket_labels = [f"{trips}-Trips" for trips in (2, 3, 10, 11)] + ["2-trips", None]
    return {
        schemas.TRIPS: generate_rows(1500, make_trip_row),
        schemas.CALENDAR: [
            make_calendar_row(day)
            for day in days[1:] + rng.choices([*days, None], k=40)
        ],
        schemas.CITIES: generate_rows(
            22,
            lambda: (
                pick([*CITY_IDS, "idle"]),
                pick(["Ash", "ash", "Elm", None]),
                *pick_lineage(),
            ),
        ),
        schemas.SUMMARY: generate_rows(
            250,
            lambda: (
                pick_month_str(),
                pick(CITY_IDS),
                *rng.choices(COUNTS, k=3),
                *pick_lineage(),
            ),
        ),
        schemas.BUCKETS: generate_rows(
            120,
            lambda: (
                pick_month_str(),
                pick(CITY_IDS),
                pick(bucket_labels),
                pick(COUNTS),
                *pick_lineage(),
            ),
        ),
        schemas.TRIP_TARGETS: generate_rows(
            90,
            lambda: (
                pick_month(),
                pick(CITY_IDS),
                pick([0, -1, 9, 500, 600, None]),
                *pick_lineage(),
            ),
        ),
        schemas.PASSENGER_TARGETS: generate_rows(
            60,
            lambda: (pick_month_str(), pick(CITY_IDS), pick(COUNTS), *pick_lineage()),
        ),
        schemas.RATING_TARGETS: generate_rows(
            10,
            lambda: (
                pick(CITY_IDS),
                pick(["5.5", " 7 ", "0", "7.", None]),
                *pick_lineage(),
            ),
        ),
    }


def _generate_file_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    string_values = [
        b"A",
        b"b c",
        b" d ",
        b"",
        b" ",
        b'"q"',
        b"C\xf4te",
        b"\xed\xa0\x80",
        "霧".encode(),
        b"x\ry",
        b"\t",
    ]
    quoted_values = [b' "x, y" ', b'"say ""hi"""', b'""', b'" "', b'mid"dle"']
    values_by_type = {
        "string": string_values,
        "date": [b"2024-02-01"] * 9 + [b" 2024-01-31 ", b"2024-02-30", b"Mar-24", b""],
        "bigint": [b"7"] * 20
        + [b" +3 ", b"-1", b"", b" ", b"2.0", b"1234567890123456789"],
    }

    def generate_csv(table: str, by_header: bool) -> bytes:
        columns = [
            (f.name, f.dataType.simpleString())
            for f in without_lineage(BRONZE_SCHEMAS[table])
        ]
        if by_header:
            columns = rng.sample(
                [*columns, ("remarks", "string")], len(columns) + pick([-1, 0, 1, 1])
            )
        lines = [
            ",".join(
                pick([name, name.upper(), f' "{name}" ']) for name, _ in columns
            ).encode()
        ]
        for _ in range(rng.randrange(12)):
            fields = [
                pick(
                    values_by_type[dtype]
                    + (quoted_values if by_header and dtype == "string" else [])
                )
                for _, dtype in columns
            ]
            lines.append(
                b",".join(pick([fields] * 8 + [fields[1:], [*fields, b""], [b"  "]]))
            )
        newline = pick([b"\n", b"\r\n"])
        return (
            pick([b"", b"\xef\xbb\xbf"])
            + pick([b"", b" " + newline])
            + newline.join(lines)
            + pick([b"", newline])
        )

    files = {
        "loose.csv": b"a",
        "s/top.csv": b"a",
        "s/in/trips/old/t1_.csv": b"a\nb",
        "s/in/trips/t1_.CSV": b"a\nb",
    }
    for prefix, table, by_header in [
        ("s/in/trips/t1_", schemas.TRIPS, False),
        ("s/in/city [1]/c", schemas.CITIES, True),
        ("s/in/shared/s", schemas.SUMMARY, True),
        ("s/in/shared/b", schemas.BUCKETS, False),
        ("s/in/goals/trips+[^{!,", schemas.TRIP_TARGETS, True),
    ]:
        files |= {
            f"{prefix}{name}.csv": generate_csv(table, by_header)
            for name in ("", "1", " (é)", "%41+", "{a,b}", "k=v")
        }
        files |= {
            f"{prefix}empty.csv": b"",
            f"{prefix}blank.csv": b"\xef\xbb\xbf \r\n\n",
            f"{prefix}bad.csv": b"h\na,b",
        }
    files |= {
        f"s/in/city [1]/{name}.csv": generate_csv(schemas.CITIES, True)
        for name in ("_u", ".d", ".partial-p")
    }
    files |= {
        "s/in/shared/s;.csv": b"month;city_id\n2024-02-01;C\xf4te",
        "s/in/shared/b;.csv": b"h\na;b;c;d",
    }
    files["s/done/city/c1.csv"] = b"an older file"
    created_at = datetime(2024, 1, 1)
    return {
        schemas.STAGED_FILES: [
            (path, pick(GRANT_TIMES), data) for path, data in files.items()
        ],
        schemas.FEED_CONTROL: [
            (
                feed_id,
                table,
                "s",
                folder,
                archive,
                archive and f"s/{archive}",
                *rest,
                "ann",
                created_at,
                "ann",
                created_at,
            )
            for feed_id, table, folder, archive, *rest in FEEDS
        ],
    }


def _generate_repairs(rng: random.Random, paths: list[str]) -> list[tuple]:
    pick = rng.choice
    lines = [
        None,
        "",
        "  ",
        "a,b\n",
        "a\r,b",
        "A,",
        '"x, y",b',
        " 2024-02-01 ,A,+3",
        "7,2024-01-31,7",
        "7,7",
    ]
    lines += [
        "a,b,c,d",
        "a,b,c,d,e",
        "a,b,c,d,e,f",
        "t,2024-02-01,A,new, 07 ,,-1,+2",
        "t,2024-02-30,A,new,1,1,1,1",
    ]
    return [
        (
            repair_id,
            pick([*paths, None]),
            pick([*range(1, 12), None]),
            pick(lines),
            pick(GRANT_TIMES[:2]),
        )
        for repair_id in rng.sample(range(10_000), 1500)
    ]


def _generate_access_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    roles = [f"R{i}" for i in range(14)] + [
        "A_RO",
        "B_RO",
        "C_RO",
        "d_ro",
        "XRO",
        "MASKING_ADMIN",
        "ACCOUNTADMIN",
    ]
    targets = [
        (schema, object_type)
        for schema in ("u.gold", "u.bronze", "v.gold")
        for object_type in ("TABLE", "VIEW", "TASK")
    ]

    def make_grant(
        grantee: str,
        grantee_type: str,
        scope: str,
        role=None,
        privilege=None,
        object_id=None,
        target=(None, None),
    ) -> tuple:
        return (
            grantee,
            grantee_type,
            scope,
            role,
            privilege,
            object_id,
            *target,
            pick(GRANT_TIMES),
        )

    grants = [
        make_grant(pick(roles), "ROLE", "ROLE", pick([*roles, None])) for _ in range(34)
    ]
    grants += [
        make_grant(
            f"user{rng.randrange(6)}", pick(["USER", "ROLE"]), "ROLE", pick(roles)
        )
        for _ in range(18)
    ]
    for _ in range(110):
        privilege = pick(["SELECT", "SELECT", "ALL", "INSERT", "USAGE", "select", None])
        scope = pick(["OBJECT", "ALL", "FUTURE"])
        grants.append(
            make_grant(
                pick(roles[:5] + roles),
                "ROLE",
                scope,
                None,
                privilege,
                rng.randrange(70),
                pick(targets),
            )
        )
    return {
        schemas.ACCESS_GRANTS: grants + rng.choices(grants, k=20),
        schemas.CATALOG_OBJECTS: [
            (i, *pick(targets), f"object{i % 9}", pick(GRANT_TIMES)) for i in range(60)
        ],
    }
