"""Generate small input tables with nulls, duplicates, hot keys and boundary values.

All IDs and raw lines, including the malformed ones, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.functions.profiles import (
    ATTRIBUTES,
    COMPLIMENT_FIELDS,
    USER_NUMERIC_FIELDS,
)

NAN, INF = float("nan"), float("inf")

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "same",
    "SAME",
    " same",
    "same ",
    "",
    "a,b",
    'say "hi"',
    "#1",
    "back\\slash",
    "～",
    "\U0001f600",
]
USERS = [f"u{i}" for i in range(30)] + EDGE_CASE_IDS
BUSINESSES = [f"b{i}" for i in range(16)] + EDGE_CASE_IDS
START_TIME = datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_CSV_LINES = [
    *(
        "",
        ",",
        ",,",
        "u1",
        "u1,b1",
        "u1,b1,",
        ",b1,3",
        "u1,,3",
        "u1,b1,3,",
        "u1;b1;3",
        '"u1","b1","3"',
        " u1,b1 , 3 ",
    ),
    *(
        f"u2,b2,{stars}"
        for stars in (
            "0.9",
            "1",
            "5.0",
            "5.1",
            "+4",
            "3.",
            "NaN",
            "four",
            "3d",
            "0x3",
            "-1",
            "\t3",
        )
    ),
    "#1,b1,2",
    "USER,BUSINESS,STARS",
]
EDGE_CASE_JSON_LINES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "not json",
    "{}",
    '[{"business_id": "b1", "user_id": "u1"}]',
]
EDGE_CASE_JSON_VALUES = [
    None,
    "12",
    "2.50",
    "many",
    "",
    "NaN",
    True,
    2.0,
    1.5,
    -3,
    [],
    ["a", "b"],
    {},
    {"k": 1},
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(seed)
    for name, table in generator.tables().items():
        permutation = generator.random.sample(range(table.num_rows), table.num_rows)
        pq.write_table(table.take(permutation), output_dir / f"{name}.parquet")


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, pa.Table]:
        ratings = [self.rating() for _ in range(520)] + [
            {"user_id": "u3", "business_id": "b3", "stars": 2.0}
        ] * 150
        ratings += [
            {"user_id": f"far{u}", "business_id": f"isle{b}", "stars": 3.7}
            for u in range(6)
            for b in range(3)
        ]
        pairs = (
            [self.rating(new=True) for _ in range(220)]
            + ratings[-20:]
            + ratings[600:640]
        )
        feed = self.feed()
        return {
            "ratings": _table(ratings),
            "score_pairs": _table(
                [{"row_id": 3 * i - 5, **pair} for i, pair in enumerate(pairs)]
            ),
            "user_profiles": _table(
                [{"line_no": i, **self.user_profile()} for i in range(70)]
            ),
            "business_profiles": _table(
                [{"line_no": i, **self.business_profile()} for i in range(110)],
                attributes=pa.map_(pa.string(), pa.string()),
                is_open=pa.int32(),
            ),
            "checkins": _table(
                [
                    {"business_id": self.business(True), "time_slots": self.slots()}
                    for _ in range(30)
                ],
                time_slots=pa.map_(pa.string(), pa.int64()),
            ),
            "photos": _table(
                [
                    {"photo_id": f"p{n}", "business_id": self.business(True)}
                    for n in range(20)
                ]
                * 2
            ),
            "tips": _table(self.tips(feed)),
            "rating_feed": _table(feed),
            "csv_lines": _build_lines_table(self.csv_files()),
            "json_lines": _build_lines_table(self.json_files()),
        }

    def sometimes(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def user(self, new: bool = False) -> str | None:
        return self.pick(
            ["u0", *[self.pick([*USERS, None, *["newcomer", "visitor"] * 2 * new])] * 3]
        )

    def business(self, new: bool = False) -> str | None:
        unrated_ids = [f"fresh{i}" for i in range(7)] * new
        return self.pick(["b0", *[self.pick([*BUSINESSES, None, *unrated_ids])] * 3])

    def rating(self, new: bool = False) -> dict:
        stars = self.sometimes(
            self.pick([1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0]),
            None,
            NAN,
            INF,
            0.0,
            45.0,
            1.25,
            4.75,
        )
        return {
            "user_id": self.user(new),
            "business_id": self.business(new),
            "stars": stars,
        }

    def user_profile(self) -> dict:
        counters = {
            name: self.pick([None, *range(40)])
            for name in (*USER_NUMERIC_FIELDS, *COMPLIMENT_FIELDS)
        }
        average_stars = self.sometimes(
            self.random.randint(100, 500) / 100, None, NAN, INF, 9.0
        )
        return {"user_id": self.user(True), **counters, "average_stars": average_stars}

    def business_profile(self) -> dict:
        edge_cases = ("None", "true", "u'free'", " 3", "paid", "", None)
        attribute_specs = self.pick([ATTRIBUTES, ATTRIBUTES[2:]])
        attributes = {
            spec.key: self.sometimes(self.pick(list(spec.codes)), *edge_cases)
            for spec in attribute_specs
        }
        return {
            "business_id": self.business(True),
            "city": self.pick(["Åby", " åby ", "ÅBY", "Aby", "Lund", "Lund", "", None]),
            "stars": self.sometimes(self.pick([2.5, 3.0, 4.5]), None, NAN, 0.0),
            "review_count": self.sometimes(self.pick([3, 40]), None),
            "attributes": self.sometimes(attributes | {"hastv": "True"}, None, {}),
            "longitude": self.sometimes(
                self.pick([180.0, -180.0, 179.996, -179.997, 179.9999]),
                None,
                NAN,
                200.0,
            ),
            "latitude": self.sometimes(
                self.pick([10.0, 10.0, 10.004, 10.0085]), None, 95.0, 0.0
            ),
            "is_open": self.pick([0, 1, 1, 1, None]),
        }

    def slots(self) -> dict | None:
        return self.sometimes(
            {f"Fri-{hour}": 9 for hour in range(self.pick([0, 1, 5]))}, None
        )

    def feed(self) -> list[dict]:
        half_hour = timedelta(minutes=30)
        gaps = [
            timedelta(0),
            half_hour,
            half_hour + ONE_MICROSECOND,
            timedelta(minutes=7),
            timedelta(days=1),
        ]
        delays = [
            timedelta(0),
            timedelta(seconds=2),
            timedelta(hours=-1),
            timedelta(days=7),
            timedelta(days=7) + ONE_MICROSECOND,
        ]
        last_rated_at, reviews = {}, []
        for i in range(260):
            rating = self.rating(new=True)
            rated_at = last_rated_at[rating["user_id"]] = last_rated_at.get(
                rating["user_id"], START_TIME
            ) + self.pick(gaps)
            timestamps = {
                "rated_at": self.sometimes(rated_at, None, rated_at.replace(year=1969)),
                "received_at": rated_at + self.pick(delays),
            }
            reviews += [
                {"review_id": f"r{i}", **rating, **timestamps}
            ] * self.sometimes(1, 2, 3)
        return reviews

    def tips(self, feed: list[dict]) -> list[dict]:
        day, tips = timedelta(days=1), []
        for review in self.random.sample(feed, 120):
            posted_at = (review["rated_at"] or START_TIME) + self.pick(
                [
                    day,
                    -day,
                    day + ONE_MICROSECOND,
                    -day - ONE_MICROSECOND,
                    ONE_MICROSECOND,
                ]
            )
            ids = {name: review[name] for name in ("business_id", "user_id")}
            tip = {
                **ids,
                "likes": self.pick([0, 0, 3, -1, None]),
                "posted_at": self.sometimes(posted_at, None),
            }
            tips += [tip] * self.sometimes(1, 2)
        return tips

    def csv_files(self) -> list[tuple[str, str, str]]:
        headers = {
            "a.csv": "user,business,stars",
            "b.csv": "user, business, stars",
            "c/d =.csv": "user,business",
        }
        rows = []
        for kind in ("train", "pairs"):
            for name, header in headers.items():
                rating_lines = [
                    f"{self.user() or 'u9'},{self.business() or 'b9'},4"
                    for _ in range(15)
                ]
                body = [
                    *rating_lines,
                    *rating_lines[:3],
                    *EDGE_CASE_CSV_LINES,
                    *headers.values(),
                ]
                rows += [
                    (f"{kind}-{name}", kind, line)
                    for line in (header, *self.random.sample(body, len(body)))
                ]
        return rows

    def json_files(self) -> list[tuple[str, str, str]]:
        record_factories = {
            "user": self.user_profile,
            "business": self.business_profile,
            "checkin": lambda: {
                "business_id": self.business(True),
                "time": self.slots(),
            },
            "photo": lambda: {"photo_id": "p", "business_id": self.business(True)},
            "tip": lambda: {
                "business_id": self.business(),
                "user_id": self.user(),
                "likes": 2,
            },
        }
        rows = []
        for kind, make_record in record_factories.items():
            lines = list(EDGE_CASE_JSON_LINES)
            for _ in range(70):
                record = {
                    key: None if value in (NAN, INF) else value
                    for key, value in make_record().items()
                }
                if self.random.random() < 0.5:
                    to_corrupt = self.pick([record, record.get("attributes") or record])
                    to_corrupt[self.pick(list(to_corrupt))] = self.pick(
                        EDGE_CASE_JSON_VALUES
                    )
                text = json.dumps(
                    record | {"other": {"user_id": "x"}},
                    ensure_ascii=self.pick([True, False]),
                )
                line = self.sometimes(
                    text, text[:-1], text + text, text + " x", text.upper()
                )
                lines += [line] * self.sometimes(1, 2)
            rows += [(f"{kind}.json", kind, text) for text in lines]
        return rows


def _table(rows: list[dict], **column_types: pa.DataType) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[name] for row in rows], column_types.get(name))
            for name in rows[0]
        }
    )


def _build_lines_table(lines: list[tuple[str, str, str]]) -> pa.Table:
    columns = ("line_id", "file_name", "file_kind", "raw_line")
    return _table([dict(zip(columns, (2 * i, *line))) for i, line in enumerate(lines)])
