"""A small edge-case dataset: ties, boundary values, malformed values and a skewed visitor key.

All data is synthetic, including the contact details and the corrupted messages.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from jobtally.sources.schemas import TABLE_SCHEMAS
from tests.rows import format_timestamp, parse_utc

MAX_BIGINT = 2**63 - 1
JOB_IDS = [1, 1, 1, 2, 3, 4, 0, -5, MAX_BIGINT, 99, None]
PLACEMENT_IDS = [1, 1, 2, 3, 0, MAX_BIGINT, 77, None]
EVENT_TYPES = (
    ["click"] * 8 + ["conversion"] * 3 + ["qualified", "qualified", "unqualified"]
)
EVENT_TYPES += ["Click", "click ", "view", "", None]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "quoted", b',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
]
TEXTS += ["#1", "null", "é😀", "￿", '{"a":[1]}', "tab\t", '""']
ID_TEXTS = [
    "1",
    "2",
    "3",
    " 2 ",
    "003",
    "+1",
    "-5",
    "0",
    "77",
    str(MAX_BIGINT),
    str(MAX_BIGINT + 1),
    "1.0",
]
ID_TEXTS += ["1\n", "\t1", "١", "n/a", "", None]
AMOUNTS = [
    "2",
    "20",
    " 150.5 ",
    "400",
    "+3",
    "0",
    "-50",
    "1,500",
    "1e3",
    "5.",
    ".5",
    "NaN",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *["2024-03-01T10:00:00", "2024-03-01T10:00:00.123999Z", "2024-03-12 10:00:00Z"],
    *[
        "2024-03-01 10:00:00.1234",
        "2024-03-01 10:00:00.1234567",
        "2024-03-01 10:00:00.5",
    ],
    *[
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-02-30 10:00:00",
        "2024-3-1 10:00:00",
    ],
    *["1998-01-01 00:00:00", "1998-01-01 00:00:00.001", "1969-12-31 23:59:59.5"],
    *[
        "1500-06-01 00:00:00",
        "0000-00-00 00:00:00",
        "2024-03-01",
        "2024-03-01 10:00:00\n",
    ],
    *[
        " 2024-03-01 10:00:00",
        "2024-03-01 10:00:00.",
        "2024-03-01 10:00:00+01:00",
        "now",
        "",
        None,
    ],
]
VALID_JSON_PREFIX = (
    '{"ts":"2024-03-20 10:00:00","job_id":1,"custom_track":"click","bid":2'
)
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        "heartbeat",
        VALID_JSON_PREFIX,
        f"[{VALID_JSON_PREFIX}}}]",
        f"{VALID_JSON_PREFIX}}} x",
    ],
    *[
        f"{VALID_JSON_PREFIX}}}{VALID_JSON_PREFIX}}}",
        f"{VALID_JSON_PREFIX}}}]",
        f" {VALID_JSON_PREFIX}}}\n",
        VALID_JSON_PREFIX.replace('"', "'") + "}",
    ],
    *[
        f'{VALID_JSON_PREFIX},"source":"a\n}}',
        f'{VALID_JSON_PREFIX},"source":"}}"}}',
        f'{VALID_JSON_PREFIX},"x":{{"job_id":5}}}}',
    ],
    *[
        f'{VALID_JSON_PREFIX},"source":12,"group_id":"7"}}',
        f'{VALID_JSON_PREFIX},"source":true,"group_id":7.0}}',
    ],
    *[
        f'{VALID_JSON_PREFIX},"group_id":{MAX_BIGINT + 1},"campaign_id":[1],"publisher_id":2}}'
    ],
    VALID_JSON_PREFIX.replace(":2", ':"2"').replace('"ts"', '"TS"') + "}",
    VALID_JSON_PREFIX.replace(":1,", ':"1",') + "}",
]

_BASE_TIMES = [datetime(2024, 2, 19) + timedelta(weeks=week) for week in range(6)]
_OFFSETS_SECONDS = [0, 0, 10, -10, 1800, 3600, 5400, 37800, 86400, -86400]


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a timestamp within one millisecond of a time boundary used by the queries."""
    return rng.choice(_BASE_TIMES) + timedelta(
        seconds=rng.choice(_OFFSETS_SECONDS), milliseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_timestamp_string(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.12
        else format_timestamp(_random_boundary_time(rng))
    )


def _random_text_fields(rng: random.Random, table_name: str) -> dict:
    text_columns = [
        field.name
        for field in TABLE_SCHEMAS[table_name]
        if field.dataType.typeName() == "string"
    ]
    return {name: rng.choice(TEXTS) for name in text_columns}


def _random_event_fields(rng: random.Random) -> dict:
    return {
        "ts": _random_timestamp_string(rng),
        "job_id": rng.choice(JOB_IDS),
        "custom_track": rng.choice(EVENT_TYPES),
        "bid": rng.choice([1, 1, 2, 3, 25, 0, -1, None]),
        **{
            name: rng.choice(PLACEMENT_IDS)
            for name in ("campaign_id", "group_id", "publisher_id")
        },
    }


def _generate_tracking_rows(rng: random.Random) -> list[dict]:
    referrers = [
        "HTTPS://WWW.Board.example:80/x",
        "http://www.www.a?b",
        "https://www.",
        "ftp://a",
    ]
    rows = [
        {
            **_random_text_fields(rng, "tracking"),
            **_random_event_fields(rng),
            "uid": rng.choice(
                ["robot"] * 12 + [None, "", " ", "A", *"abcdefghijklmnopqrs"]
            ),
            "md": rng.choice(["true", "false", "True", None]),
            "tz": rng.choice([0, -420, -840, -841, 720, 721, -(2**31), None]),
            "rl": rng.choice([*referrers, "http://board.example#", "", None]),
            "utm_source": rng.choice(["Board", " board ", "ÉTÉ", " ", None]),
        }
        for _ in range(1200)
    ]
    rows += [{**rows[0], "uid": "robot", "ts": "2024-03-04 00:00:00", "job_id": 1}] * 30
    for uid, gaps_ms in {
        "fast": [10_000] * 24,
        "nearly": [10_000] * 8 + [10_001] + [500] * 9,
    }.items():
        event_time = datetime(2024, 3, 5, 23, 59)
        for gap_ms in [0, *gaps_ms]:
            event_time += timedelta(milliseconds=gap_ms)
            click = {"custom_track": "click", "job_id": 2, "bid": 2**31 - 1}
            rows.append({**click, "uid": uid, "ts": format_timestamp(event_time)})
    rng.shuffle(rows)
    return [{**row, "create_time": f"{rng.getrandbits(64):016x}"} for row in rows]


def _generate_topic_messages(rng: random.Random) -> list[dict]:
    payloads = [
        json.dumps(_random_event_fields(rng)) for _ in range(500)
    ] + EDGE_CASE_PAYLOADS
    payloads += rng.choices(payloads, k=60)
    positions = rng.sample(
        [(p, o) for p in (0, 1, -1) for o in range(-70, 200)], len(payloads)
    )
    rows = [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": parse_utc(str(_random_boundary_time(rng))),
            "msg_key": (
                None if partition < 0 else rng.choice(["1", "2", "01", "😀", "￿", None])
            ),
            "msg_value": payload,
        }
        for payload, (partition, offset) in zip(payloads, positions)
    ]
    return sorted(rows + rng.choices(rows, k=40), key=lambda row: row["msg_time"])


def _generate_hourly_facts(rng: random.Random) -> list[dict]:
    days = [
        str(date(2023, 12, 28) + timedelta(days=n)) for n in [*range(4), *range(38, 69)]
    ]
    count_columns = ("conversion", "qualified_application", "disqualified_application")
    dimension_keys = ("company_id", "campaign_id", "group_id", "publisher_id")
    rows = [
        {
            "job_id": rng.choice(JOB_IDS),
            "dates": rng.choice([*days, "2024-02-30", "2024-3-01", "a/b=c", "", None]),
            "hours": rng.choice([0, 0, 1, 10, 10, 23, 23, 24, -1, None]),
            **{name: rng.choice(PLACEMENT_IDS) for name in dimension_keys},
            **{name: rng.choice([0, 1, 1, 2, -1, None]) for name in count_columns},
            "clicks": rng.choice([0, 1, 4, 12, 40, 90, -2, None]),
            "spend_hour": rng.choice([0.0, 2.0, 8.0, 24.0, 70.25, -2.5, None]),
            "bid_set": rng.choice([0.0, 2.0, None]),
            "sources": rng.choice(["Cassandra", "", "a,\n", None]),
            "updated_at": rng.choice(
                [None, parse_utc("2024-02-01 00:00:00.000001"), parse_utc("2024-02-26")]
            ),
        }
        for _ in range(700)
    ]
    rows += rng.choices(rows, k=40)
    ids = [MAX_BIGINT, -MAX_BIGINT, *rng.sample(range(-50, 5000), len(rows))]
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids)]


def _generate_back_office_rows(
    rng: random.Random, table_name: str, ids: list[int]
) -> list[dict]:
    sharing_json = [
        '[{"id":1,"companyName":" A "},{"id":1},{"id":"2"},{"ID":3},{"id":2.0}]',
        "[]",
    ]
    sharing_json += [
        '{"id":1}',
        '[{"id":2,"comp',
        f'[{{"id":{MAX_BIGINT},"companyName":null}}]',
        '[{"id":3}]]',
    ]
    delimited_lists = [
        "1&&2",
        "1&& x@y.example &&",
        "&&&",
        "a&b",
        " 7 ",
        "&&",
        "",
        None,
    ]
    values_by_column = {
        "is_active": ["1", "1", "1", "0", " 1", None],
        "data_sharing": [*sharing_json, "", None],
        "email": [f"{name}@mail.example" for name in [*range(60), " A", "a", "É"]]
        + ["none"] * 30,
        "phone_number": [f"(555) 010-{n:02d}" for n in range(60)]
        + ["000-0000", "12", None] * 30,
        "user_id": [str(n) for n in range(55501000, 55501060)] + ["n/a", None] * 60,
        **(
            {"name": delimited_lists, "description": delimited_lists}
            if table_name == "chat_threads"
            else {}
        ),
    }

    def random_value(column: str) -> str | None:
        if column in values_by_column:
            return rng.choice(values_by_column[column])
        if column.endswith("_date"):
            return _random_timestamp_string(rng)
        if "budget" in column or column.endswith("_bid"):
            return rng.choice(AMOUNTS[:5] * 2 + AMOUNTS)
        return rng.choice(
            ID_TEXTS[:5] * 2 + ID_TEXTS if column.endswith("_id") else TEXTS
        )

    return [
        {
            **{name: random_value(name) for name in TABLE_SCHEMAS[table_name].names},
            "id": row_id,
        }
        for row_id in ids
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    dimension_ids = [0, 1, 2, 3, 4, -5, MAX_BIGINT, *range(10, 20)]
    detail_ids = [MAX_BIGINT, *range(-3, 120)]
    return {
        "tracking": _generate_tracking_rows(rng),
        "topic_messages": _generate_topic_messages(rng),
        "hourly_facts": _generate_hourly_facts(rng),
        **{
            name: _generate_back_office_rows(rng, name, dimension_ids)
            for name in ("jobs", "job_groups", "campaigns", "companies", "publishers")
        },
        **{
            name: _generate_back_office_rows(rng, name, detail_ids)
            for name in ("job_locations", "applications", "chat_threads")
        },
    }


def generate_null_tables() -> dict[str, list[dict]]:
    """Generate two rows per table, with every nullable column left null."""
    tables = {name: [{"id": 1}, {"id": 2}] for name in TABLE_SCHEMAS}
    message = {"msg_offset": 0, "msg_partition": 0, "msg_time": parse_utc("2024-03-01")}
    tables["topic_messages"] = [message, message]
    tables["tracking"] = [{"create_time": "a"}, {"create_time": "b"}]
    return tables
