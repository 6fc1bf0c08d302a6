"""A small dataset covering many edge cases. All records, including corrupt ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    MISSING,
    api_page,
    archive_rows,
    event,
    json_array,
    raw_event,
    staged_rows,
)

# The last two names sort differently by code point than by UTF-16 code unit.
REPOS = [
    *["acme/widget"] * 6,
    *[
        "Acme/Widget",
        "acme/widget ",
        "",
        "noslash",
        "a/b/c",
        "/lead",
        "Zeta-dev/x",
        "x/Zetalib",
    ],
    *[
        "back\\slash/r",
        "mel-dorix/core",
        "o/a-very-long-repository-name",
        "o/ｚ",
        "o/🌱",
    ],
]
ACTORS = [
    *["ann"] * 4,
    "Ann",
    "",
    None,
    " ",
    "bob",
    "cy",
    "di",
    "ci[bot]",
    "ci[BOT]",
    "noslash",
]
TYPES = [
    *["PushEvent", "IssuesEvent", "PullRequestEvent", "WatchEvent", "ForkEvent"] * 3,
    *[None, "", "pushevent", "A", "B", "C", "D"],
]
# Timestamps around the report cutoffs, and one that falls in a DST gap in some time zones.
BOUNDARY_TIMESTAMPS = [
    "2024-01-30T23:59:59.999999",
    "2024-01-31T00:00:00",
    "2024-03-10T02:30:00",
    "2024-03-30T23:59:59.999999",
    "2024-03-31T00:00:00",
    "2024-05-02T23:00:00",
]
FILES = [
    *["2024-04-28-9.json.gz", "2024-04-28-13.json.gz", "2024-04-29-2.json.gz"],
    *["2024-04-29-15.json.gz", "2024-04-30-10.json.gz", "2024-04-30-13.json.gz"],
]
NON_EVENT_JSON = ["null", "5", "true", '"retry"', "[]", "{}", json.dumps(raw_event())]
MALFORMED_JSON = [
    "",
    "  ",
    "{",
    "502 Bad Gateway",
    raw_event()[:-9],
    raw_event() + raw_event(),
]
FIELD_DEFECTS = [
    *(
        {key: value}
        for key in ("id", "type", "repo", "actor", "org")
        for value in (MISSING, None)
    ),
    *({key: "text"} for key in ("repo", "actor", "org", "payload")),
    *({key: {}} for key in ("repo", "actor", "org")),
    *({key: {"login": None}} for key in ("actor", "org")),
    *(
        {"created_at": value}
        for value in (MISSING, None, "", "2024-02-30T10:00:00Z", "2024", 17)
    ),
    *({"public": value} for value in (None, False)),
    *({"payload": value} for value in (MISSING, None)),
    {"repo": {"name": None}},
]


def _random_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(BOUNDARY_TIMESTAMPS)
    return (
        datetime(2023, 12, 1) + timedelta(hours=rng.randrange(150 * 24))
    ).isoformat()


def _payload(rng: random.Random) -> dict:
    fields = {
        "action": rng.choice(["opened", "closed", "closed", "reopened"]),
        "number": rng.choice([1, 1, 2, 3, "1", None]),
        "merged": rng.choice([True, False, "true"]),
        "size": rng.choice([0, 1, 30, "2", 2.5, None]),
        "commits": rng.choice(
            [[], None, {"sha": "x"}, [{"sha": rng.choice("abc")}, {}, None, 4]]
        ),
        "forkee": rng.choice(
            [{"full_name": rng.choice(REPOS)}, {"full_name": None}, "text"]
        ),
        "dotted.key": "é",
    }
    return {key: value for key, value in fields.items() if rng.random() < 0.85}


def _random_flat_event(rng: random.Random, event_id: int, created_at: str) -> dict:
    payload = _payload(rng) if rng.random() < 0.9 else rng.choice([None, [1], {}])
    raw = {"repo": {"id": rng.choice([1, 1, 2, 2**40, "3", None])}}
    return event(
        rng.choice(REPOS),
        rng.choice(ACTORS),
        created_at,
        rng.choice(TYPES),
        event_id=str(event_id),
        org_login=rng.choice(["", None, "acme"]),
        is_public=rng.choice([True, False, None]),
        payload=json.dumps(payload),
        raw_event=json.dumps(raw),
        processed_at=datetime(2024, 4, rng.choice([28, 29, 30])),
    )


def _generate_json_records(
    rng: random.Random, count: int, history: list[str]
) -> list[str]:
    """Generate valid JSON records and append them to ``history``.

    Records are a mix of events, reserialized duplicates of earlier records and non-event values.
    """
    for _ in range(count):
        draw = rng.random()
        if draw < 0.2 and history:
            duplicate = json.loads(rng.choice(history))
            record = json.dumps(duplicate, sort_keys=True, separators=(",", ":"))
        elif draw < 0.3:
            record = rng.choice(NON_EVENT_JSON)
        else:
            event_id = rng.randrange(580, 640)
            fields = {
                "id": rng.choice([event_id, str(event_id)]),
                "type": rng.choice(TYPES),
                "repo": {"id": event_id, "name": rng.choice(REPOS), "url": "u"},
                "actor": {"id": 2**40, "login": rng.choice(ACTORS)},
                "payload": _payload(rng),
                "created_at": _random_timestamp(rng)
                + rng.choice(["Z", "", "+05:30", "-08:00"]),
            }
            record = raw_event(
                **fields | (rng.choice(FIELD_DEFECTS) if draw < 0.6 else {})
            )
        history.append(record)
    return history[-count:]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng, history = random.Random(seed), []

    def generate_response_body() -> str:
        valid_body = json_array(*_generate_json_records(rng, 8, history))
        return rng.choice(
            [valid_body] * 8 + [valid_body[:-20], valid_body + "]", "[]", raw_event()]
        )

    def shuffled(values: list) -> list:
        return rng.sample(values, len(values))

    def generate_staged_batch() -> list[dict]:
        half_hours = [
            datetime(2024, 3, 9, 23) + n * timedelta(minutes=30) for n in range(30)
        ]
        timestamps = rng.choices(
            [*map(datetime.isoformat, half_hours), *BOUNDARY_TIMESTAMPS], k=30
        )
        rows = [
            _random_flat_event(rng, rng.randrange(550, 650), ts) for ts in timestamps
        ]
        return rows + rows[:5]

    files = {
        name: shuffled(_generate_json_records(rng, 40, history) + MALFORMED_JSON)
        for name in FILES
    }
    files["2024-04-30-12.json.gz"] = MALFORMED_JSON
    polled_repos = ["acme/widget", "o/🌱", "Acme/Widget"]
    watched_repos = ["o/🌱", "acme/widget", "never/seen", "o/🌱", ""]
    packages = [
        "widget",
        "Widget",
        "Zeta",
        "mel_dorix",
        "a%c",
        "k\\s",
        "absent",
        "widget",
    ]
    return {
        "stored_events": [
            _random_flat_event(rng, event_id, _random_timestamp(rng))
            for event_id in range(600)
        ],
        "staged_events": shuffled(
            staged_rows(*(generate_staged_batch() for _ in range(4)))
        ),
        "archive_lines": shuffled(archive_rows(files, step=1000)),
        "api_pages": [
            api_page(
                i,
                rng.choice(polled_repos),
                generate_response_body(),
                rng.choice([200] * 5 + [403]),
            )
            for i in range(20)
        ]
        + [api_page(20, "acme/widget", None)],
        "raw_snapshots": [
            {
                "file_name": f"{prefix}_20240310_02{minute}00.json",
                "saved_at": datetime(2024, 3, 10, 2, minute),
                "body": generate_response_body(),
            }
            for prefix in ("quick", "Large", "ö = 100%")
            for minute in (10, 20, 30)
        ],
        "watched_repos": [
            {"list_position": i, "repo_name": n} for i, n in enumerate(watched_repos)
        ],
        "package_list": [
            {"list_position": i, "package_name": n} for i, n in enumerate(packages)
        ],
    }
