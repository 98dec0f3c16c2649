"""Random edge-case tables. Low-cardinality inputs make ties, duplicates, near-duplicates and boundary values common.

All accounts, addresses and login events here are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import ROW_TYPES

READ, WRITE, DELETE = "read", "write", "delete"
RULES = [
    (1, "open", False, [READ, WRITE, DELETE], []),
    (2, "view", False, [READ, READ], []),
    (3, "drop", False, [WRITE], []),
    (4, "pub", True, [READ], [WRITE, DELETE]),
    (5, "priv", True, [], [READ, WRITE, DELETE]),
    (6, "vault", True, [], [READ]),
    (7, "wall", True, [READ, WRITE, DELETE], [READ]),
    (8, "shut", False, [], []),
    (9, "desk", True, [], [READ, WRITE, DELETE]),
    (3_000_000_000, "unused", False, [READ], []),
]
# Several of these deliberately conflict with their access rule on whether the root has per-user folders.
LOCATIONS = [
    (7, "open", True),
    (1, "view", False),
    (2, "drop", False),
    (3, "pub", True),
    (4, "priv", True),
    (5, "desk", False),
    (6, "no-rule", False),
]
DRAFTS = [
    ("tight", "open/*", [("authenticated", [READ])]),
    ("tight", "pub/{entity_id}/*", [("owner", [READ]), ("owner", [WRITE, WRITE])]),
    ("tight", "view/{entity_id}/*", [("authenticated", [READ]), ("owner", [DELETE])]),
    ("loose", "priv/*", [("authenticated", [READ, WRITE])]),
    ("loose", "no-rule/{entity_id}/*", [("owner", [READ])]),
    ("twice", "open/*", [("authenticated", [READ])]),
    ("twice", "open/{entity_id}/*", [("authenticated", [READ, None])]),
    ("twice", "view/*", [("authenticated", [READ])]),
    ("typos", "open/*\n", [("authenticated", [READ])]),
    ("typos", "./*", None),
    ("typos", None, []),
    ("typos", "a/b/*", [("authenticated", [READ])]),
    ("typos", ".../*", [("owner", [READ])]),
    ("typos", " b/*", [("authenticated", [READ]), None]),
    ("typos", "c/{entity_id}/*", [(None, [READ])]),
    ("typos", "d/*", [("authenticated", [])]),
]

USERS = ["id-1", "id-10", "id_1", "id-2", "ID-2", " id-3", "é", "a", "😀", "ｚ"]
UNKNOWN_USERS = [None, "", "gone", "id-1/a"]
ROOTS = [
    "open",
    "open",
    "priv",
    "priv",
    "pub",
    "wall",
    "view",
    "drop",
    "vault",
    "shut",
    "desk",
    "no-rule",
    "Open",
    "",
]
PATH_SEGMENTS = [
    "a",
    "a",
    "A",
    "photos",
    "archive",
    "",
    ".",
    "..",
    "é",
    "e\u0301",
    "100%",
    "x y",
    "😀",
    "ｚ",
    "new\nline",
]
FILE_NAMES = [
    "report.PDF",
    "a REPORT.tar.gz",
    ".report",
    "report.",
    "..x",
    "_tmp",
    "a",
    "A",
    "",
    "",
]
EMAILS = [
    None,
    "",
    "  ",
    "ann@example.test",
    " Ann@Example.test ",
    "bo@example.test",
    "cy@example.test",
    "\tx@y.test",
]

# Near the start and end of the log, a daylight-saving transition, and the jobs' default timestamps.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 3),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 12, 12),
    datetime(2025, 3, 17),
    datetime(2025, 3, 24),
    datetime(2025, 3, 31),
]
MICROSECOND = timedelta(microseconds=1)


def make_tables(seed):
    """Generate all input tables as lists of named tuples, keyed by table name."""
    rng = random.Random(seed)
    keys = sorted({_random_key(rng) for _ in range(450)})
    for folder in ("open/id-1/", "priv/id-1/", "pub/id-1/", "view/", "desk/"):
        keys += [
            folder + suffix
            for suffix in (
                "photos/",
                "photos/1",
                "photos/2",
                "archive/photos/2",
                "photos/../3",
            )
        ]
    keys = sorted(set(keys))
    objects = [_random_listing_row(rng, key) for key in keys if rng.random() < 0.85]
    unchanged_objects = {row[0]: row for row in objects if rng.random() < 0.8}
    tables = {
        "access_rules": RULES,
        "location_templates": LOCATIONS,
        "draft_rules": [(index, *entry) for index, entry in enumerate(DRAFTS)],
        "identities": _with_duplicates(
            rng,
            [
                _random_identity(rng, identity_id)
                for identity_id in [*USERS, "idle", "", "id-1/a"]
            ],
        ),
        "objects": objects,
        "objects_relisted": [
            unchanged_objects.get(key) or _random_listing_row(rng, key)
            for key in keys
            if rng.random() < 0.9
        ],
        "object_bodies": [
            (key, rng.randbytes(rng.randrange(4))) for key in keys if rng.random() < 0.6
        ],
        "requests": _with_duplicates(rng, _requests(rng, keys)),
        "auth_events": _with_duplicates(
            rng, [_random_auth_event(rng, event_id) for event_id in range(400)]
        ),
        "records": [
            (f"rec-{index}", _random_content(rng)) for index in range(0, 12, 2)
        ],
        "record_changes": _with_duplicates(
            rng, [_random_record_change(rng, change_id) for change_id in range(250)]
        ),
    }
    return {
        name: [ROW_TYPES[name](*row) for row in rows] for name, rows in tables.items()
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_key(rng):
    folders = [
        rng.choice(["id-1", "id-1", "gone", "", *USERS]),
        *rng.choices(PATH_SEGMENTS, k=2),
    ]
    segments = [
        rng.choice(ROOTS),
        *folders[: rng.choice([0, 1, 1, 2, 2, 3])],
        rng.choice(FILE_NAMES + PATH_SEGMENTS),
    ]
    return "/".join(segments[: rng.choice([1, *[9] * 20])])


def _random_timestamp(rng):
    return (
        rng.choice(BASE_TIMESTAMPS)
        + timedelta(minutes=5 * rng.randint(-14, 14))
        + MICROSECOND * rng.choice([0, 0, 0, 1])
    )


def _random_received_at(rng, ts):
    hour = timedelta(hours=1)
    return ts + rng.choice(
        [
            *[timedelta(0)] * 8,
            hour,
            hour + MICROSECOND,
            timedelta(days=5),
            -timedelta(days=2),
        ]
    )


def _random_size(rng):
    return rng.choice([None, 0, 1, 2, 3, 7_000_000_000])


def _random_content(rng):
    return rng.choice([None, "", " milk ", "milk", "two\nlines", "null", "absent"])


def _random_listing_row(rng, key):
    modified_at = rng.choice(
        [
            None,
            _random_timestamp(rng) - timedelta(days=90),
            datetime(2024, 11, 3, 1, 30),
            _random_timestamp(rng),
        ]
    )
    return key, _random_size(rng), modified_at, rng.choice([None, *"abcdefghij"])


def _random_identity(rng, identity_id):
    label = 1 if identity_id == "id-2" else rng.choice([None, 0, 0])
    return (
        identity_id,
        rng.choice(EMAILS),
        datetime(2024, rng.choice([1, 7, 9]), 1),
        label,
    )


def _requests(rng, keys):
    hot_keys = [
        "open/busy",
        "open/busy",
        "wall/id-1/busy",
        "pub/id-1/busy",
        "open/",
        "open/id-1/",
        "priv/id-1/",
    ]
    rows = []
    for _ in range(1500):
        key = rng.choice([None, "", *hot_keys, *rng.choices(keys, k=12)])
        owner_segment = (key or "").partition("/")[2].partition("/")[0]
        caller = rng.choice(
            [*["id-1"] * 4, *[owner_segment] * 5, *USERS, *UNKNOWN_USERS]
        )
        rows.append(
            (
                _random_timestamp(rng),
                caller,
                rng.choice([*[READ] * 4, *[WRITE] * 3, DELETE, "Read", None]),
                key,
            )
        )
    for action, folder in ((DELETE, "open"), (READ, "shut")):
        for _ in range(90):
            ts = BASE_TIMESTAMPS[1] + timedelta(seconds=150 * rng.randrange(7))
            rows.append((ts, "id-10", action, f"{folder}/spree-{rng.randrange(30)}"))
    rng.shuffle(rows)
    return [
        (request_id, *row, _random_size(rng), _random_received_at(rng, row[0]))
        for request_id, row in enumerate(rows, start=-5)
    ]


def _random_auth_event(rng, event_id):
    event_type = rng.choice(
        [
            *["sign_in_failed"] * 7,
            "sign_in",
            "sign_in",
            "sign_out",
            "sign_out",
            "reset",
            None,
        ]
    )
    return (
        event_id,
        _random_timestamp(rng),
        rng.choice([*EMAILS, "nobody@example.test"]),
        event_type,
    )


def _random_record_change(rng, change_id):
    ts = _random_timestamp(rng)
    op = rng.choice(["create", "update", "update", "delete", "Update", None])
    record_id = rng.choice(
        [
            None,
            "",
            "rec-0",
            "rec-0",
            f"rec-{rng.randrange(9)}",
            f"rec-{rng.randrange(9)}",
        ]
    )
    return (
        change_id,
        ts,
        rng.choice([*[None] * 6, "", "id-1"]),
        op,
        record_id,
        _random_content(rng),
        _random_received_at(rng, ts),
    )
