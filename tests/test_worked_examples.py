"""Hand-computed edge cases for each job: ties, nulls, window boundaries and near-identical IDs.

All accounts, email addresses and login events are synthetic test data.
"""

import hashlib
from datetime import date

import pytest

from keyward.plans.catalog import JOBS
from tests.helpers import at, to_multiset, make_identities, make_request, write_tables

DAY = 24 * 60
RULES = [
    (1, "open", False, ["read", "write", "delete"], []),
    (2, "pub", True, ["read"], ["write", "delete"]),
    (3, "priv", True, [], ["read", "write", "delete"]),
]
LOCATIONS = [(2, "pub", True), (1, "open", False)]
USERS = [
    ("id-1", " A@x ", at(0), 0),
    ("id-1", " A@x ", at(0), 0),
    ("id-10", "b@x", at(0), 0),
    *make_identities("", "id-1/a"),
]
READ_ONLY_DRAFTS = [
    (1, "sound", "open/*", [("authenticated", ["read"])]),
    (2, "sound", "priv/*", [("authenticated", ["read"])]),
    (3, "unsound", "open", [("authenticated", ["read"])]),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that asserts a job's output for the given input tables.

    Omitted tables default to RULES, LOCATIONS and USERS where applicable and are otherwise empty.
    """

    def assert_job_output(job_name, expected, **tables):
        default_tables = {
            "access_rules": RULES,
            "location_templates": LOCATIONS,
            "identities": USERS,
        }
        assert to_multiset(
            JOBS[job_name](spark, write_tables(tmp_path, **default_tables | tables))
        ) == to_multiset(expected)

    return assert_job_output


def log(*events):
    """Build request rows from `(minutes, identity_id, action, key, size)` tuples.

    IDs start at 1, and each row appears twice to simulate duplicate delivery.
    """
    return [
        make_request(request_id, *event) for request_id, event in enumerate(events, 1)
    ] * 2


def make_auth_events(*events):
    """Build auth event rows from `(minutes, email, kind)` tuples.

    IDs start at 1, and each row appears twice to simulate duplicate delivery.
    """
    return [
        (event_id, at(minutes), *fields)
        for event_id, (minutes, *fields) in enumerate(events, 1)
    ] * 2


def test_flag_authenticated(check):
    callers = ["id-1", "ID-1", "id-1 ", "id_1", "", "id-1/a", None]
    expected = [
        (request_id, caller, caller == "id-1")
        for request_id, caller in enumerate(callers, 1)
    ] * 2
    check(
        "flag_authenticated",
        expected,
        requests=log(*((0, caller, "read", "open/a") for caller in callers)),
    )


def test_resolve_locations(check):
    expected = [
        ("id-1", 1, "open/"),
        ("id-1", 2, "pub/id-1/"),
        ("id-10", 1, "open/"),
        ("id-10", 2, "pub/id-10/"),
    ]
    check("resolve_locations", expected)


def test_sign_in_locations(check):
    check(
        "sign_in_locations",
        [(1, at(0), "id-9", ["open/", "pub/id-9/"]), (2, at(0), None, [])],
        identities=[
            *USERS,
            ("id-9", "a@x", at(0)),
            ("id-99", "a@x", at(-1)),
            ("blank", " ", at(0)),
        ],
        auth_events=make_auth_events(
            (0, "a@X ", "sign_in"), (0, "", "sign_in"), (0, "b@x", "sign_in_failed")
        ),
    )


def test_browse_home(check):
    check(
        "browse_home",
        [
            ("id-1", 1, "open/", 0, 0, None),
            ("id-10", 1, "open/", 0, 0, None),
            ("id-1", 2, "pub/id-1/", 2, 3, at(1)),
            ("id-10", 2, "pub/id-10/", 1, 0, None),
        ],
        objects=[
            ("open/", 9, at(9)),
            ("open/../a", 9),
            ("pub/id-1/a", 3, at(1)),
            ("pub/id-1/b/",),
            ("pub/id-10/a",),
        ],
    )


def test_answer_listing_requests(check):
    listing_requests = [
        ("id-1", "open/"),
        ("id-1", "priv/id-1/"),
        ("id-1", "priv/id-10/"),
        (None, "open/"),
        ("id-1", "open/a"),
    ]
    check(
        "answer_listing_requests",
        [
            (1, "open/", True, 2, 1, 7),
            (2, "priv/id-1/", True, 0, 0, 0),
            (3, "priv/id-10/", False, None, None, None),
            (4, "open/", False, None, None, None),
        ],
        objects=[
            ("open/", 50),
            ("open/a", 1),
            ("open/a/b/c", 2),
            ("open//d", 4),
            ("open/./e", 8),
            ("priv/id-10/a", 1),
        ],
        requests=log(
            *((0, caller, "read", prefix) for caller, prefix in listing_requests)
        ),
    )


def test_folder_index(check):
    check(
        "folder_index",
        [
            ("a/", None, 1, 3, 7, at(2), 1, 2),
            ("a//", "a/", 2, 1, 2, None, 1, 0),
            ("a/b/", "a/", 2, 0, 0, None, 0, 0),
        ],
        objects=[("a/b", 1, at(1)), ("a//c", 2), ("a/b/", 4, at(2)), ("top", 8)],
    )


def test_listing_pages(check):
    check(
        "listing_pages",
        [
            ("a/", 1, "000", "099", 100, True),
            ("b/", 1, "000", "099", 100, False),
            ("b/", 2, "099/", "099/", 1, True),
        ],
        objects=[
            *((f"{folder}/{index:03d}",) for folder in "ab" for index in range(100)),
            ("b/099/",),
        ],
    )


def test_empty_folders(check):
    check(
        "empty_folders",
        [
            ("open/a/", 1, True),
            ("open/a/b/", 0, True),
            ("priv/id-1/", 0, True),
            ("priv/gone/", 0, False),
        ],
        objects=[
            (key,)
            for key in "open/ open/a open/a/ open/a/b/ priv/id-1/ priv/id-10/a priv/gone/".split()
        ],
    )


def test_name_collisions(check):
    check(
        "name_collisions",
        [("É", "é", 1, False), ("é", "é", 1, False), ("K", "k", 0, True)],
        objects=[("É",), ("é",), ("K",), ("k/",), ("x/",), ("X/",)],
    )


def test_identity_reach(check):
    totals_by_user = {
        "id-1": [(3, 3), (2, 2), (2, 2)],
        "id-10": [(2, 1), (2, 1), (2, 1)],
    }
    check(
        "identity_reach",
        [
            (user, action, *totals)
            for user, rows in totals_by_user.items()
            for action, totals in zip(("read", "write", "delete"), rows)
        ],
        objects=[
            ("open/a",),
            ("pub/id-10/a", 1),
            ("priv/id-1/a", 2),
            ("pub/no-owner", 4),
        ],
    )


def test_readable_not_browsable(check):
    check(
        "readable_not_browsable",
        [("id-1", 3, 6, 3), ("id-10", 2, 1, 2)],
        objects=[
            ("open/a", 9),
            ("pub/id-1/a", 1),
            ("pub/id-10/a", 2),
            ("pub/gone/a",),
            ("priv/id-1/a", 4),
        ],
    )


def test_unreachable_objects(check):
    check(
        "unreachable_objects",
        [
            ("priv/id_1/a", "unknown_owner", "id_1", 1, at(1)),
            ("priv//a", "no_rule", None, None, None),
            ("drop/a", "no_read_grant", None, None, None),
        ],
        access_rules=[*RULES, (4, "drop", False, ["write"], [])],
        objects=[
            ("priv/id-1/a",),
            ("priv/id_1/a", 1, at(1)),
            ("pub/id_1/a",),
            ("priv//a",),
            ("drop/a",),
        ],
    )


def test_exposed_private_content(check):
    private_files = [
        ("a", 5, None, "t"),
        ("empty", 0, None, "e"),
        ("untagged", 5, None, None),
        ("longer", 6, None, "t"),
    ]
    copies = [
        ("pub/id-1/a", 5, None, "t"),
        ("open/a", 5, None, "t"),
        ("open/e", 0, None, "e"),
        ("open/u", 5),
    ]
    objects = [
        *((f"priv/gone/{name}", *fields) for name, *fields in private_files),
        *copies,
    ]
    check(
        "exposed_private_content",
        [("priv/gone/a", "gone", 2, "open/a")],
        objects=objects,
    )


def test_unused_grants(check):
    check(
        "unused_grants",
        [
            ("id-1", 2, "read", 1),
            ("id-1", 2, "delete", 0),
            ("id-10", 2, "write", 1),
            ("id-10", 2, "delete", 0),
        ],
        access_rules=RULES[1:2],
        requests=log(
            *(
                (0, *caller_action, "pub/id-1/a")
                for caller_action in (
                    ("id-1", "write"),
                    ("id-10", "read"),
                    ("id-10", "write"),
                )
            )
        ),
    )


def test_draft_grant_diff(check):
    check(
        "draft_grant_diff",
        [
            *(
                ("sound", "open", action, "everyone", "nobody", 1, 0)
                for action in ("write", "delete")
            ),
            *(
                ("sound", "priv", action, "owner", "nobody", 1, 2)
                for action in ("write", "delete")
            ),
            ("sound", "priv", "read", "owner", "everyone", 1, 2),
            ("sound", "priv", "read", "nobody", "everyone", 1, 4),
        ],
        draft_rules=READ_ONLY_DRAFTS,
        objects=[
            ("open/",),
            ("priv/gone/a", 2),
            ("priv/no-owner", 4),
            ("priv/../a", 8),
        ],
    )


def test_draft_policy_replay(check):
    check(
        "draft_policy_replay",
        [
            ("sound", "id-1", "read", 1, 2, 2, at(1)),
            ("sound", "id-1", "write", 1, 0, 1, at(5)),
        ],
        draft_rules=READ_ONLY_DRAFTS,
        requests=log(
            (0, "id-1", "read", "priv/id-1/a"),
            (1, "id-1", "read", "priv/id-10/a"),
            (2, "id-1", "read", "priv/id-10/a"),
            (3, "id-1", "read", "pub/id-1/a"),
            (4, "stranger", "read", "priv/id-1/a"),
            (5, "id-1", "write", "open/a"),
        ),
    )


# A listed object is overwritten twice and deleted at the same timestamp, interleaved with reads and a denied delete.
# It is recreated later.
OVERWRITE_TABLES = {
    "objects": [("open/a", 1, at(99))],
    "requests": log(
        (5, "id-1", "read", "open/a"),
        (5, "id-1", "write", "open/a", 2),
        (5, "id-10", "read", "open/a"),
        (5, None, "delete", "open/a"),
        (5, "id-10", "write", "open/a", None),
        (5, "id-10", "delete", "open/a"),
        (6, "id-1", "read", "open/a"),
        (2 * DAY, "id-1", "write", "open/a", 4),
        (0, "id-1", "read", "open/b"),
        (0, "id-1", "delete", "open/b"),
    ),
}


def test_object_history(check):
    expected = [
        ("open/a", 1, None, None, 1, at(99), at(5), "write"),
        ("open/a", 2, 2, "id-1", 2, at(5), at(5), "write"),
        ("open/a", 3, 5, "id-10", None, at(5), at(5), "delete"),
        ("open/a", 4, 8, "id-1", 4, at(2 * DAY), None, None),
    ]
    check("object_history", expected, **OVERWRITE_TABLES)


def test_versions_read(check):
    expected = [
        (1, "open/a", "listed", None, None, 1),
        (3, "open/a", "written", 2, "id-1", 2),
        (7, "open/a", "deleted", 6, "id-10", None),
        (9, "open/b", "not_found", None, None, None),
    ]
    check("versions_read", expected, **OVERWRITE_TABLES)


def test_shared_overwrites(check):
    check(
        "shared_overwrites",
        [(5, "open/a", "id-10", 2, "id-1", 0, True)],
        **OVERWRITE_TABLES,
    )


def test_daily_storage_balance(check):
    metrics_by_day = {3: (0, 2, 1, 0, 0), 4: (0, 0, 0, 0, 0), 5: (1, 0, 0, 1, 4)}
    expected = [
        (1, date(2025, 3, day), *metrics) for day, metrics in metrics_by_day.items()
    ]
    check("daily_storage_balance", expected, access_rules=RULES[:1], **OVERWRITE_TABLES)


def test_record_history(check):
    operations = [
        ("update", "a"),
        ("update", None),
        ("create", None),
        ("delete", None),
        ("delete", None),
        ("update", "b"),
    ]
    changes = [
        (change_id, at(change_id // 2), None, op, "r", content)
        for change_id, (op, content) in enumerate(operations)
    ]
    check(
        "record_history",
        [
            ("r", 1, "a", None, None, at(0), "update"),
            ("r", 2, None, 1, at(0), at(1), "delete"),
            ("r", 3, "b", 5, at(2), None, None),
        ],
        records=[("r", "a")],
        record_changes=[*changes, *changes, (9, at(9), "", "delete", "r")],
    )


def test_owner_storage_metering(check):
    check(
        "owner_storage_metering",
        [
            ("id-1", 10, 2, 110, 10 * 1.5 + 2 * (28 * 24 - 1.5)),
            ("gone", 0, 0, 0, 0),
            ("id-10", 0, 1, 1, 28 * 24),
        ],
        objects=[("priv/id-1/a", 10), ("pub/gone/a", None)],
        requests=log(
            (-1, "id-1", "delete", "priv/id-1/a"),
            (0, "id-10", "write", "pub/id-10/a", 1),
            (90, "id-1", "write", "pub/id-1/b", 100),
            (90, "id-1", "delete", "pub/id-1/b"),
            (90, "id-1", "write", "priv/id-1/a", 2),
            (28 * DAY, "id-1", "write", "priv/id-1/a", 999),
        ),
    )


def test_diff_listings(check):
    check(
        "diff_listings",
        [
            ("old", "removed", 5, None, "new"),
            ("new", "added", None, 5, "old"),
            ("sized", "changed", None, 0, None),
            ("one", "removed", 7, None, None),
            ("two", "added", None, 7, None),
            ("too", "added", None, 7, None),
        ],
        objects=[("same",), ("sized",), ("old", 5, None, "t"), ("one", 7, None, "t")],
        objects_relisted=[
            ("same",),
            ("sized", 0),
            ("new", 5, None, "t"),
            ("two", 7, None, "t"),
            ("too", 7, None, "t"),
        ],
    )


def test_reconcile_inventory(check):
    check(
        "reconcile_inventory",
        [
            ("open/a", "size_differs", 2, 1, 1),
            ("open/b", "unexpected", None, 1, 2),
            ("x", "missing", 1, None, None),
        ],
        objects=[("open/a", 1), ("open/b", 1), ("open/c", 1), ("x", 1)],
        objects_relisted=[("open/a", 1), ("open/b", 1), ("open/c", None)],
        requests=log(
            (0, "id-1", "write", "open/a", 2),
            (14 * DAY - 1, "id-1", "delete", "open/b"),
            (14 * DAY, "id-1", "delete", "open/c"),
        ),
    )


def test_folder_growth(check):
    check(
        "folder_growth",
        [("a/b/", 1, 0, 5, 0), ("a/c/", 0, 1, 0, 5), ("d/", 0, 1, 0, 0)],
        objects=[("a/b/f", 5), ("top", 1)],
        objects_relisted=[("a/c/f", 5), ("d/e/", None)],
    )


def test_duplicate_content(check):
    copies = [
        (key, 5, None, "t")
        for key in (
            "priv/id-1/a",
            "pub/id-1/a",
            "pub/id-10/a",
            "open/a",
            "open/marker/",
        )
    ]
    non_duplicates = [
        ("longer", 6, None, "t"),
        ("e1", 0, None, "e"),
        ("e2", 0, None, "e"),
        ("u1", 5),
        ("u2", 5),
    ]
    check(
        "duplicate_content",
        [("t", 5, 4, 2, "open/a", 15)],
        objects=copies + non_duplicates,
    )


def test_usage_by_file_type(check):
    check(
        "usage_by_file_type",
        [
            ("rule_and_type", 1, "gz", 2, 3, 2),
            ("rule_and_type", None, "", 1, 0, None),
            ("rule", 1, None, 2, 3, 2),
            ("rule", None, None, 1, 0, None),
            ("type", None, "gz", 2, 3, 2),
            ("type", None, "", 1, 0, None),
            ("all", None, None, 3, 3, 2),
        ],
        objects=[
            ("open/a.tar.GZ", 1),
            ("open/.b.gz", 2),
            ("old.d/.profile", None),
            ("open/c.gz/", 9),
        ],
    )


def test_cold_objects(check):
    cold_cutoff = at(-90 * DAY)
    check(
        "cold_objects",
        [("priv/id-1/a", 3, "id-1", None, 90)],
        objects=[
            ("priv/id-1/a", None, cold_cutoff),
            ("open/used", 1, cold_cutoff),
            ("open/", 1, cold_cutoff),
            ("new", 1, at(1 - 90 * DAY)),
        ],
        requests=log(
            (0, "id-10", "read", "priv/id-1/a"), (0, "id-1", "read", "open/used")
        ),
    )


def test_dormant_identities(check):
    check(
        "dormant_identities",
        [("id-1", at(0), 1, 2, 3)],
        objects=[("priv/id-1/a", 3), ("pub/id-1/", None), ("pub/id-10/a", 9)],
        requests=log(
            (0, "id-1", "read", "open/a"),
            (0, "id-1", "read", "shut/a"),
            (1, "id-10", "read", "open/a"),
            (14 * DAY, "id-1", None, "open/a"),
        ),
    )


def test_serve_downloads(check):
    check(
        "serve_downloads",
        [
            (1, "served", 0, hashlib.sha256().hexdigest()),
            (2, "no_body", None, None),
            (3, "denied", None, None),
        ],
        object_bodies=[("open/empty", b"")],
        requests=log(
            *(
                (0, "id-1", "read", key)
                for key in ("open/empty", "open/Empty", None, "open/")
            )
        ),
    )


def test_verify_bodies(check):
    listed_sizes = {"unlisted": None, "size_unknown": None, "size_differs": 1, "ok": 2}
    check(
        "verify_bodies",
        [
            (key, key, 2, size, hashlib.sha256("é".encode()).hexdigest())
            for key, size in listed_sizes.items()
        ],
        objects=[*list(listed_sizes.items())[1:], ("no body", 1)],
        object_bodies=[(key, "é".encode()) for key in listed_sizes],
    )


def test_cross_owner_access(check):
    check(
        "cross_owner_access",
        [("id-10", "id-1", 1, 2, 2, at(1), at(3))],
        requests=log(
            (0, "id-1", "read", "priv/id-1/a"),
            (1, "id-1", "read", "pub/id-10/a"),
            (2, "id-1", None, "pub/id-10/a"),
            (3, "id-1", "read", "priv/id-10/a"),
            (4, "id-1", "read", "priv/id-10/../a"),
            (5, "stranger", "read", "pub/id-10/a"),
        ),
    )


def test_path_traversal_attempts(check):
    requested_keys = [
        "priv/id-1/../id-10/a",
        "priv/id-1//.././a",
        "open/../..",
        "open/..",
        "open/%2e%2e/..a",
    ]
    check(
        "path_traversal_attempts",
        [
            (1, "id-1", "priv/id-10/a", False, 3, "id-10", False),
            (2, "id-1", "priv/id-1/a", False, 3, "id-1", True),
            (3, "id-1", None, True, None, None, False),
            (4, "id-1", "", False, None, None, False),
        ],
        requests=log(*((0, "id-1", "read", key) for key in requested_keys)),
    )


def test_denial_bursts(check):
    minutes_by_caller = {
        "stranger": [0] * 9 + [5] * 2 + [20] * 11,
        "id-1": [0] * 9 + [5.001],
        None: [0] * 10,
    }
    requests = log(
        *(
            (minute, caller, "read", "shut/a")
            for caller, minutes in minutes_by_caller.items()
            for minute in minutes
        )
    )
    check("denial_bursts", [("stranger", 11, at(5), at(5), 22)], requests=requests)


def test_sign_ins_after_failures(check):
    kinds = (
        ["sign_in_failed"] * 4
        + ["sign_in"]
        + ["sign_in_failed"] * 3
        + ["sign_out"]
        + ["sign_in_failed"] * 2
    )
    events = make_auth_events(
        *(
            (index // 2, " Z@x", kind)
            for index, kind in enumerate([*kinds, "sign_in", "sign_in"])
        )
    )
    check("sign_ins_after_failures", [(12, "z@x", at(5), 5, at(2))], auth_events=events)


# Requests before and during a session and exactly on its start and end boundaries. A second session stays open.
SESSION_TABLES = {
    "auth_events": make_auth_events(
        (1, "a@x", "sign_in"),
        (3, "a@x", "sign_out"),
        (5, "a@x", "sign_in"),
        (0, "b@x", None),
    ),
    "requests": log(
        (0, "id-1", "read", "open/a"),
        (1, "id-1", "write", "open/a", 7),
        (2, "id-1", "write", "priv/id-10/a", 9),
        (3, "id-1", "read", "open/a"),
        (2, "id-10", "read", "open/a"),
    ),
}


def test_login_sessions(check):
    expected = [
        (1, "id-1", at(1), at(3), "sign_out", 2, 1, 7),
        (3, "id-1", at(5), None, None, 0, 0, 0),
    ]
    check("login_sessions", expected, **SESSION_TABLES)


def test_requests_outside_session(check):
    expected = [
        (1, "id-1", at(0), "no_sign_in", None, None),
        (4, "id-1", at(3), "signed_out", 2, at(3)),
        (5, "id-10", at(2), "no_sign_in", None, None),
    ]
    check("requests_outside_session", expected, **SESSION_TABLES)
