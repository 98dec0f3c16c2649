"""Test that superseded accounts' files move to the current account without overwrites. Accounts are synthetic."""

import pytest

from keyward.plans.inventory import merge_superseded_accounts
from tests.helpers import at, to_multiset, read_output, write_tables

RULES = [(1, "open", False, ["read"], []), (2, "priv", True, [], ["read"])]
USERS = [
    ("id-1", " Ann@x ", at(0), 0),
    ("id-10", "ann@x", at(0), 0),
    ("id-0", "ann@x", at(1), 0),
    ("new", "ANN@x", at(2), 0),
    ("bo", "bo@x", at(0), 0),
    ("..", "bo@x", at(1), 0),
    ("cy", " ", at(0), 0),
    ("di", " ", at(1), 0),
] * 2
OUTCOMES = [
    ("priv/id-1/", "id-1", "new", "priv/new/", "outranked"),
    ("priv/id-10/", "id-10", "new", "priv/new/", "transferred"),
    ("priv/id-10/late", "id-10", "new", "priv/new/late", "outranked"),
    ("priv/id-0/late", "id-0", "new", "priv/new/late", "transferred"),
    ("priv/id-1/id-1//é", "id-1", "new", "priv/new/id-1//é", "transferred"),
    ("priv/id-1/taken", "id-1", "new", "priv/new/taken", "blocked"),
    ("priv/id-0/taken", "id-0", "new", "priv/new/taken", "blocked"),
    ("priv/bo/a", "bo", "..", "priv/../a", "blocked"),
    ("priv/id-1/unlisted", "id-1", "new", "priv/new/unlisted", "transferred"),
]
LISTED_KEYS = [
    *(row[0] for row in OUTCOMES[:-1]),
    "open/id-1/a",
    "priv/id-1/../a",
    "priv/id-1",
    "priv/cy/a",
]
STORED_KEYS = [
    "priv/id-0/late",
    "priv/id-10/late",
    "priv/id-1/unlisted",
    "priv/new/taken",
]


@pytest.mark.usefixtures("as_at_scale")
def test_merge_changes_only_transferred_keys_and_is_idempotent(
    spark, tmp_path, output_dir
):
    def make_tables(key_mapping):
        return {
            "objects": [
                (key_mapping.get(key, key), len(key), at(0), key) for key in LISTED_KEYS
            ],
            "object_bodies": [
                (key_mapping.get(key, key), key.encode()) for key in STORED_KEYS
            ],
        }

    data_dir = write_tables(
        tmp_path / "before", access_rules=RULES, identities=USERS, **make_tables({})
    )
    assert to_multiset(
        merge_superseded_accounts(spark, data_dir, output_dir)
    ) == to_multiset(OUTCOMES)
    merged_tables = make_tables(
        {
            key: target
            for key, _, _, target, outcome in OUTCOMES
            if outcome == "transferred"
        }
    )
    for name, rows in merged_tables.items():
        assert to_multiset(read_output(spark, output_dir, name)) == to_multiset(rows)

    data_dir = write_tables(
        tmp_path / "after", access_rules=RULES, identities=USERS, **merged_tables
    )
    assert [
        row.outcome for row in merge_superseded_accounts(spark, data_dir).collect()
    ] == ["blocked"] * 5
