"""Naive Python reference implementations of jobs with no SQL equivalent. `tables` maps table names to row lists."""

import itertools
from collections import defaultdict, namedtuple
from datetime import timedelta

from tests.helpers import COLUMNS

Decided = namedtuple(
    "Decided", [*COLUMNS["requests"], "rule_id", "owner_id", "allowed", "reason"]
)
HOUR = timedelta(hours=1)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def known(tables):
    return {
        row.identity_id: row
        for row in tables["identities"]
        if row.identity_id and "/" not in row.identity_id
    }


def resolve_rule_and_owner(tables, key):
    segments = (key or "").split("/")
    for rule in tables["access_rules"]:
        if (
            segments[0] == rule.root
            and len(segments) > 1
            and not {".", ".."} & set(segments)
        ):
            if not rule.owner_scoped:
                return rule, None
            if len(segments) > 2 and segments[1]:
                return rule, segments[1]
    return None, None


def rule_id(tables, key):
    rule, _ = resolve_rule_and_owner(tables, key)
    return rule and rule.rule_id


def truncate_to_hour(row):
    return row.ts.replace(minute=0, second=0, microsecond=0)


def authorize_rows(tables):
    """Return every access log row with its authorization decision, ordered by timestamp."""
    users, decisions = known(tables), []
    for row in sorted(tables["requests"], key=lambda row: (row.ts, row.request_id)):
        rule, owner = resolve_rule_and_owner(tables, row.object_key)
        if row.identity_id not in users:
            reason = "unauthenticated"
        elif rule is None:
            reason = "no_rule"
        elif row.action in rule.authenticated_actions:
            reason = "granted_authenticated"
        elif row.action in rule.owner_actions:
            reason = "granted_owner" if owner == row.identity_id else "not_owner"
        else:
            reason = "action_not_granted"
        decisions.append(
            Decided(
                *row, rule and rule.rule_id, owner, reason.startswith("granted"), reason
            )
        )
    return decisions


def decided(tables):
    return list(dict.fromkeys(authorize_rows(tables)))


def allowed(tables):
    return [row for row in decided(tables) if row.allowed]


def filter_file_rows(rows):
    return [row for row in rows if not row.object_key.endswith("/")]


def is_late(row):
    return row.received_at - row.ts > HOUR


def bytes_written(rows):
    return sum(
        row.size_bytes or 0 for row in rows if row.allowed and row.action == "write"
    )


def inventory(tables):
    state = {
        row.object_key: (row.size_bytes, row.modified_at, None)
        for row in tables["objects"]
    }
    for row in allowed(tables):
        if row.action == "write":
            state[row.object_key] = (row.size_bytes, row.ts, row.request_id)
        elif row.action == "delete":
            state.pop(row.object_key, None)
    return [(key, *values) for key, values in state.items()]


def is_valid_change(change):
    return (
        change.identity_id is None
        and change.op in ("create", "update", "delete")
        and change.record_id is not None
    )


def records(tables):
    state = {row.record_id: (row.content, None) for row in tables["records"]}
    for change in sorted(
        filter(is_valid_change, tables["record_changes"]),
        key=lambda row: (row.ts, row.change_id),
    ):
        if change.op == "delete":
            state.pop(change.record_id, None)
        else:
            state[change.record_id] = (change.content, change.change_id)
    return [(record_id, *values) for record_id, values in state.items()]


def hourly_decisions(tables):
    on_time_rows = itertools.filterfalse(is_late, decided(tables))
    hourly_groups = group_by(
        on_time_rows, lambda row: (truncate_to_hour(row), row.rule_id)
    )
    for key, rows in hourly_groups.items():
        n_allowed = sum(row.allowed for row in rows)
        n_guests = sum(row.identity_id is None for row in rows)
        yield *key, n_allowed, len(rows) - n_allowed, n_guests, bytes_written(rows)


def sessions(tables):
    authenticated_rows = (
        row for row in decided(tables) if row.reason != "unauthenticated"
    )
    for identity_id, rows in group_by(
        authenticated_rows, lambda row: row.identity_id
    ).items():
        user_sessions = [[rows[0]]]
        for previous, row in itertools.pairwise(rows):
            if row.ts - previous.ts > timedelta(minutes=30):
                user_sessions.append([])
            user_sessions[-1].append(row)
        for session in user_sessions:
            yield identity_id, session[0].ts, session[-1].ts, len(session), sum(
                not row.allowed for row in session
            ), bytes_written(session)


def mass_deletes(tables):
    windows = defaultdict(list)
    for row in allowed(tables):
        if row.action == "delete" and not is_late(row):
            start = row.ts.replace(
                minute=row.ts.minute // 5 * 5, second=0, microsecond=0
            )
            windows[row.identity_id, start].append(row)
            windows[row.identity_id, start - timedelta(minutes=5)].append(row)
    for key, rows in windows.items():
        n_keys = len({row.object_key for row in rows})
        if n_keys >= 20:
            yield *key, n_keys, len(rows), rows[0].ts, rows[-1].ts


def first_reads(tables):
    on_time_rows = itertools.filterfalse(is_late, filter_file_rows(allowed(tables)))
    for key, rows in group_by(on_time_rows, lambda row: row.object_key).items():
        for write in (row for row in rows if row.action == "write"):
            matches = (
                (
                    row.request_id,
                    row.identity_id,
                    (row.ts - write.ts) // timedelta(microseconds=1),
                )
                for row in rows
                if row.action == "read" and row.identity_id != write.identity_id
                if timedelta(0) <= row.ts - write.ts <= HOUR
            )
            yield write.request_id, key, *next(matches, (None, None, None))


def exposures(tables):
    exposed = {
        user: (0, None, None, None, None)
        for user, row in known(tables).items()
        if row.abuse_label == 1
    }
    tainted_by = {}
    for row in filter_file_rows(allowed(tables)):
        if row.action != "read":
            is_tainting = row.action == "write" and row.identity_id in exposed
            tainted_by[row.object_key] = row.identity_id if is_tainting else None
        elif (
            source := tainted_by.get(row.object_key)
        ) and row.identity_id not in exposed:
            exposed[row.identity_id] = (
                exposed[source][0] + 1,
                source,
                row.request_id,
                row.ts,
                row.object_key,
            )
    return [(identity_id, *exposure) for identity_id, exposure in exposed.items()]


def collaboration_groups(tables):
    uploads = (
        row for row in filter_file_rows(allowed(tables)) if row.action == "write"
    )
    groups = []
    for rows in group_by(uploads, lambda row: row.object_key).values():
        writers = {row.identity_id for row in rows}
        overlapping = [group for group in groups if group[0] & writers]
        groups = [group for group in groups if not group[0] & writers]
        groups.append(
            (
                writers.union(*(members for members, _ in overlapping)),
                1 + sum(n_keys for _, n_keys in overlapping),
            )
        )
    return [
        (member, min(members), len(members), n_keys)
        for members, n_keys in groups
        for member in members
    ]


def area_under_roc(scores_and_labels):
    by_label = group_by(scores_and_labels, lambda pair: pair[1])
    pairs = list(itertools.product(by_label[1], by_label[0]))
    return sum((pos[0] > neg[0]) + (pos[0] == neg[0]) / 2 for pos, neg in pairs) / len(
        pairs
    )
