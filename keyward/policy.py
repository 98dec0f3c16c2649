"""The access policy: which keys each rule covers and which actions it grants to whom.

A policy is configuration. It is validated once and compiled to literal column expressions, so authorizing a row
needs no join and takes constant time regardless of the number of rules. Filters for a single caller are pushed
down to the Parquet scan as key prefixes.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.accounts import validate_identity_id

# The actions a rule can grant. "read" covers both listing and fetching.
ACTIONS = ("read", "write", "delete")

_NAMES_PER_BUCKET = 8


class PolicyError(ValueError):
    """Raised when the configured rules or locations are invalid."""


def validate_root(root: str) -> None:
    """Raise PolicyError unless `root` is a single, non-empty segment other than `.` and `..`."""
    if not root or "/" in root or root in (".", ".."):
        raise PolicyError(f"a root must be one plain, non-empty segment: {root!r}")


def validate_unique(label: str, values: Iterable[object]) -> None:
    """Raise PolicyError if `values` contains duplicates."""
    duplicates = [value for value, count in Counter(values).items() if count > 1]
    if duplicates:
        raise PolicyError(f"repeated {label}: {duplicates}")


@dataclass(frozen=True)
class Rule:
    """Permissions for the keys under `root/` or, if `owner_scoped`, under `root/<owner>/`."""

    rule_id: int
    root: str
    owner_scoped: bool = False
    authenticated_actions: Collection[str] = ()
    owner_actions: Collection[str] = ()

    def __post_init__(self) -> None:
        if None in (
            self.rule_id,
            self.owner_scoped,
            self.authenticated_actions,
            self.owner_actions,
        ):
            raise PolicyError(f"a rule has a null field: {self}")
        validate_root(self.root)
        if not self.actions.issubset(ACTIONS):
            raise PolicyError(
                f"rule {self.rule_id} grants an action other than {', '.join(ACTIONS)}"
            )
        if self.owner_actions and not self.owner_scoped:
            raise PolicyError(
                f"rule {self.rule_id} grants to an owner, but its keys have none"
            )

    @property
    def actions(self) -> frozenset[str]:
        """All actions the rule grants. Grants are additive, so these are an owner's effective permissions."""
        return frozenset((*self.authenticated_actions, *self.owner_actions))

    @property
    def grant_bits(self) -> int:
        """The grants as a bitmask over `ACTIONS`: low bits for authenticated users, high bits for the owner."""
        action_sets = self.authenticated_actions, self.owner_actions
        grant_flags = (
            action in actions for actions in action_sets for action in ACTIONS
        )
        return sum(is_granted << bit for bit, is_granted in enumerate(grant_flags))


class Policy:
    """A set of rules with distinct roots.

    Access is denied by default. Guests have no permissions, and a key with a dot segment matches no rule.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(sorted(rules, key=lambda rule: rule.rule_id))
        validate_unique("rule ids", (rule.rule_id for rule in self.rules))
        validate_unique("roots", (rule.root for rule in self.rules))

    def rule_ids(self, predicate: Callable[[Rule], bool] = lambda rule: True) -> Column:
        """Return the ids of the rules that satisfy `predicate`, as an array literal."""
        ids = ", ".join(str(rule.rule_id) for rule in self.rules if predicate(rule))
        return F.expr(f"CAST(array({ids}) AS ARRAY<BIGINT>)")

    def rule_id(self, key: Column) -> Column:
        """Return the id of the rule that matches the key, or null if none does."""
        return self._of_rule(key, lambda rule: rule.rule_id)

    def owner_id(self, key: Column) -> Column:
        """Extract the owner id from a key under an owner-scoped rule, whether or not that identity exists."""
        is_scoped = _bucketed_map_lookup(
            {rule.root: 1 for rule in self.rules if rule.owner_scoped}, keys.root(key)
        ).isNotNull()
        return F.when(is_scoped & ~keys.has_dot_segment(key), keys.owner_segment(key))

    def permits(self, caller: Column, action: Column, key: Column) -> Column:
        """Check whether the caller, assumed to be a known identity, may perform the action on the key. Never null."""
        action_bit = F.coalesce(
            *(F.when(action == name, 1 << bit) for bit, name in enumerate(ACTIONS))
        )
        is_owner = key.startswith(
            F.concat(keys.root(key), F.lit("/"), caller, F.lit("/"))
        )
        request_mask = action_bit * F.when(is_owner, 1 + (1 << len(ACTIONS))).otherwise(
            1
        )
        return F.coalesce(
            self._of_rule(key, lambda rule: rule.grant_bits).bitwiseAND(request_mask)
            != 0,
            F.lit(False),
        )

    def permits_caller(self, caller: str | None, action: str, key: Column) -> Column:
        """Evaluate `permits` for a single caller and action, in a form that allows Parquet predicate pushdown."""
        return keys.may_start_with(self.prefixes(caller, action), key) & self.permits(
            F.lit(caller), F.lit(action), key
        )

    def prefixes(self, caller: str | None, action: str) -> list[str]:
        """Return the prefixes under which the caller may perform the action on any key that matches a rule.

        The list is empty for a guest (None).
        """
        if action not in ACTIONS:
            raise ValueError(
                f"the action must be one of {', '.join(ACTIONS)}: {action!r}"
            )
        if caller is None:
            return []
        validate_identity_id(caller)
        return [
            (
                f"{rule.root}/"
                if action in rule.authenticated_actions
                else f"{rule.root}/{caller}/"
            )
            for rule in self.rules
            if action in rule.actions
        ]

    def grants_everyone(self, action: Column | str) -> Column:
        """Check whether the row's `rule_id` grants the action to all authenticated users. Never null."""
        return _is_in_rules(
            self._granting(action, lambda rule: rule.authenticated_actions)
        )

    def grants_owner(self, action: Column | str) -> Column:
        """Check whether the row's `rule_id` grants the action specifically to the key's owner. Never null."""
        return _is_in_rules(self._granting(action, lambda rule: rule.owner_actions))

    def _of_rule(self, key: Column, get_value: Callable[[Rule], int]) -> Column:
        """Look up the key's rule by its root and return `get_value(rule)`, or null if no rule matches."""
        unscoped_value, scoped_value = (
            _bucketed_map_lookup(
                {
                    rule.root: get_value(rule)
                    for rule in self.rules
                    if rule.owner_scoped == is_scoped
                },
                keys.root(key),
            )
            for is_scoped in (False, True)
        )
        is_valid_path = key.contains("/") & ~keys.has_dot_segment(key)
        return F.when(
            is_valid_path,
            F.coalesce(
                unscoped_value, F.when(keys.has_owner_segment(key), scoped_value)
            ),
        )

    def _granting(
        self, action: Column | str, get_actions: Callable[[Rule], Collection[str]]
    ) -> Column:
        """Return the ids of the rules for which `get_actions(rule)` includes the action."""
        if isinstance(action, str):
            return self.rule_ids(lambda rule: action in get_actions(rule))
        return F.coalesce(
            *(
                F.when(action == name, self._granting(name, get_actions))
                for name in ACTIONS
            )
        )


def _bucketed_map_lookup(mapping: Mapping[str, int], lookup_key: Column) -> Column:
    """Return the key's value, or null. Spark map lookups are linear, so entries are hashed into small buckets."""
    buckets: list[dict[str, int]] = [
        {} for _ in range(len(mapping) // _NAMES_PER_BUCKET + 1)
    ]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_index = (
        (F.crc32(lookup_key) % len(buckets)).cast("int") if len(buckets) > 1 else 0
    )
    return F.from_json(F.lit(json.dumps(buckets)), "ARRAY<MAP<STRING, BIGINT>>")[
        bucket_index
    ][lookup_key]


def _is_in_rules(rule_ids: Column) -> Column:
    # Referencing `rule_id` only once keeps the generated code small when Spark inlines it into a filter.
    return F.coalesce(F.array_contains(rule_ids, F.col("rule_id")), F.lit(False))
