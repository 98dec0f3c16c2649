"""Storage locations shown to each user on the file browser's home page.

Locations do not grant access and are independent of the policy: a user may be able to read folders that are
not listed, or see a folder they cannot read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyward.functions.accounts import validate_identity_id
from keyward.policy import PolicyError, validate_root, validate_unique


@dataclass(frozen=True)
class Location:
    """A folder displayed at position `location_no`: `root/<identity>/` if `per_identity`, otherwise `root/`."""

    location_no: int
    root: str
    per_identity: bool = False

    def __post_init__(self) -> None:
        if None in (self.location_no, self.per_identity):
            raise PolicyError(f"a location has a null field: {self}")
        validate_root(self.root)

    def prefix(self, identity_id: str) -> str:
        """Return the folder prefix for the given identity."""
        return f"{self.root}/{identity_id}/" if self.per_identity else f"{self.root}/"

    def prefix_column(self, identity_id: Column) -> Column:
        """Return a column expression for the folder prefix of each row's identity."""
        root_prefix = F.lit(f"{self.root}/")
        return (
            F.concat(root_prefix, identity_id, F.lit("/"))
            if self.per_identity
            else root_prefix
        )


class Locations:
    """A collection of locations with unique roots, sorted in display order."""

    def __init__(self, locations: Iterable[Location]):
        self._locations = tuple(
            sorted(locations, key=lambda location: location.location_no)
        )
        validate_unique("location numbers", (location.location_no for location in self))
        validate_unique("roots", (location.root for location in self))

    def __iter__(self) -> Iterator[Location]:
        return iter(self._locations)

    def root_folders(self, *, per_identity: bool) -> list[str]:
        """Return the `root/` prefixes of the personal locations if `per_identity`, otherwise of the shared ones."""
        return [
            f"{location.root}/"
            for location in self
            if location.per_identity == per_identity
        ]

    def prefixes(self, caller: str | None) -> list[str]:
        """Return the caller's location prefixes, or an empty list for a guest (None)."""
        return (
            []
            if caller is None
            else [location.prefix(validate_identity_id(caller)) for location in self]
        )

    def offered_to(self, identity_id: Column) -> Column:
        """Return each row's locations as an ordered array of `(location_no, prefix)` structs."""
        entries = (
            F.struct(F.lit(loc.location_no), loc.prefix_column(identity_id))
            for loc in self
        )
        return F.array(*entries).cast(
            "array<struct<location_no: bigint, prefix: string>>"
        )

    def location_no(self, key: Column) -> Column:
        """Return the number of the location whose root contains the key, or null if none matches."""
        matches = (
            F.when(key.startswith(f"{loc.root}/"), loc.location_no) for loc in self
        )
        return F.coalesce(*matches, F.lit(None)).cast("bigint")
