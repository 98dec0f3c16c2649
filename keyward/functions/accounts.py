"""Identity id validation and login email normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable_id(identity_id: Column) -> Column:
    """Check whether the id is a valid key segment. An invalid id would resolve into another user's folder."""
    return (identity_id != "") & ~identity_id.contains("/")


def validate_identity_id(identity_id: str) -> str:
    """Return the id, or raise ValueError if it is not a valid key segment."""
    if not identity_id or "/" in identity_id:
        raise ValueError(
            f"an identity id must be non-empty and hold no slash: {identity_id!r}"
        )
    return identity_id


def address(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing it. Blank emails become null."""
    return F.when(F.trim(email) != "", F.lower(F.trim(email)))
