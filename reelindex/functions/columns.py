"""Column-level building blocks of the documents (all JVM-side expressions).

``build_object``  - a named object whose null values are kept.
``empty_if_null`` - a missing collection becomes ``[]``.
``names_by_role`` / ``refs_by_role`` - the role split of a film's credits.
``canonical_uuid`` - the lower-case 8-4-4-4-12 form of a typed key, or null.
``packed_id`` / ``unpacked_id`` - an id in few bytes for large shuffles, and back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def build_object(**columns: Column) -> Column:
    """A struct with the given fields in the given order; null values stay."""
    return F.struct(*[c.alias(name) for name, c in columns.items()])


def empty_if_null(array: Column, element_type: T.DataType) -> Column:
    """Replace a null collection with an empty one of the same type."""
    return F.coalesce(array, F.array().cast(T.ArrayType(element_type)))


def names_by_role(credits: Column, role: str) -> Column:
    """Names of the credits with exactly this role, in credit order."""
    return F.transform(F.filter(credits, lambda c: c["role"] == F.lit(role)),
                       lambda c: c["name"])


def refs_by_role(credits: Column, role: str) -> Column:
    """``{id, name}`` of the credits with exactly this role, in credit order."""
    return F.transform(F.filter(credits, lambda c: c["role"] == F.lit(role)),
                       lambda c: F.struct(c["id"].alias("id"), c["name"].alias("name")))


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def canonical_uuid(key: Column) -> Column:
    """Trimmed, lower-cased key when it is a well-formed UUID; otherwise null."""
    lowered = F.lower(strip_white_space(key))
    return F.when(lowered.rlike(UUID_PATTERN), lowered)


# Longer than a packed UUID, so that no other id can equal one.
_UNPACKED = " " * 17


def packed_id(key: Column) -> Column:
    """The 16 bytes of a lower-case UUID; any other text whole, behind a mark. Equal only for equal ids.

    A missing id has no bytes. As the result is never null, a join needn't
    compute it once more to find out; leave missing ids out before one.
    """
    is_uuid = (F.octet_length(key) == 36) & key.rlike(UUID_PATTERN)
    return F.coalesce(F.when(is_uuid, F.unhex(F.replace(key, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.lit(_UNPACKED), key).cast("binary")), F.lit(b""))


def unpacked_id(packed: Column) -> Column:
    """The id that ``packed_id`` was given."""
    text = F.lower(F.hex(packed))
    for at in (21, 17, 13, 9):
        text = F.overlay(text, F.lit("-"), F.lit(at), F.lit(0))
    return F.when(F.octet_length(packed) == 16, text).when(F.octet_length(packed) > 0,
        F.substring(packed, len(_UNPACKED) + 1, 1 << 30).cast("string"))


def as_uuid(key: Column) -> Column:
    """Canonical UUID of a lookup key; a malformed key fails the query."""
    canonical = canonical_uuid(key)
    return F.when(key.isNull(), F.lit(None).cast("string")).when(
        canonical.isNull(), F.raise_error(F.concat(F.lit("malformed uuid: "), key))
    ).otherwise(canonical)
