"""UUID text normalisation as JVM-side column expressions.

Link tables and the change feed carry ids in several spellings of one UUID:
upper case, braced, ``urn:uuid:`` prefixed or without hyphens.  All joins
compare ids through :func:`uuid_key`, so every spelling meets its entity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_H = "[0-9a-f]"
_HYPHENATED = f"{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}}"
_PLAIN = f"{_H}{{32}}"
#: Accepted spellings, after trimming and lower-casing: hyphenated, plain,
#: either one in braces, or hyphenated after ``urn:uuid:``.
UUID_FORMS = (f"^(?:{_HYPHENATED}|{_PLAIN}|\\{{{_HYPHENATED}\\}}|\\{{{_PLAIN}\\}}"
              f"|urn:uuid:{_HYPHENATED})\\z")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_uuid(col) -> Column:
    """Canonical 36-character lower-case hyphenated UUID text, or null."""
    text = F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+\z", ""))
    digits = F.regexp_replace(text, r"^urn:uuid:|[{}-]", "")
    canonical = F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(text.rlike(UUID_FORMS), canonical)


def uuid_key(col) -> Column:
    """Id used for matching and output: canonical UUID, or the raw text when it is none.

    Ids already in canonical form (nearly all of them) take a single regex test.
    """
    raw = _c(col)
    return F.when(is_uuid_text(raw), raw).otherwise(F.coalesce(canonical_uuid(raw), raw))


def packed_key(col) -> Column:
    """:func:`uuid_key` in few bytes, for rows that move: 16 for a UUID, whose text hardly compresses.

    Any other text follows 17 zero bytes, so two keys are equal exactly when their texts are.
    """
    def digits(text: Column) -> Column:
        return F.unhex(F.replace(text, F.lit("-"), F.lit("")))

    raw = _c(col)
    return F.when(is_uuid_text(raw), digits(raw)).otherwise(
        F.coalesce(digits(canonical_uuid(raw)), F.concat(F.lit(bytes(17)), raw.cast("binary"))))


def unpacked_key(col) -> Column:
    """The id text (see :func:`uuid_key`) of a packed key."""
    data = _c(col)
    digits = F.lower(F.hex(data))
    groups = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return (F.when(F.length(data) == 16, F.concat_ws("-", *groups))
            .when(data.isNotNull(), F.substring(data, 18, 2**31 - 1).cast("string")))


def uuid_key_sql(expr: str) -> str:
    """The same normalisation as :func:`uuid_key`, in portable SQL (DuckDB dialect)."""
    return f"coalesce({canonical_uuid_sql(expr)}, {expr})"


def canonical_uuid_sql(expr: str) -> str:
    """:func:`canonical_uuid` in portable SQL (DuckDB dialect)."""
    t = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    d = f"regexp_replace({t}, '^urn:uuid:|[{{}}-]', '', 'g')"
    canon = (f"substr({d}, 1, 8) || '-' || substr({d}, 9, 4) || '-' || substr({d}, 13, 4)"
             f" || '-' || substr({d}, 17, 4) || '-' || substr({d}, 21, 12)")
    return f"(CASE WHEN regexp_full_match({t}, '{UUID_FORMS[1:-2]}') THEN {canon} END)"


def is_uuid_text(col) -> Column:
    """True when the value is already canonical UUID text."""
    return _c(col).rlike(f"^{_HYPHENATED}\\z")
