"""Column helpers for text keys, hashing and surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural keys (emails, usernames, role names, codes) compare equal after removing
# trailing spaces and ignoring case and accents: the ICU collation below.
FOLDED = "UNICODE_CI_AI_RTRIM"


def folded(c: Column | str) -> Column:
    """The value under the case-, accent- and trailing-space-insensitive collation.

    Equality, joins and grouping on the result use the collation, so Spark hashes
    the collation key and plans an ordinary shuffle (or broadcast) equi-join.
    """
    return F.collate(F.col(c) if isinstance(c, str) else c, FOLDED)


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string column."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def uuid_from_text(c: Column) -> Column:
    """First 32 hex digits of SHA-256(text), written as 8-4-4-4-12 groups."""
    h = F.sha2(c, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def user_email_key(email: Column) -> Column:
    """Natural key of a new account: the email trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def user_id_for_email(email: Column) -> Column:
    """Stable surrogate id of a new account derived from its email key."""
    return uuid_from_text(F.concat(F.lit("users|"), user_email_key(email)))


# An email is local@domain with no '@' or white space in either part and a dot
# inside the domain with text on both sides.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever time zone the session displays."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def email_is_valid(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)

