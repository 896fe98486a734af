"""Text, money and JSON value functions as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import temporal

# The instants a timestamp can hold, years 1 to 9999, in milliseconds since the epoch.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def username(first: Column, last: Column) -> Column:
    """Lower-case ``first.last``; Unicode lower-casing, nothing trimmed.

    Null when either part is null.
    """
    return F.concat(F.lower(first), F.lit("."), F.lower(last))


def email(user: Column, domain: str) -> Column:
    return F.concat(user, F.lit("@" + domain))


def capitalize(word: Column) -> Column:
    """First character upper case, the rest lower case (one word)."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))


def dashes_for_spaces(text: Column) -> Column:
    return F.translate(text, " ", "-")


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def collapse_spaces(text: Column) -> Column:
    """Trim, then collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def money(amount: Column, places: int = 2, precision: int = 10) -> Column:
    """A binary float as exact money, rounded half to even.

    The double is first read as its shortest decimal text, so 2.675 is the
    decimal 2.675, not its binary neighbour.  NaN, infinities and values that
    do not fit ``decimal(precision, places)`` give null.
    """
    as_dec = amount.try_cast("decimal(38,18)")
    return F.bround(as_dec, places).try_cast(f"decimal({precision},{places})")


def plain_number_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back to it, with no exponent
    and at least one digit after the point (67000.0, -1.53, 0.0001)."""
    java = x.cast("string")
    sign = F.when(java.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(java, "E.*|[-.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(java, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    return F.when(exponent.isNull(), java).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))


def extended_json_instant(text: Column) -> Column:
    """Read an Extended JSON date: ``{"$date": "<ISO instant>Z"}`` or
    ``{"$date": {"$numberLong": "<ms>"}}``, as UTC wall time in milliseconds.

    Anything else, and null, gives null.
    """
    date = F.get_json_object(text, "$['$date']")
    iso_ok = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")
    iso = F.when(iso_ok, F.regexp_replace(date, "Z$", "").try_cast("timestamp_ntz"))
    long_text = F.get_json_object(date, "$['$numberLong']")
    ms = F.when(long_text.rlike(r"^-?[0-9]{1,18}$"), long_text.cast("bigint"))
    ms = F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), ms)
    return F.coalesce(temporal.truncate_millis(iso), temporal.from_epoch_millis(ms))


def object_id_time(oid: Column) -> Column:
    """Creation time in a 24-hex-digit object id: its first 8 hex digits as
    seconds since the epoch, as UTC wall time."""
    ok = oid.rlike("^[0-9a-fA-F]{8}")
    secs = F.conv(F.substring(oid, 1, 8), 16, 10).cast("bigint")
    return F.when(ok, temporal.from_epoch_seconds(secs))
