"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"
LABEL_SEPARATOR = " — "

# Unicode white space at either end of a text value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def collapse_space(c: Column, sep: str = " ") -> Column:
    """Strip the ends and replace each inner run of white space by ``sep``."""
    return F.regexp_replace(ustrip(c), _INNER_SPACE, sep)


def is_blank(c: Column) -> Column:
    """True for a supplied value that is empty after stripping white space."""
    return ustrip(c) == ""


def clean_text(c: Column, strip: bool) -> Column:
    """Turn a supplied blank value into NULL and optionally strip the ends."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(ustrip(c) if strip else c)


def instant(value) -> Column:
    """A timestamp-without-time-zone literal, independent of any time-zone setting.

    ``value`` is a ``datetime`` or ``yyyy-MM-dd[ HH:mm:ss]`` text; it is cast
    from text, so neither the Python process's zone nor the session's applies.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def day(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return F.date_format(c, "yyyy-MM-dd")


def or_dash(c: Column) -> Column:
    """NULL shown as an em dash."""
    return F.coalesce(c.cast("string"), F.lit(DASH))


def yes_no(c: Column, yes_value) -> Column:
    """``Yes`` when the column equals ``yes_value`` exactly, else ``No`` (NULL too)."""
    return F.when(c == F.lit(yes_value), F.lit("Yes")).otherwise(F.lit("No"))


def label(id_col: Column, text: Column) -> Column:
    """Pick-list label: the id, a spaced em dash, then the text as stored."""
    return F.concat(id_col.cast("string"), F.lit(LABEL_SEPARATOR), F.coalesce(text, F.lit("")))


def byte_length(c: Column) -> Column:
    """Length of a text value in UTF-8 bytes."""
    return F.octet_length(c)


def all_digits(c: Column) -> Column:
    """True when the text consists only of Unicode decimal digits."""
    return c.rlike(r"^\p{Nd}+\z")


def has_letter(c: Column) -> Column:
    """True when the text holds at least one Unicode letter."""
    return c.rlike(r"\p{L}")


def in_list(c: Column, values) -> Column:
    """Enum membership in which NULL passes, as a table check constraint does."""
    return c.isNull() | c.isin(list(values))


_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_TIME_PART = r" ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def parse_typed_date(c: Column) -> Column:
    """Parse a typed date ``yyyy-M-d`` with an optional `` HH:mm:ss``.

    The input must already be stripped and non-blank.  Impossible calendar
    dates, other layouts and out-of-range times give NULL; the result is a
    timestamp without time zone (midnight when no time was typed).
    """
    date_text = F.regexp_extract(c, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1)
    d = F.try_to_date(date_text, "yyyy-M-d").cast("timestamp_ntz")
    has_time = c.contains(" ")
    h = F.regexp_extract(c, _TIME_PART, 1)
    m = F.regexp_extract(c, _TIME_PART, 2)
    s = F.regexp_extract(c, _TIME_PART, 3)
    secs = h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int")
    with_time = F.when(c.rlike(_TIME_PART), F.timestamp_add("SECOND", secs, d))
    return F.when(c.rlike(_DATE_SHAPE), F.when(has_time, with_time).otherwise(d))


def typed_date(raw: Column) -> tuple[Column, Column]:
    """Normalize a supplied date field.

    Returns ``(value, bad)``: the timestamp (NULL when blank or unparseable) and
    a flag that is true when non-blank text failed to parse.
    """
    t = ustrip(raw)
    parsed = parse_typed_date(t)
    bad = raw.isNotNull() & (t != "") & parsed.isNull()
    return F.when(raw.isNotNull() & (t != ""), parsed), bad


def severity_rank(c: Column) -> Column:
    """Threat level as a number, LOW lowest; NULL or unknown text gives NULL."""
    return (F.when(c == "LOW", 1).when(c == "MEDIUM", 2).when(c == "HIGH", 3)
            .when(c == "CRITICAL", 4))


def severity_name(rank: Column) -> Column:
    return (F.when(rank == 1, "LOW").when(rank == 2, "MEDIUM").when(rank == 3, "HIGH")
            .when(rank == 4, "CRITICAL"))
