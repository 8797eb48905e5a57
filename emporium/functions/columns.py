"""Column-to-Column helpers used by every layer.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text by the cleaning rules: the ASCII
# space and the Unicode space separators U+00A0, U+1680, U+2000 to U+200A,
# U+202F, U+205F and U+3000.  Tabs, carriage returns and newlines are kept.
SPACE_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Text written in place of a NULL part when building a surrogate key, so that
# ('a', NULL) and ('a', '') hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Timestamp format used whenever a timestamp becomes part of a key or label.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip the space characters above from both ends; NULL stays NULL."""
    return F.trim(col(c).cast("string"), F.lit(SPACE_CHARACTERS))


def clean_text(c: Column | str) -> Column:
    """Cast to text, strip spaces at both ends, and turn an empty result into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def clean_title(c: Column | str) -> Column:
    """Like clean_text, then upper-case the first character and lower-case all the rest.

    This is sentence case (' NEW YORK ' gives 'New york'), not initcap.
    """
    t = clean_text(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def normalize_code(c: Column | str, case: str = "upper") -> Column:
    """Strip spaces and change case; an empty value stays empty and NULL stays NULL."""
    t = trim_spaces(c)
    if case == "upper":
        return F.upper(t)
    if case == "lower":
        return F.lower(t)
    raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts written as text and joined with '-'."""
    parts = [F.coalesce(_as_key_text(col(c)), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _as_key_text(c: Column) -> Column:
    return c.cast("string")


def packed_text(c: Column | str) -> Column:
    """Text as bytes that are equal exactly where the text is; NULL stays NULL.

    Hexadecimal ids and surrogate keys take half their length, which is most of what a
    shuffle by key moves.  The first byte tells packed digits from other text.
    """
    text = col(c)
    return F.when(text.rlike(r"\A(?:[0-9a-f]{2})+\z"), F.unhex(F.concat(F.lit("01"), text))).otherwise(
        F.concat(F.unhex(F.lit("00")), text.cast("binary"))
    )


def unpacked_text(c: Column | str) -> Column:
    """The text that :func:`packed_text` packed."""
    packed = col(c)
    content = F.substring(packed, 2, 1 << 30)
    return F.when(F.substring(packed, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(content))).otherwise(content.cast("string"))


def row_digest(*cols: Column | str) -> Column:
    """16 bytes that are equal for rows whose values are all equal, NULL to NULL, and differ for others."""
    return F.unhex(F.md5(F.to_json(F.array(*[col(c).cast("string") for c in cols]))))


def key_timestamp(c: Column | str) -> Column:
    """A timestamp written as 'yyyy-MM-dd HH:mm:ss' for use inside a key."""
    return F.date_format(col(c), TIMESTAMP_TEXT)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of midnights crossed from start to end, as bigint; NULL if either is NULL."""
    return F.datediff(col(end), col(start)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from one local time to another, whatever the session's time zone.

    Local times are subtracted as they are: through instants, the hour that a clock
    change adds or leaves out would count.
    """
    gap = col(end) - col(start)
    part = lambda field: F.extract(F.lit(field), gap)
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def late_flag(actual: Column | str, promised: Column | str) -> Column:
    """NULL when actual is NULL, true when actual is later than promised, otherwise false.

    A NULL promise gives false, like the three-valued CASE it mirrors.
    """
    a, p = col(actual), col(promised)
    return F.when(a.isNull(), F.lit(None).cast("boolean")).when(a > p, F.lit(True)).otherwise(F.lit(False))


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def money_total(c: Column | str) -> Column:
    """Exact sum of a decimal(10,2) column widened to decimal(38,2)."""
    return F.sum(col(c)).cast("decimal(38,2)")


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def timestamp_literal(value: dt.datetime) -> Column:
    """A wall-clock time as a constant, the same in every time zone of the process and the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
