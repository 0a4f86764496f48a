"""Text rules: whole-string patterns, strict number and time parsing, key derivation.

Every function returns a Column built from Spark's own expressions, so the
rules run inside whole-stage code generation and never in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of ids and number texts.
WHITESPACE = " \t\r\n"

_MONTH = re.compile(r"^[0-9]{4}-[0-9]{2}$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (Java regex).

    ``rlike`` alone finds a match anywhere, and ``$`` would accept a final line
    break, so the pattern is anchored with ``\\A`` and ``\\z``.
    """
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def slot_pattern(month: str, hour: int, separator: str) -> str:
    """Pattern for one hour of the day within one month, e.g. ``2014-08-..T08:..:..``.

    Each dot stands for any one character, so day 32 passes while another
    separator, a fraction or a zone suffix fails.
    """
    if not _MONTH.match(month):
        raise ValueError(f"month must look like 2014-08, got {month!r}")
    if not 0 <= int(hour) <= 23:
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    if separator not in ("T", " "):
        raise ValueError("separator must be 'T' or ' '")
    return f"{month}-..{separator}{int(hour):02d}:..:.."


def in_slot(c: Column | str, month: str, hour: int, separator: str) -> Column:
    """Whether a timestamp text falls in the (month, hour) slot, by text pattern.

    The pattern starts with the literal month, so a ``startswith`` test is
    implied; stating it lets a parquet scan skip row groups whose time texts
    all lie outside the month, which a regular expression cannot do.
    """
    pattern = slot_pattern(month, hour, separator)
    return _col(c).startswith(f"{month}-") & full_match(c, pattern)


def integer_text(c: Column | str) -> Column:
    """BIGINT of an optional minus sign and ASCII digits, else null.

    Padding, fractions, ``NA`` and values outside 64 bits give null.
    """
    c = _col(c)
    return F.when(full_match(c, "-?[0-9]+"), c.try_cast("bigint"))


def trim_ws(c: Column | str) -> Column:
    """Text with spaces, tabs, CR and LF removed from both ends."""
    return F.regexp_replace(_col(c), r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")


_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def decimal_text(c: Column | str) -> Column:
    """DOUBLE of a decimal number after trimming white space, else null.

    ``' 12'`` and ``'12.0'`` read as 12; ``NA``, ``-`` and empty text give null.
    """
    t = trim_ws(c)
    return F.when(full_match(t, _DECIMAL), t.try_cast("double"))


_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def strict_timestamp(c: Column | str, separator: str) -> Column:
    """TIMESTAMP_NTZ of exactly ``yyyy-MM-dd<sep>HH:mm:ss`` naming a real date, else null.

    The pattern fixes the form; the cast rejects impossible dates such as day 32,
    September 31 or hour 24.  No session time zone is involved.
    """
    c = _col(c)
    sep = "T" if separator == "T" else " "
    return F.when(full_match(c, _DATE_TIME + sep + _CLOCK), c.try_cast("timestamp_ntz"))


def lenient_timestamp(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of trimmed ``yyyy-MM-dd HH:mm:ss`` with ``T`` or a space and an
    optional fraction of a second, naming a real date, else null."""
    t = trim_ws(c)
    return F.when(
        full_match(t, _DATE_TIME + "[T ]" + _CLOCK + r"(?:\.[0-9]+)?"),
        t.try_cast("timestamp_ntz"),
    )


def source_key(c: Column | str, prefix_length: int = 13) -> Column:
    """The file name without its first ``prefix_length`` characters.

    The prefix is not checked and the extension stays, so
    ``pollutionData150123.csv`` gives ``150123.csv``.
    """
    return F.substr(_col(c), F.lit(prefix_length + 1))
