"""Dates of typed literals, whatever their spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_XSD = "http://www.w3.org/2001/XMLSchema#"
_YEAR, _MONTH, _DAY = "-?(?:[1-9][0-9]{3,}|0[0-9]{3})", "-(?:0[1-9]|1[0-2])", "-(?:0[1-9]|[12][0-9]|3[01])"
_TIME = r"T(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|24:00:00(?:\.0+)?)"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
#: For each datatype: the part of its text that names a date, what may follow, and what completes the date.
DATE_TYPES = {
    "gYear": (_YEAR, "", "-01-01"),
    "gYearMonth": (_YEAR + _MONTH, "", "-01"),
    "date": (_YEAR + _MONTH + _DAY, "", ""),
    "dateTime": (_YEAR + _MONTH + _DAY, _TIME, ""),
}
#: Characters that such a text can hold, which a term may also write as escapes.
_CHARACTERS = "0123456789-+:.TZ \t\n\r"


def _ending(name: str) -> str:
    return f'"^^<{_XSD}{name}>'


def date_pattern(name: str) -> str:
    """Pattern of all texts of a datatype, but for days that a month doesn't have; group 1 names the date."""
    date, time, _ = DATE_TYPES[name]
    return f"^({date}){time}{_ZONE}$"


def _unescaped(text: Column) -> Column:
    named = {"\t": "t", "\n": "n", "\r": "r"}
    for c in _CHARACTERS:
        short = f"|{named[c]}" if c in named else ""
        text = F.regexp_replace(text, rf"\\(?:(?:u|U0000)(?i:{ord(c):04x}){short})", c)
    return text


def has_date_type(o: Column) -> Column:
    """True for literals of a datatype that names a date, whether or not their text is valid."""
    return reduce(Column.__or__, [o.endswith(_ending(name)) for name in DATE_TYPES])


def literal_date(o: Column) -> Column:
    """The day on which a literal's year, month, day or moment begins; null without a valid one.

    Time zones are ignored.  24:00 is the start of the next day.  Years of more than
    seven digits are beyond what dates can hold and give null, too.
    """
    found = F.lit(None).cast("date")
    for name, (_, time, rest) in DATE_TYPES.items():
        text = o.substr(F.lit(2), F.length(o) - (len(_ending(name)) + 1))
        text = F.btrim(F.when(text.contains("\\"), _unescaped(text)).otherwise(text), F.lit(" \t\n\r"))
        day = F.concat(F.regexp_extract(text, date_pattern(name), 1), F.lit(rest)).try_cast("date")
        if time:
            day = F.date_add(day, text.contains("T24").cast("int"))
        found = F.when(o.endswith(_ending(name)), day).otherwise(found)
    return found
