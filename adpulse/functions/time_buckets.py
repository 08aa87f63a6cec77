"""Day and hour buckets from the textual request time ('yyyy-MM-dd HH:mm:ss').

Trailing spaces are removed and the text is split on single spaces. The day is token 0
without dashes and the hour the first two characters of token 1. Both are null when
there is no token 1; the hour is also null when token 1 is shorter than two characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tokens(c: Column) -> Column:
    return F.split(F.rtrim(c), " ", -1)


def request_day(c: Column | str = "requestdate") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    t = _tokens(c)
    return F.when(F.size(t) >= 2, F.replace(F.get(t, 0), F.lit("-"), F.lit("")))


def request_hour(c: Column | str = "requestdate") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    second = F.get(_tokens(c), 1)
    return F.when(F.char_length(second) >= 2, F.substring(second, 1, 2))


def request_second(c: Column | str = "requestdate") -> Column:
    """Seconds since 1970 of a valid 'yyyy-MM-dd HH:mm:ss' text, read as UTC whatever the
    session's time zone; spaces around it are ignored. Null for any other text."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    day = F.unix_date(F.substring(t, 1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (F.substring(t, at, 2).try_cast("int") for at in (12, 15, 18))
    valid = t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(valid, day * 86400 + hour * 3600 + minute * 60 + second)


def second_text(second: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of seconds since 1970, in UTC whatever the session's time zone."""
    day = F.floor(second / 86400)
    rest = second - day * 86400
    clock = F.format_string("%02d:%02d:%02d", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.concat_ws(" ", F.date_from_unix_date(day.cast("int")).cast("string"), clock)


def calendar_day(c: Column | str = "requestdate") -> Column:
    """The date in the first ten characters after leading spaces, written yyyy-MM-dd or
    yyyy/MM/dd; null if they are no valid date."""
    head = F.substring(F.ltrim(F.col(c) if isinstance(c, str) else c), 1, 10)
    valid = head.rlike(r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z")
    return F.when(valid, F.replace(head, F.lit("/"), F.lit("-")).try_cast("date"))
