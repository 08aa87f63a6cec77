"""Device identifiers of a log record: the user key, the full alias set and IMEI cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.schema import DEVICE_ID_PREFIXES


def _prefixed(column: str, prefix: str) -> Column:
    return F.when(non_blank(column), F.concat(F.lit(prefix), F.col(column)))


def user_key(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """The first non-blank identifier in priority order, with its kind prefix; null if none.

    The value is kept as logged (case and surrounding text untouched)."""
    return F.coalesce(*[_prefixed(c, p) for c, p in prefixes])


def user_aliases(prefixes=DEVICE_ID_PREFIXES, uppercase: bool = False) -> Column:
    """Every non-blank prefixed identifier of a record, distinct and sorted; [] if none."""
    items = [_prefixed(c, p) for c, p in prefixes]
    if uppercase:
        items = [F.upper(i) for i in items]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def is_placeholder_alias(alias: Column) -> Column:
    """True for prefixed identifiers whose value is only '0' and ':' characters, such as
    the all-zero IMEI or MAC that devices report when the real one is hidden."""
    return F.regexp_extract(alias, r"^[A-Z]+#(.*)$", 1).rlike(r"^[0:]+$")


_HEX_DIGITS = "0123456789ABCDEF"


def _luhn_check(s: Column, base: int) -> Column:
    """Luhn check character of a 14-character string in the given base (10 or 16).

    Counting from the right, every odd position is doubled; a doubled value of at least
    `base` is reduced by base - 1 (the digit sum in that base)."""
    total = F.lit(0)
    for pos in range(1, 15):
        d = F.conv(F.substring(s, pos, 1), 16, 10).cast("int")
        if (15 - pos) % 2 == 1:
            d = F.when(d * 2 >= base, d * 2 - (base - 1)).otherwise(d * 2)
        total = total + d
    check = F.pmod(F.lit(base) - F.pmod(total, F.lit(base)), F.lit(base))
    return F.substring(F.lit(_HEX_DIGITS), check + 1, 1)


def clean_imei(c: Column | str = "imei") -> Column:
    """Normalise IMEI/MEID values so 14- and 15-character forms of one device agree.

    14 decimal digits: append the base-10 Luhn digit. 14 hex characters with a letter:
    upper-case and append the base-16 Luhn character. Other 14-character values with a
    letter: upper-case. 15 characters, all digits or with a letter: unchanged. Anything
    else, blank and 16 characters included: ''."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.char_length(c)
    has_letter = c.rlike("[A-Za-z]")
    up = F.upper(c)
    return (
        F.when(c.isNull(), F.lit(""))
        .when((n == 14) & c.rlike("^[0-9]{14}$"), F.concat(c, _luhn_check(c, 10)))
        .when((n == 14) & c.rlike("^[0-9A-Fa-f]{14}$"), F.concat(up, _luhn_check(up, 16)))
        .when((n == 14) & has_letter, up)
        .when((n == 15) & (c.rlike("^[0-9]{15}$") | has_letter), c)
        .otherwise(F.lit(""))
    )
