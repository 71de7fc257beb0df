"""Reading times and numbers parsed step by step in plain Python, to test the column expressions against."""

from __future__ import annotations

import datetime as dt
import decimal

BLANKS = " \t\n\r\f\v"
DIGITS = "0123456789"


def digits(text: str, most: int) -> tuple[int | None, str]:
    """The number that up to ``most`` leading digits give, and the text behind them."""
    many = 0
    while many < min(most, len(text)) and text[many] in DIGITS:
        many += 1
    return (int(text[:many]) if many else None), text[many:]


def plain_time(text: str) -> dt.datetime | None:
    """Day, month, year, then perhaps blanks, an hour, a minute and anything that begins with no digit."""
    parts, rest = [], text.lstrip(BLANKS)
    for most in (2, 2, 4):
        if parts:
            if rest[:1] not in tuple("-/. "):
                return None
            rest = rest[1:]
        number, rest = digits(rest, most)
        if number is None:
            return None
        parts.append(number)
    day, month, year = parts
    hour = minute = None
    if rest.strip(BLANKS):
        if rest[0] not in BLANKS:
            return None
        hour, rest = digits(rest.lstrip(BLANKS), 2)
        if hour is None:
            return None
        if rest[:1] in (":", "."):
            minute, rest = digits(rest[1:], 2)
            if minute is None or rest[:1] in tuple(DIGITS):
                return None
        elif rest.strip(BLANKS):
            return None
    try:
        return dt.datetime(year, month, day, hour or 0, minute or 0)
    except ValueError:
        return None


def plain_number(text: str) -> decimal.Decimal | None:
    """The number, rounded half away from zero to two decimals, if it then has at most three digits before the point."""
    text = text.strip(BLANKS)
    if not text or any(c not in DIGITS + "+-.eE" for c in text):
        return None
    mantissa, _, exponent = text.lower().partition("e")
    try:
        sign, numbers, shift = decimal.Decimal(mantissa).as_tuple()
        places = int(exponent) if "e" in text.lower() else 0
    except (decimal.InvalidOperation, ValueError):
        return None
    size = int("".join(map(str, numbers)))
    up = shift + places + 2  # hundredths are whole numbers then
    if not size:
        return decimal.Decimal(0)
    if len(str(size)) + up > 6:
        return None
    hundredths = size * 10**up if up >= 0 else (size + 10**-up // 2) // 10**-up if up > -len(str(size)) - 2 else 0
    return None if hundredths > 99999 else decimal.Decimal(-hundredths if sign else hundredths).scaleb(-2)
