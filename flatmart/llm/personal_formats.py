"""Detection patterns, validation and format-preserving replacement for each PII type.

Each type encodes a valid value as an integer, permutes it with `shift`, and renders the result in
the original format. Replacement functions return None for matches that fail validation.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from math import prod
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Maps (tweak, domain size, value) to another value in the same domain.
Shift = Callable[[str, int, int], int]

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

# The first three digits of a US social security number are never 000, 666 or above 899.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


class PiiType(NamedTuple):
    """A regex without capturing groups and the replacement function for its matches."""

    pattern: str
    replace: Callable[[str, Shift], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return "".join(next(replacements) if char in digits else char for char in template)


def _shift_fields(tweak: str, values: list, domains: list, shift: Shift) -> list:
    """Shift several fields as one mixed-radix number, keeping each field within its domain."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = shift(tweak, prod(map(len, domains)), number)
    shifted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        shifted.append(domain[index])
    return shifted[::-1]


def _shift_digits(tweak: str, number: str, shift: Shift) -> str:
    return str(shift(tweak, 10 ** len(number), int(number))).zfill(len(number))


def _luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(text: str, shift: Shift) -> str | None:
    """Replace a card number, keeping the leading network digit and a valid Luhn checksum."""
    number = _extract_digits(text)
    if _luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _shift_digits(f"card {number[0]}", number[1:-1], shift)
    return _replace_digits(text, payload + _luhn_digit(payload))


def _iban_check_digits(text: str) -> str:
    rearranged = text[4:].replace(" ", "") + text[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}"


def _pseudonymize_iban(text: str, shift: Shift) -> str | None:
    """Replace an IBAN, keeping the country code and letters and recomputing the check digits."""
    account = _extract_digits(text[4:])
    if not account or _iban_check_digits(text) != text[2:4]:
        return None
    bban = _replace_digits(text[4:], _shift_digits(f"iban {text[:2]}", account, shift))
    return text[:2] + _iban_check_digits(text[:4] + bban) + bban


def _pseudonymize_ssn(text: str, shift: Shift) -> str | None:
    fields = [int(part) for part in text.split("-")]
    domains = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(field in domain for field, domain in zip(fields, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*_shift_fields("ssn", fields, domains, shift))


def _pseudonymize_phone(text: str, shift: Shift) -> str | None:
    """Replace a phone number, keeping the country code.

    A North American number maps to the same digits with or without its country code.
    """
    number = _extract_digits(text)
    if text.startswith("+") and number[0] != "1":
        if not 8 <= len(number) <= 15:
            return None
        prefix, suffix = number[:3], number[3:]
        return _replace_digits(
            text, prefix + _shift_digits(f"phone {prefix}", suffix, shift)
        )
    national = number[-10:]
    leading_digits = digits[:2] if national[0] in digits[:2] else digits[2:]
    # Area codes never start with 0 or 1, but a plus sign or parentheses still mark a phone number.
    if leading_digits == digits[:2] and "+" not in text and "(" not in text:
        return None
    shifted = _shift_fields(
        "phone 1", list(national), [leading_digits, *[digits] * 9], shift
    )
    return _replace_digits(text, [*number[:-10], *shifted])


def _pseudonymize_ip_address(text: str, shift: Shift) -> str | None:
    """Replace an IPv4 address, keeping the number of digits in each octet."""
    octet_ranges = (range(10), range(10, 100), range(100, 256))
    parts = text.split(".")
    octets = [int(part) for part in parts]
    domains = [octet_ranges[len(part) - 1] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    tweak = "ip " + "".join(str(len(part)) for part in parts)
    return ".".join(map(str, _shift_fields(tweak, octets, domains, shift)))


def _pseudonymize_email(text: str, shift: Shift) -> str | None:
    """Replace an email's local part, keeping the domain, case, character types and punctuation."""
    local_part, domain = text.split("@")
    lower = local_part.lower()
    indices = [i for i, char in enumerate(lower) if char.isalnum()]
    if not indices:
        return None
    charsets = [digits if lower[i] in digits else ascii_lowercase for i in indices]
    shifted = _shift_fields(
        f"email {domain.lower()}", [lower[i] for i in indices], charsets, shift
    )
    characters = list(local_part)
    for i, new_char in zip(indices, shifted):
        characters[i] = (
            new_char.upper() if local_part[i] in ascii_uppercase else new_char
        )
    return f"{''.join(characters)}@{domain}"


def _pseudonymize_date(text: str, shift: Shift) -> str | None:
    """Map a date from 1900 to 2099 to a different date, consistently across formats.

    Slash-separated dates are parsed month-first unless only day-first is valid. In that case the
    replacement also has a day above 12, so it is parsed the same way.
    """
    parts = re.split(r"([^0-9A-Za-z]+)", text)
    fields, separator = parts[::2], parts[1]
    requires_day_first = separator == "/" and len(fields[0]) < 4 and int(fields[0]) > 12
    if len(fields[0]) == 4 and fields[0].isdigit():
        field_order = ("year", "month", "day")
    elif requires_day_first or (separator != "/" and fields[0].isdigit()):
        field_order = ("day", "month", "year")
    else:
        field_order = ("month", "day", "year")
    values = (
        int(field) if field.isdigit() else _MONTHS.index(field) + 1 for field in fields
    )
    try:
        dt = date(**dict(zip(field_order, values)))
    except ValueError:
        return None

    while True:
        day_offset = shift(
            "date", _LAST_DAY - _FIRST_DAY + 1, dt.toordinal() - _FIRST_DAY
        )
        dt = date.fromordinal(_FIRST_DAY + day_offset)
        if dt.day > 12 or not requires_day_first:
            break
    zero_padded = all(
        field.isdigit() and len(field) > 1 for field in fields
    ) or "0" in (field[0] for field in fields)
    parts[::2] = (
        (
            str(getattr(dt, name)).zfill(2 * zero_padded)
            if field.isdigit()
            else _MONTHS[dt.month - 1]
        )
        for name, field in zip(field_order, fields)
    )
    return "".join(parts)


def _with_word_boundaries(*patterns: str) -> str:
    """Build a regex matching any of `patterns`, except inside a word or a longer number."""
    return rf"(?<!\w)(?<!\d[.-])(?:{'|'.join(patterns)})(?!\w|[.-]\d)"


_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_DATE = _with_word_boundaries(
    rf"{_YEAR}-\d\d-\d\d",
    rf"{_YEAR}/\d\d/\d\d",
    rf"\d\d?/\d\d?/{_YEAR}",
    rf"\d\d?\.\d\d?\.{_YEAR}",
    rf"\d\d? {_MONTH} {_YEAR}",
    rf"{_MONTH} \d\d?, {_YEAR}",
)

# In priority order: if several types match at the same position, the first valid match is used.
PII_TYPES = {
    "email": PiiType(
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiType(
        _with_word_boundaries(
            r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?",
        ),
        _pseudonymize_iban,
    ),
    "phone": PiiType(
        _with_word_boundaries(
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
            r"(?:1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\+[2-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?" + rf"(?:[ -]?(?!{_DATE})\d){{5,12}}",
        ),
        _pseudonymize_phone,
    ),
    "card": PiiType(
        _with_word_boundaries(
            r"[2-6]\d{12,18}",
            r"[2-6]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    "ssn": PiiType(_with_word_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": PiiType(
        _with_word_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "date": PiiType(rf"{_DATE}|(?<!\w){_YEAR}-\d\d-\d\d(?=T\d\d:)", _pseudonymize_date),
}
