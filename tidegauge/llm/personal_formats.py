"""PII formats: detection patterns, validation and format-preserving pseudonymisation."""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from tidegauge.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = (
    "january february march april may june july august september october november december"
).split()

# Credential characters are permuted within their class, so hexadecimal values stay hexadecimal.
_CREDENTIAL_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)

# Longer credentials are permuted in chunks to keep the cost linear in their length.
_SYMBOLS_PER_CHUNK = 256

# Valid area, group and serial numbers for a Social Security number.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))

# IPv4 octet value ranges, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    """A detection and pseudonymisation rule for one format of a PII ``kind``.

    ``value`` is the regex for the value, and ``lead`` matches a prefix that is left unchanged. Both
    use syntax supported by RE2 and Python. ``before`` and ``after`` are lookarounds. ``rewrite``
    returns the pseudonym, or None if the value is invalid.
    """

    kind: str
    value: str
    rewrite: Callable[[str, Permutation], str | None]
    lead: str = ""
    before: str = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
    after: str = r"(?![0-9A-Za-z]|[.-][0-9])"


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for valid check digits."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _pseudonymise_card(
    value: str, permutation: Permutation, checked: bool
) -> str | None:
    """Permute a card number, preserving its network digit and Luhn remainder (and so validity)."""
    digits = _extract_digits(value)
    remainder = luhn_remainder(digits)
    if checked != (remainder == 0):
        return None
    payload = digits[0] + _permute_alphanumerics(digits[1:-1], permutation)
    return _replace_matches(
        value, "[0-9]", payload + str((remainder - luhn_remainder(payload + "0")) % 10)
    )


def _pseudonymise_iban(value: str, permutation: Permutation) -> str | None:
    compact = value.replace(" ", "")
    if len(compact) < 15:
        return None
    if iban_remainder(compact) != 1:
        # The regex may have also matched a short trailing word or number, so retry without it.
        head, _, tail = value.rpartition(" ")
        pseudonym = _pseudonymise_iban(head, permutation)
        return pseudonym and f"{pseudonym} {tail}"
    country = compact[:2]
    account = _permute_alphanumerics(compact[4:], permutation)
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _replace_matches(value, "[^ ]", f"{country}{check_digits:02}{account}")


def _pseudonymise_north_american_phone(value: str, permutation: Permutation) -> str:
    digits = _extract_digits(value)
    return _replace_matches(
        value, "[0-9]", digits[:-10] + _permute_alphanumerics(digits[-10:], permutation)
    )


def _pseudonymise_international_phone(
    value: str, permutation: Permutation
) -> str | None:
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = 1 if digits[0] in "17" else 2
    return _replace_matches(
        value,
        "[0-9]",
        digits[:prefix_len] + _permute_alphanumerics(digits[prefix_len:], permutation),
    )


def _pseudonymise_ssn(value: str, permutation: Permutation) -> str | None:
    parts = list(map(int, value.split("-")))
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.of_symbols(parts, _SSN_PARTS))


def _pseudonymise_ipv4(value: str, permutation: Permutation) -> str | None:
    if not _is_ip_address(value):
        return None
    parts = value.split(".")
    octets = permutation.of_symbols(
        list(map(int, parts)), [_OCTETS[len(part)] for part in parts]
    )
    return ".".join(map(str, octets))


def _pseudonymise_ipv6(value: str, permutation: Permutation) -> str | None:
    return (
        _pseudonymise_credential(value, permutation) if _is_ip_address(value) else None
    )


def _pseudonymise_date(
    value: str, permutation: Permutation, order: str, least_day: int = 1
) -> str | None:
    """Permute the parsed date, so that it maps to the same pseudonym across formats."""
    field_pattern = "[0-9]+|[A-Za-z]+"
    raw_fields = dict(zip(order, re.findall(field_pattern, value)))
    month_str = raw_fields["m"].lower()
    month = (
        [month[:3] for month in _MONTHS].index(month_str[:3]) + 1
        if month_str.isalpha()
        else int(month_str)
    )
    try:
        date_value = date(int(raw_fields["y"]), month, int(raw_fields["d"]))
    except ValueError:
        return None
    if not FIRST_DAY <= date_value <= LAST_DAY or date_value.day < least_day:
        return None
    while True:
        day_offset = permutation.of_number(
            (date_value - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
        )
        date_value = FIRST_DAY + timedelta(day_offset)
        if date_value.day >= least_day:
            break
    width = min(len(raw_fields["d"]), len(month_str))
    fields = {
        "y": str(date_value.year),
        "m": f"{date_value.month:0{width}}",
        "d": f"{date_value.day:0{width}}",
    }
    if month_str.isalpha():
        month_name = _MONTHS[date_value.month - 1][
            : None if month_str in _MONTHS else 3
        ]
        fields["m"] = (
            month_name.upper() if raw_fields["m"].isupper() else month_name.title()
        )
        fields["d"] = f"{date_value.day:0{1 + raw_fields['d'].startswith('0')}}"
    return _replace_matches(value, field_pattern, (fields[part] for part in order))


def _pseudonymise_email(value: str, permutation: Permutation) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_permute_alphanumerics(address, permutation)}.{tld}"


def _pseudonymise_credential(value: str, permutation: Permutation) -> str:
    symbols = []
    for start in range(0, len(value), _SYMBOLS_PER_CHUNK):
        chunk = value[start : start + _SYMBOLS_PER_CHUNK]
        classes = [
            next((c for c in _CREDENTIAL_CLASSES if symbol in c), symbol)
            for symbol in chunk
        ]
        symbols += permutation.of_symbols(chunk, classes)
    return "".join(symbols)


def _pseudonymise_credential_with_digit(
    value: str, permutation: Permutation
) -> str | None:
    """Pseudonymise a credential only if it contains a digit.

    An unquoted value without digits after "secret:" or "token =" is more likely prose or code.
    """
    return (
        _pseudonymise_credential(value, permutation) if _extract_digits(value) else None
    )


def _permute_alphanumerics(value: str, permutation: Permutation) -> str:
    """Permute letters and digits, preserving script, case and punctuation."""
    return "".join(permutation.of_symbols(value, list(map(_get_alphabet, value))))


def _get_alphabet(symbol: str) -> str:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if symbol in alphabet:
            return alphabet
    if not symbol.isalnum():
        return symbol
    block_start = ord(symbol) & ~0x7F
    category = unicodedata.category(symbol)
    block = map(chr, range(block_start, block_start + 0x80))
    return "".join(char for char in block if unicodedata.category(char) == category)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


_MONTH_PATTERN = (
    "(?i:sept|" + "|".join(f"{month[:3]}(?:{month[3:]})?" for month in _MONTHS) + ")"
)
_ALPHANUMERIC_CHARS = "0-9A-Za-zÀ-ÖØ-öø-῿"
_SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)
_ASSIGNMENT_PATTERN = r"[ \t]{0,8}[=:][ \t]{0,8}"
_SECRET_VALUE_PATTERN = r"""[^\x00-\x20"'`,;<>]{6,}"""
_SIXTEEN_DIGITS_PATTERN = "[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_SLASH_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

# If two formats overlap, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat("secret", "[0-9A-Z]{16}", _pseudonymise_credential, lead="(?:AKIA|ASIA)"),
    PiiFormat(
        "secret",
        "[0-9A-Za-z]{20,255}",
        _pseudonymise_credential,
        lead="(?:gh[opsu]_|sk_live_|sk-)",
    ),
    PiiFormat(
        "secret",
        _SECRET_VALUE_PATTERN,
        _pseudonymise_credential,
        f"""{_SECRET_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN}["']|=)""",
        "",
        "",
    ),
    PiiFormat(
        "secret",
        _SECRET_VALUE_PATTERN,
        _pseudonymise_credential_with_digit,
        _SECRET_NAME_PATTERN + _ASSIGNMENT_PATTERN,
        "",
        "",
    ),
    PiiFormat(
        "email",
        rf"[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}_.%+-]{{0,63}}@(?:[{_ALPHANUMERIC_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
        before=f"(?<![{_ALPHANUMERIC_CHARS}])",
        after="",
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    PiiFormat(
        "ip_address",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        _pseudonymise_ipv4,
        before=r"(?<![0-9A-Za-z])(?<![0-9]\.)",
        after=r"(?![0-9A-Za-z]|\.[0-9])",
    ),
    PiiFormat(
        "ip_address", "[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _pseudonymise_ipv6
    ),
    PiiFormat(
        "date",
        "[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}",
        partial(_pseudonymise_date, order="ymd"),
        after="(?![0-9]|-[0-9])",
    ),
    PiiFormat(
        "date",
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
        partial(_pseudonymise_date, order="dmy"),
    ),
    PiiFormat("date", _SLASH_DATE_PATTERN, partial(_pseudonymise_date, order="mdy")),
    PiiFormat(
        "date",
        _SLASH_DATE_PATTERN,
        partial(_pseudonymise_date, order="dmy", least_day=13),
    ),
    PiiFormat(
        "date",
        rf"[0-9]{{1,2}} {_MONTH_PATTERN}\.?,? [0-9]{{4}}",
        partial(_pseudonymise_date, order="dmy"),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN}\.? [0-9]{{1,2}},? [0-9]{{4}}",
        partial(_pseudonymise_date, order="mdy"),
    ),
    PiiFormat(
        "card",
        _SIXTEEN_DIGITS_PATTERN
        + "|[2-6][0-9]{12,18}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}",
        partial(_pseudonymise_card, checked=True),
        before=r"(?<![0-9A-Za-z+])(?<![0-9][.-])",
    ),
    PiiFormat("account", "[0-9]{16}", partial(_pseudonymise_card, checked=False)),
    PiiFormat(
        "phone",
        r"\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]",
        _pseudonymise_international_phone,
    ),
)

PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
