"""Detection, validation and format-preserving pseudonymization for each PII type.

Each pseudonymizer takes a match of its type's pattern and returns a valid pseudonym in the same format, or None if
the match fails validation. Separators are ignored, so differently formatted forms of a value map consistently.
"""

import re
import string
from collections.abc import Callable
from datetime import date
from ipaddress import IPv6Address
from itertools import batched
from typing import NamedTuple

from guestlist.llm.feistel import FeistelCipher

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Hex letters have their own alphabets so that hexadecimal secrets remain hexadecimal.
_SECRET_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_SECRET_BLOCK_SIZE = 256
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Country codes by IBAN length (ISO 13616). The length delimits an IBAN followed by uppercase letters or digits.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


class PiiType(NamedTuple):
    """A PII type definition. Only the ``value`` capture group of its pattern is replaced."""

    name: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_layout(template: str, chars: str, slot_pattern: str = "[0-9]") -> str:
    replacements = iter(chars)
    return re.sub(slot_pattern, lambda _: next(replacements), template)


def _luhn_check_digit(payload: str) -> str:
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(product // 10 + product % 10 for product in products) % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    digits = _extract_digits(match["value"])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.respell(digits[1:-1], _DIGITS, f"card {digits[0]}")
    return _fill_layout(match["value"], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    iban = match["value"].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if _iban_check_digits(country, account) != iban[2:4]:
        return None
    account = cipher.respell(account, _ALPHANUMERIC, f"iban {country}")
    return _fill_layout(
        match["value"], country + _iban_check_digits(country, account) + account, "[^ ]"
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch
    return (
        cipher.respell(match["value"], _DIGITS, "ssn", is_valid_ssn)
        if is_valid_ssn(match["value"])
        else None
    )


def _pseudonymize_nanp_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a NANP number. Dialable and non-dialable (possibly mistyped) numbers are permuted separately."""
    digits = _extract_digits(match["value"])
    is_dialable = re.compile("[2-9]..[2-9]").match
    original = digits[-10:]
    number = cipher.respell(
        original,
        _DIGITS,
        "phone 1",
        lambda new: bool(is_dialable(new)) == bool(is_dialable(original)),
    )
    return _fill_layout(match["value"], digits[:-10] + number)


def _pseudonymize_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an international phone number, preserving the first two digits (country or region prefix)."""
    digits = _extract_digits(match["value"])
    return _fill_layout(
        match["value"],
        digits[:2] + cipher.respell(digits[2:], _DIGITS, f"phone {digits[:2]}"),
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = [
        (int(octet), _OCTET_RANGES[len(octet)]) for octet in match["value"].split(".")
    ]
    if any(octet not in octet_range for octet, octet_range in octets):
        return None
    rank, domain_size = 0, 1
    for octet, octet_range in octets:
        rank = rank + domain_size * octet_range.index(octet)
        domain_size = domain_size * len(octet_range)
    rank = cipher.permute(
        rank, domain_size, "ip " + _fill_layout(match["value"], "0" * 12)
    )
    permuted = []
    for _, octet_range in octets:
        rank, index = divmod(rank, len(octet_range))
        permuted.append(str(octet_range[index]))
    return ".".join(permuted)


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group (address type) and fully expanded notation if used."""
    try:
        first_group, low_bits = divmod(int(IPv6Address(match["value"])), 1 << 112)
    except ValueError:
        return None
    address = IPv6Address(
        (first_group << 112) + cipher.permute(low_bits, 1 << 112, f"ipv6 {first_group}")
    )
    return (
        address.exploded
        if len(match["value"]) == len(address.exploded)
        else address.compressed
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date within 1900-2099, preserving its format.

    Numeric months and days without an ordinal suffix are zero-padded to two digits. Days after the 12th map to days
    after the 12th, so an unambiguous day-first date stays unambiguous.
    """
    month_names = next(
        (names for names in (_MONTHS, _SHORT_MONTHS) if match["month"] in names), None
    )
    month = (
        month_names.index(match["month"]) + 1 if month_names else int(match["month"])
    )
    try:
        date_index = _DATE_ORDINALS.index(
            date(int(match["year"]), month, int(match["day"])).toordinal()
        )
    except ValueError:
        return None
    while True:
        date_index = cipher.permute(date_index, len(_DATE_ORDINALS), "date")
        new_date = date.fromordinal(_DATE_ORDINALS[date_index])
        if (new_date.day > len(_MONTHS)) == (int(match["day"]) > len(_MONTHS)):
            break
    month = month_names[new_date.month - 1] if month_names else f"{new_date.month:02d}"
    fields = {"year": str(new_date.year), "month": month, "day": f"{new_date.day:02d}"}
    text = match["value"]
    if match.groupdict().get("ordinal"):
        fields |= {
            "day": str(new_date.day),
            "ordinal": _ORDINAL_SUFFIXES.get(new_date.day, "th"),
        }
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (position - match.start("value") for position in match.span(name))
        text = text[:start] + fields[name] + text[end:]
    return text


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address case-insensitively, preserving its top-level domain and capitalization."""
    prefix, dot, tld = match["value"].rpartition(".")
    permuted = cipher.respell(prefix.lower(), _ALPHANUMERIC, f"email {tld.lower()}")
    recased = (
        new.upper() if old.isupper() else new
        for old, new in zip(prefix, permuted, strict=True)
    )
    return "".join(recased) + dot + tld


def _pseudonymize_secret(match: re.Match, cipher: FeistelCipher) -> str:
    blocks = ("".join(block) for block in batched(match["value"], _SECRET_BLOCK_SIZE))
    return "".join(
        cipher.respell(block, _SECRET_ALPHABETS, "secret") for block in blocks
    )


def _compile_pattern(
    value: str, before: str = r"(?<![\w+])(?<!\d[-./])", after: str = r"(?!\w|[-./]\d)"
) -> re.Pattern:
    """Compile a regex with a ``value`` capture group. By default, it won't match inside a longer word or number."""
    return re.compile(f"{before}(?P<value>{value}){after}", re.ASCII)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_ORDINAL_DAY_PATTERN = f"{_DAY}(?P<ordinal>st|nd|rd|th)?"
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}"
            for size, codes in _IBAN_COUNTRIES.items()
        ),
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ]
)
# Global and link-local addresses.
_IPV6_PATTERN = r"(?i:(?:[23][0-9a-f]{3}|fe80)(?:::?[0-9a-f]{1,4}){1,7})"
_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["']|: (?=[A-Za-z]*\d))"""

# Earlier entries take precedence when matches overlap. Dot-separated dates are parsed day first; dates with slashes
# or hyphens are parsed month first where possible.
PII_TYPES = (
    PiiType(
        "email",
        _compile_pattern(
            r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            r"(?<![\w.%+-])",
            r"\b",
        ),
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        _compile_pattern("[A-Z0-9]{16}", r"\bA[KS]IA", r"\b"),
        _pseudonymize_secret,
    ),
    PiiType(
        "secret",
        _compile_pattern(r"[\w+/-]{6,}", _SECRET_NAME_PATTERN, ""),
        _pseudonymize_secret,
    ),
    PiiType(
        "ip",
        _compile_pattern(
            _IPV6_PATTERN, r"(?<!\w)(?<![0-9a-fA-F:]:)", r"(?!\w|:[\w:]|\.\d)"
        ),
        _pseudonymize_ipv6,
    ),
    PiiType(
        "iban",
        _compile_pattern(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})"),
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        _compile_pattern(
            r"[1-9]\d{3}(?:[ -]?\d{4}){3}|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiType("ssn", _compile_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType(
        "ip",
        _compile_pattern(
            r"\d{1,3}(?:\.\d{1,3}){3}", r"(?<!\w)(?<!\d\.)", r"(?!\w|\.\d)"
        ),
        _pseudonymize_ipv4,
    ),
    PiiType(
        "date",
        _compile_pattern(
            rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", after=r"(?:(?=T\d)|(?!\w|[-./]\d))"
        ),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        _compile_pattern(rf"{_MONTH}(?P<mark>[-/]){_DAY}(?P=mark){_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        _compile_pattern(rf"{_DAY}(?P<mark>[-/.]){_MONTH}(?P=mark){_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        _compile_pattern(
            rf"{_ORDINAL_DAY_PATTERN}(?:[- ]| of ){_MONTH_NAME_PATTERN}(?:-|[.,]? ){_YEAR}"
        ),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        _compile_pattern(rf"{_MONTH_NAME_PATTERN}\.? {_ORDINAL_DAY_PATTERN},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        _compile_pattern(r"(?:\+?1[-. ]?)?(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}"),
        _pseudonymize_nanp_phone,
    ),
    PiiType("phone", _compile_pattern(r"\+1\d{10}"), _pseudonymize_nanp_phone),
    PiiType(
        "phone",
        _compile_pattern(r"\+[2-9](?:[-. ]?\(?\d\)?){6,13}\d"),
        _pseudonymize_international_phone,
    ),
)

# Safe as a line-level prefilter: every PII match lies within a single line and contains one of these alternatives.
PII_PREFILTER_PATTERN = r"""[0-9@=]|: ?["']|A[KS]IA"""
