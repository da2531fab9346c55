"""Detection, validation and format-preserving pseudonymization of personal identifiers.

A pseudonym passes the same validation as the original value and preserves its separators.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let

# Takes an array of digits and an array of their radices.
Permutation = Callable[[Column, Column], Column]

# A number must not be followed by an alphanumeric character or a decimal fraction.
_END_BOUNDARY = r"(?![A-Za-z0-9]|\.[0-9])"


class PiiFormat(NamedTuple):
    """A PII format: text that matches ``pattern`` and passes ``is_valid`` is of this ``kind``."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with an equal number of new ``digits``."""
    separators = F.split(value, "[0-9]")
    return F.concat_ws(
        "", F.zip_with(separators, digits, lambda sep, d: F.concat_ws("", sep, d))
    )


def _permute_digits(
    digits: Column, prefix_length: Column | int, permute: Permutation
) -> Column:
    """Permute all but the first ``prefix_length`` decimal digits."""
    suffix_length = F.size(digits) - prefix_length
    suffix = permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        F.array_repeat(F.lit(10), suffix_length),
    )
    return F.concat(F.slice(digits, 1, prefix_length), suffix)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Permute the ASCII letters and digits of the local part, preserving case and the domain."""

    def select_by_char_class(
        char: Column, lower: int, upper: int, digit: int, other: Column | int
    ) -> Column:
        letter_cases = F.when(char.between("a", "z"), lower).when(
            char.between("A", "Z"), upper
        )
        return letter_cases.when(char.between("0", "9"), digit).otherwise(other)

    def get_ascii_base(char: Column) -> Column:
        return select_by_char_class(char, ord("a"), ord("A"), ord("0"), F.ascii(char))

    def get_radix(char: Column) -> Column:
        return select_by_char_class(char, 26, 26, 10, 1)

    def replace_char(char: Column, digit: Column) -> Column:
        return F.when(
            get_radix(char) > 1, F.char(get_ascii_base(char) + digit)
        ).otherwise(char)

    chars = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)
    digits = permute(
        F.transform(chars, lambda c: F.ascii(c) - get_ascii_base(c)),
        F.transform(chars, get_radix),
    )
    local_part = F.concat_ws("", F.zip_with(chars, digits, replace_char))
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _append_luhn_digit(body: Column) -> Column:
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        F.reverse(body), lambda d, i: F.when(i % 2 == 0, doubled[d]).otherwise(d)
    )
    return F.array_append(
        body, F.pmod(F.aggregate(terms, F.lit(0), lambda acc, x: acc - x), 10)
    )


def _card_body(value: Column) -> Column:
    return _extract_numbers(value, "[0-9](?!$)")


def _is_card(value: Column) -> Column:
    return value.rlike("^[2-6]") & (
        _append_luhn_digit(_card_body(value)) == _extract_numbers(value)
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    return _replace_digits(
        value, let(_permute_digits(_card_body(value), 1, permute), _append_luhn_digit)
    )


def _recompute_iban_check_digits(value: Column) -> Column:
    """Return the IBAN with its two mod-97 check digits recomputed from the other characters."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("[^ ]"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    return let(
        _replace_digits(value, _permute_digits(_extract_numbers(value), 2, permute)),
        _recompute_iban_check_digits,
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] + 1 >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (_extract_numbers(value, "[0-9]+")[part] for part in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(permute(ranks, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymize_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Permute the ten national digits, with the same result with or without a country code."""
    digits = _extract_numbers(value)
    return _replace_digits(value, _permute_digits(digits, F.size(digits) - 10, permute))


def _pseudonymize_international_phone(value: Column, permute: Permutation) -> Column:
    """Permute all but the first three digits, which contain the country code."""
    return _replace_digits(value, _permute_digits(_extract_numbers(value), 3, permute))


def _is_ip_address(value: Column) -> Column:
    return (F.array_max(_extract_numbers(value, "[0-9]+")) <= 255) & ~value.rlike(
        r"\b0[0-9]"
    )


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    octets = permute(_extract_numbers(value, "[0-9]+"), F.lit([256] * 4))
    return F.concat_ws(".", octets.cast("array<string>"))


# If two formats match at the same position, the one listed first takes precedence.
IDENTIFIER_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "card",
        r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
        + _END_BOUNDARY,
        _pseudonymize_card,
        _is_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        + _END_BOUNDARY,
        _pseudonymize_iban,
        lambda value: _recompute_iban_check_digits(value) == value,
    ),
    PiiFormat(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END_BOUNDARY,
        _pseudonymize_ssn,
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    PiiFormat(
        "phone",
        r"(?:\+1 ?[0-9]{3} ?[0-9]{3} ?[0-9]{4}"
        r"|(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4})"
        + _END_BOUNDARY,
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .-]?[0-9]){7,14}" + _END_BOUNDARY,
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "ip",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _END_BOUNDARY,
        _pseudonymize_ip_address,
        _is_ip_address,
    ),
)
