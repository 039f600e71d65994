"""PII formats: detection patterns, validation rules and mixed-radix encodings."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    get,
    left,
    lit,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from inventmap.functions.arrays import let

# Dates are permuted within these two centuries.
YEARS = range(1900, 2100)

# Each character of an email local part is replaced within its range, given as a first and last character: digits,
# Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
_LOWERCASE_RANGES = ("az", "àö", "øþ", "αρ", "σω", "ая", "ѐџ", "աֆ")
_UNCASED_RANGES = (
    "09",
    "\u05d0\u05ea",
    "\u0621\u063a",
    "\u0641\u064a",
    "अह",
    "กฮ",
    "ぁゖ",
    "ァヺ",
    "一龥",
    "가힣",
)
ALPHABETS = (*_LOWERCASE_RANGES, *map(str.upper, _LOWERCASE_RANGES), *_UNCASED_RANGES)

# Country codes by IBAN length, from the IBAN registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes by the typical length of the national number.
CALLING_CODES = {8: "45 47 65", 9: "27 31 33 34 41 48 61", 10: "7 30 44 52 90 91"}

# Matches must not start or end inside a word. Uncased scripts are exempt because they often omit spaces.
WORD_START = r"(?<![\p{LC}\p{N}])"
_NUMBER_END = r"(?![\p{LC}\p{N}]|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# A local part is a run of either cased or uncased letters, plus digits and punctuation.
_EMAIL_LOCAL_PART = "|".join(
    f"(?<!{char_class}){char_class}++"
    for char_class in (r"[\p{LC}\p{M}\p{N}._%+-]", r"[\p{Lo}\p{M}\p{N}._%+-]")
)
EMAIL_PATTERN = rf"(?:{_EMAIL_LOCAL_PART})@(?:[\p{{L}}\p{{N}}-]++\.){{1,126}}(?:\p{{LC}}{{2,}}+|\p{{Lo}}{{2,}}+)"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``pattern`` matches candidates and ``is_valid`` validates them. ``digits`` and ``radices`` encode the part
    to permute as a mixed-radix number, and ``rewrite`` substitutes new digits back into the value.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    rewrite: Callable[[Column, Column], Column]


def formats() -> list[PiiFormat]:
    """Return all supported formats in order of match precedence."""
    return [
        _email_format(),
        _iban_format(),
        _date_format(),
        _ipv4_format(),
        _decimal_format(
            "ssn",
            r"\d{3}-\d\d-\d{4}",
            lambda value: value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        ),
        _decimal_format(
            "phone",
            r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]|\+1[ -]?\d{3} ?\d{3}[ -]?)\d{4}",
            lambda _: lit(True),
            kept=lambda digits: F.length(digits) - 10,
        ),
        _international_phone_format(),
        _card_format(),
    ]


def _interleave(segments: Column, values: Column) -> Column:
    """Interleave ``segments`` and ``values`` into one string. ``values`` has one fewer element."""
    return array_join(
        zip_with(segments, values, lambda text, value: concat_ws("", text, value)), ""
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _split_characters(value: Column) -> Column:
    return split(value, "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with those of the string ``digits``."""
    return _interleave(split(value, r"\d"), _split_characters(digits))


def _join_digits(digits: Column) -> Column:
    return array_join(digits.cast("array<string>"), "")


def _decimal_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    kept: Callable[[Column], Column] = lambda _: lit(0),
    check_digits: int = 0,
    finish: Callable[[Column, Column], Column] = _replace_digits,
) -> PiiFormat:
    """Build a decimal format that permutes all digits except the first ``kept`` and the last ``check_digits``."""

    def extract_payload(value: Column) -> Column:
        digits = _extract_digits(value)
        return substring(
            digits, kept(digits) + 1, F.length(digits) - kept(digits) - check_digits
        )

    def rewrite(value: Column, new_digits: Column) -> Column:
        digits = _extract_digits(value)
        return let(
            concat(left(digits, kept(digits)), _join_digits(new_digits)),
            lambda with_prefix: finish(value, with_prefix),
        )

    return PiiFormat(
        kind,
        pattern + _NUMBER_END,
        is_valid,
        lambda value: _split_characters(extract_payload(value)).cast("array<int>"),
        lambda value: array_repeat(lit(10), F.length(extract_payload(value))),
        rewrite,
    )


def _international_phone_format() -> PiiFormat:
    """Build the international phone format, which preserves the first two digits.

    If the expected length is unknown, the match ends with the group that reaches twelve digits.
    """
    digit_pattern = r"(?:(?:[ -]| ?\(|\) ?)?\d)"
    fixed_length_patterns = [
        f"(?:{codes.replace(' ', '|')}){digit_pattern}{{{length}}}"
        for length, codes in CALLING_CODES.items()
    ]
    pattern = rf"\+(?:{'|'.join(fixed_length_patterns)}|[2-9](?:{digit_pattern}{{11}}\d{{0,3}}|{digit_pattern}{{7,10}}))"
    return _decimal_format("phone", pattern, lambda _: lit(True), kept=lambda _: lit(2))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    reversed_digits = _split_characters(reverse(digits)).cast("array<int>")
    return aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, term: acc + term
    )


def _card_format() -> PiiFormat:
    """Build the payment card format, which preserves the first digit (the card network).

    Valid numbers pass the Luhn check and do not start with a year-like 19 or 20.
    """

    def with_check_digit(value: Column, digits: Column) -> Column:
        check_digit = pmod(-_luhn_sum(concat(digits, lit("0"))), lit(10))
        return _replace_digits(value, concat(digits, check_digit.cast("string")))

    return _decimal_format(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        lambda value: ~value.rlike("^(19|20)")
        & (_luhn_sum(_extract_digits(value)) % 10 == 0),
        kept=lambda _: lit(1),
        check_digits=1,
        finish=with_check_digit,
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(_split_characters(rotated), lit(0), update_remainder)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which validates the mod-97 checksum and preserves the country code and all letters.

    For IBANs written in groups of four, the country code determines where the match ends.
    """

    def build_groups_pattern(length: int) -> str:
        return f"(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (
            f" [A-Z0-9]{{{length % 4}}}" if length % 4 else ""
        )

    def with_check_digits(value: Column, digits: Column) -> Column:
        with_zero_checksum = overlay(_replace_digits(value, digits), lit("00"), 3)
        return let(
            with_zero_checksum,
            lambda iban: overlay(
                iban, format_string("%02d", 98 - _iban_remainder(iban)), 3
            ),
        )

    def is_valid(value: Column) -> Column:
        is_canonical = substring(value, 3, 2).between("02", "98")
        return (
            is_canonical
            & (F.length(_extract_digits(value)) >= 8)
            & (_iban_remainder(value) == 1)
        )

    grouped_patterns = (
        rf"(?:{codes.replace(' ', '|')})\d\d{build_groups_pattern(length)}"
        for length, codes in IBAN_COUNTRIES.items()
    )
    pattern = rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z0-9]{{15,34}}|{'|'.join(grouped_patterns)})"
    return _decimal_format(
        "iban", pattern, is_valid, kept=lambda _: lit(2), finish=with_check_digits
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def select_by_length(octet: Column, *choices: int) -> Column:
        return element_at(lit(list(choices)), F.length(octet))

    def get_lower_bound(octet: Column) -> Column:
        return select_by_length(octet, 0, 10, 100)

    def split_octets(value: Column) -> Column:
        return split(value, r"\.")

    def rewrite(value: Column, new_digits: Column) -> Column:
        new_octets = zip_with(
            split_octets(value),
            new_digits,
            lambda octet, digit: (get_lower_bound(octet) + digit).cast("string"),
        )
        return array_join(new_octets, ".")

    return PiiFormat(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}",
        lambda _: lit(True),
        lambda value: transform(
            split_octets(value),
            lambda octet: octet.cast("int") - get_lower_bound(octet),
        ),
        lambda value: transform(
            split_octets(value), lambda octet: select_by_length(octet, 10, 90, 156)
        ),
        rewrite,
    )


def day_classes() -> list[list[int]]:
    """Group the days of a leap year, encoded as ``100 * month + day``, into classes to permute within.

    Days in a class have the same unpadded field widths, and either all or none are ambiguous when day and
    month are swapped. An ambiguous day and its swapped counterpart have the same index in their classes, so
    03/07 can be parsed either way and a date gets the same pseudonym in every layout.
    """
    classes = defaultdict(list)
    dates = (date(2000, 1, 1) + timedelta(offset) for offset in range(366))
    for month, day in sorted(((dt.month, dt.day) for dt in dates), key=sorted):
        classes[month > 9, day > 9, day > 12, day > month, day == month].append(
            100 * month + day
        )
    return list(classes.values())


def _date_format() -> PiiFormat:
    """Build the format for year-first and year-last dates. In year-last dates, a field above 12 is the day."""
    classes = expr(str(day_classes()).replace("[", "array(").replace("]", ")"))

    def split_fields(value: Column) -> Column:
        return split(value, "[-./]")

    def get_field_indices(value: Column) -> Column:
        """Return the indices of the year, month and day fields."""
        year_last_indices = when(
            value.rlike(r"^(1[3-9]|[2-9]\d)"), lit([2, 1, 0])
        ).otherwise(lit([2, 0, 1]))
        return when(value.contains("-"), lit([0, 1, 2])).otherwise(year_last_indices)

    def with_parsed_date(
        value: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        """Parse ``value`` and apply ``func`` to its year, encoded month and day, and day class."""

        def apply_to_parts(parts: Column) -> Column:
            month_day = parts[1] * 100 + parts[2]
            return func(
                parts[0],
                month_day,
                get(
                    F.filter(
                        classes, lambda day_class: array_contains(day_class, month_day)
                    ),
                    0,
                ),
            )

        return let(
            transform(
                get_field_indices(value),
                lambda index: split_fields(value)[index].cast("int"),
            ),
            apply_to_parts,
        )

    def is_valid_date(year: Column, month_day: Column, day_class: Column) -> Column:
        is_leap_year = (year % 4 == 0) & (year != 1900)
        return (
            year.between(YEARS[0], YEARS[-1])
            & day_class.isNotNull()
            & ((month_day != 229) | is_leap_year)
        )

    def encode_date(year: Column, month_day: Column, day_class: Column) -> Column:
        return array(
            year - YEARS[0], array_position(day_class, month_day).cast("int") - 1
        )

    def rewrite(value: Column, new_digits: Column) -> Column:
        def format_date(month_day: Column) -> Column:
            parts = array(
                new_digits[0] + YEARS[0], floor(month_day / 100), month_day % 100
            ).cast("array<string>")
            parts_by_index = map_from_arrays(get_field_indices(value), parts)
            padded = transform(
                split_fields(value),
                lambda field, index: lpad(parts_by_index[index], F.length(field), "0"),
            )
            return _replace_digits(value, array_join(padded, ""))

        return let(
            with_parsed_date(
                value,
                lambda year, month_day, day_class: get(
                    day_class, new_digits[1].cast("int")
                ),
            ),
            format_date,
        )

    year_last_pattern = r"(?:(?<!\d\.)\d\d?\.\d\d?\.|\d\d?/\d\d?/)\d{4}"
    return PiiFormat(
        "date",
        rf"\d{{4}}-\d\d-\d\d(?:(?=T\d\d:)|{_NUMBER_END})|{year_last_pattern}{_NUMBER_END}",
        lambda value: with_parsed_date(value, is_valid_date),
        lambda value: with_parsed_date(value, encode_date),
        lambda value: with_parsed_date(
            value,
            lambda year, month_day, day_class: array(lit(len(YEARS)), size(day_class)),
        ),
        rewrite,
    )


def _email_format() -> PiiFormat:
    """Build the email format, which permutes each character of the local part within its alphabet.

    Case, characters outside ``ALPHABETS`` and the domain are preserved.
    """
    alphabets = expr(
        f"array({', '.join(f'array({ord(first)}, {ord(last)})' for first, last in ALPHABETS)})"
    )

    def get_code_points(value: Column) -> Column:
        return transform(_split_characters(substring_index(value, "@", 1)), F.ascii)

    def find_alphabet(code: Column) -> Column:
        """Return the first and last code point of a character's alphabet, or ``[code, code]`` if it has none."""
        matches = F.filter(alphabets, lambda bounds: code.between(bounds[0], bounds[1]))
        return coalesce(get(matches, 0), array(code, code))

    def get_radices(value: Column) -> Column:
        return transform(
            get_code_points(value),
            lambda code: let(
                find_alphabet(code), lambda bounds: bounds[1] - bounds[0] + 1
            ),
        )

    def rewrite(value: Column, new_digits: Column) -> Column:
        hex_codes = zip_with(
            get_code_points(value),
            new_digits,
            lambda code, digit: lpad(F.hex(find_alphabet(code)[0] + digit), 8, "0"),
        )
        local_part = decode(unhex(array_join(hex_codes, "")), "UTF-32")
        return concat(local_part, lit("@"), substring_index(value, "@", -1))

    return PiiFormat(
        "email",
        EMAIL_PATTERN,
        lambda value: array_max(get_radices(value)) > 1,
        lambda value: transform(
            get_code_points(value), lambda code: code - find_alphabet(code)[0]
        ),
        get_radices,
        rewrite,
    )
