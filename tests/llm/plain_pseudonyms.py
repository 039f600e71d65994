"""Pure-Python reference pseudonymizer: try every span between word boundaries, left to right, longest first."""

import hashlib
import re
from datetime import date
from functools import cache
from ipaddress import IPv4Address
from itertools import product

from inventmap.llm.personal_formats import ALPHABETS, day_classes


def permute_digits(digits: list[int], radices: list[int], key: str) -> list[int]:
    def sha256_hex(*parts) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    for round_no in range(10):
        seed = sha256_hex(key, len(digits), round_no, *digits[1 - round_no % 2 :: 2])
        for i in range(round_no % 2, len(digits), 2):
            digits[i] = (digits[i] + int(sha256_hex(seed, i)[:15], 16)) % radices[i]
    return digits


def replace_digits(value: str, digits) -> str:
    digits = iter(digits)
    return re.sub(r"\d", lambda _: str(next(digits)), value)


def pseudonymize_digits(value: str, key: str, digit_slice: slice) -> str:
    digits = list(map(int, re.findall(r"\d", value)))
    digits[digit_slice] = permute_digits(digits[digit_slice], [10] * len(digits), key)
    return replace_digits(value, digits)


def passes_luhn(value: str) -> bool:
    digits = re.findall(r"\d", value)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def passes_modulo_97(value: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in (value[4:] + value[:4]).replace(" ", "")))
        % 97
        == 1
    )


def is_ssn(value: str) -> bool:
    return bool(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value))


def is_parseable(target_type: type, *args) -> bool:
    try:
        return bool(target_type(*args))
    except ValueError:
        return False


def pseudonymize_date(value: str, key: str) -> str | None:
    """Pseudonymize a date. Unlike the operator, this always parses ambiguous dates as day-first."""
    fields = re.split(r"\D", value)
    for layout in ["ymd"] if "-" in value else ["dmy", "mdy"]:
        year, month, day = (int(fields[layout.index(part)]) for part in "ymd")
        if 1900 <= year < 2100 and is_parseable(date, year, month, day):
            [days] = (days for days in day_classes() if 100 * month + day in days)
            digits, new_ymd = [year - 1900, days.index(100 * month + day)], (0, 0, 0)
            while not is_parseable(date, *new_ymd):
                digits = permute_digits(digits, [200, len(days)], key)
                new_ymd = 1900 + digits[0], *divmod(days[digits[1]], 100)
            parts = (
                str(new_ymd["ymd".index(part)]).zfill(len(field))
                for part, field in zip(layout, fields)
            )
            return replace_digits(value, "".join(parts))
    return None


@cache
def pseudonym(value: str, key: str) -> str | None:
    if re.fullmatch(r"[\w.]+@[a-z.]+", value):
        name, domain = value.split("@")
        ranges = [
            list(
                map(
                    ord,
                    next(
                        (bounds for bounds in ALPHABETS if bounds[0] <= c <= bounds[1]),
                        c * 2,
                    ),
                )
            )
            for c in name
        ]
        permuted = permute_digits(
            [ord(c) - low for c, (low, _) in zip(name, ranges)],
            [b - a + 1 for a, b in ranges],
            f"{key}email",
        )
        return (
            "".join(chr(low + digit) for digit, (low, _) in zip(permuted, ranges))
            + f"@{domain}"
        )
    if re.fullmatch(
        r"(BE|DE|GB)\d\d(\w{12,18}|( \w{4}){3}( \w{4} \w\w)?)", value
    ) and passes_modulo_97(value):
        permuted = pseudonymize_digits(value, f"{key}iban", slice(2, None))
        iban = next(
            filter(
                passes_modulo_97,
                (f"{permuted[:2]}{check:02d}{permuted[4:]}" for check in range(2, 99)),
            )
        )
        return (
            iban
            if (len(value.replace(" ", "")) == 16) == value.startswith("BE")
            else None
        )
    if re.fullmatch(r"\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4}", value):
        return pseudonymize_date(value, f"{key}date")
    if is_parseable(IPv4Address, value):
        choices = [
            [str(n) for n in range(256) if len(str(n)) == len(octet)]
            for octet in value.split(".")
        ]
        permuted = permute_digits(
            list(map(list.index, choices, value.split("."))),
            list(map(len, choices)),
            f"{key}ipv4",
        )
        return ".".join(map(list.__getitem__, choices, permuted))
    if is_ssn(value):
        while not is_ssn(value := pseudonymize_digits(value, f"{key}ssn", slice(None))):
            pass
        return value
    if re.fullmatch(
        r"(\+1 )?(\(\d{3}\) |\d{3}[ -])\d{3}[ -]\d{4}|\+1\d{10}|\+44( ?\d){10}", value
    ):
        return pseudonymize_digits(value, f"{key}phone", slice(-10, None))
    if re.fullmatch(
        r"(?!19|20)(\d{13,19}|\d{4}( \d{4}){3}|\d{4}-\d{6}-\d{5})", value
    ) and passes_luhn(value):
        permuted = pseudonymize_digits(value, f"{key}card", slice(1, -1))
        return next(
            filter(passes_luhn, (f"{permuted[:-1]}{check}" for check in range(10)))
        )
    return None


def pseudonymize_text(text: str, secret: str) -> str:
    key = hashlib.sha256(secret.encode()).hexdigest()
    last_match_end = 0
    word_spans = [match.span() for match in re.finditer(r"[+(]?\w+(\.\w+)*", text)]
    for (start, _), (_, end) in product(word_spans, reversed(word_spans)):
        if last_match_end <= start < end and (
            replacement := pseudonym(text[start:end], key)
        ):
            text, last_match_end = text[:start] + replacement + text[end:], end
    return text
