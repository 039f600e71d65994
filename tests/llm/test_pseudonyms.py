"""Tests that pseudonymization preserves format and validity, maps equal values consistently, and is reversible.

All PII and secrets here are synthetic or are published sample numbers.
"""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from inventmap.llm import feistel
from inventmap.llm.jobs import SECRET_CONFIG_KEY, pseudonymized_documents
from inventmap.llm.pseudonyms import pseudonymize, pseudonymize_documents
from tests.llm.plain_pseudonyms import passes_luhn, passes_modulo_97, pseudonymize_text
from tests.llm.support import documents, get_executed_plan, generate_text
from tests.support import input_rows, records, session_settings, sorted_tuples

SECRET = "made up for the tests"

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "202 555 0143": "phone",
    "+12025550143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ipv4",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "25/12/1999": "date",
    "3/7/1985": "date",
    "иван.петров@example.com": "email",
    "张三@example.com": "email",
    "Zoë.Doe42@mail.example.com": "email",
    "zoë.doe42@mail.example.com": "email",
}
PII_LOOKALIKES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2021-02-29",
    "13/13/2020",
    "1850-01-01",
    "x4111111111111111",
    "0.4111111111111111",
    "version 2.0 of 2024",
    "not@mail",
    "__@example.com",
]


def run(spark, texts, secret=SECRET, **options) -> list[dict]:
    input_df = documents(spark, enumerate(texts))
    result = input_df.select(
        "doc_id", pseudonymize(col("text"), secret, **options).alias("new")
    )
    return [
        row["new"] for row in sorted(records(result), key=lambda row: row["doc_id"])
    ]


def extract_texts(results: list[dict]) -> list[str]:
    return [result["text"] for result in results]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> list[str]:
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, dict]:
    values = [*VALID_PII, *PII_LOOKALIKES]
    return dict(zip(values, run(spark, values)))


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_preserves_format_and_validity(pseudonyms, value):
    pseudonym = pseudonyms[value]["text"]
    assert pseudonyms[value]["kinds"] == [VALID_PII[value]]
    assert pseudonym != value and shape(pseudonym) == shape(value)
    if VALID_PII[value] == "card":
        assert passes_luhn(digits(pseudonym)) and pseudonym[0] == value[0]
    elif VALID_PII[value] == "iban":
        assert passes_modulo_97(pseudonym)
    elif VALID_PII[value] == "ipv4":
        assert all(int(octet) <= 255 for octet in pseudonym.split("."))


@pytest.mark.parametrize("value", PII_LOOKALIKES)
def test_invalid_values_are_unchanged(pseudonyms, value):
    assert pseudonyms[value] == {"text": value, "kinds": []}


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    mapping = {value: result["text"] for value, result in pseudonyms.items()}
    assert digits(mapping["4111 1111 1111 1111"]) == mapping["4111111111111111"]
    assert digits(mapping["DE89 3704 0044 0532 0130 00"]) == digits(
        mapping["DE89370400440532013000"]
    )
    assert (
        digits(mapping["+1 (202) 555-0143"])
        == "1" + digits(mapping["202-555-0143"])
        == digits(mapping["+12025550143"])
    )
    assert (
        mapping["Zoë.Doe42@mail.example.com"].lower()
        == mapping["zoë.doe42@mail.example.com"]
    )
    date_formats = {
        "2020-02-29": "%Y-%m-%d",
        "29.02.2020": "%d.%m.%Y",
        "02/29/2020": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(mapping[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_adjacent_values_are_pseudonymized_independently(spark, pseudonyms):
    texts = [separator.join(VALID_PII) for separator in (" ", ".\n", "!! ")]
    expected = [
        separator.join(pseudonyms[value]["text"] for value in VALID_PII)
        for separator in (" ", ".\n", "!! ")
    ]
    assert extract_texts(run(spark, texts)) == expected
    assert extract_texts(run(spark, expected, restore=True)) == texts
    assert not set(extract_texts(run(spark, list(VALID_PII), secret="another"))) & set(
        extract_texts(pseudonyms.values())
    )


def test_surrounding_text_does_not_affect_pseudonyms(spark, pseudonyms):
    cases = [
        ("order 2024 {}", "4111 1111 1111 1111"),
        ("7001 7002 {} 1225", "4111 1111 1111 1111"),
        ("pay {} 100 EUR", "BE68 5390 0754 7034"),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("电话{}。", "202-555-0143"),
        ("请写信给{}谢谢", "zoë.doe42@mail.example.com"),
        ("5000 6000 7000 {}", "2020-02-29"),
    ]
    actual = run(spark, [template.format(value) for template, value in cases])
    assert actual == [
        {**pseudonyms[value], "text": template.format(pseudonyms[value]["text"])}
        for template, value in cases
    ]


def test_date_has_same_pseudonym_in_every_format(spark):
    date_formats = [
        "{0:%Y-%m-%d}",
        "{0:%d.%m.%Y}",
        "{0:%d/%m/%Y}",
        "{0:%m/%d/%Y}",
        "{0.month}/{0.day}/{0.year}",
    ]
    dates = [date(1999, 7, 1) + timedelta(offset) for offset in range(500)]
    template = " or ".join(date_formats)
    actual = extract_texts(run(spark, list(map(template.format, dates))))
    assert actual == [template.format(date.fromisoformat(text[:10])) for text in actual]
    assert len(set(actual)) == len(dates) and len({text[:4] for text in actual}) > 150


def test_job_matches_reference_on_pii_mixed_with_other_numbers(spark, tmp_path):
    rng = random.Random(8)

    def generate_token() -> str:
        mutated_pii = re.sub(
            r"\d(?=\d?\d?$)",
            lambda _: str(rng.randrange(10)),
            rng.choice(list(VALID_PII)),
        )
        numbers = (
            str(rng.randrange(10 ** rng.choice([2, 3, 4, 4, 4]))) for _ in range(3)
        )
        return rng.choice([rng.choice(list(VALID_PII)), mutated_pii, "and", *numbers])

    texts = [
        " ".join(generate_token() for _ in range(rng.randrange(12))) for _ in range(600)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with session_settings(spark, {SECRET_CONFIG_KEY: SECRET}):
        actual = dict(
            sorted_tuples(
                pseudonymized_documents(spark, str(tmp_path)), "doc_id", "text"
            )
        )
    assert actual == {
        doc_id: pseudonymize_text(text, SECRET) for doc_id, text in enumerate(texts)
    }


def test_pseudonyms_are_unique_and_reversible(spark):
    rng = random.Random(3)
    values = {
        (date(1999, 1, 1) + timedelta(days)).strftime("%d/%m/%Y") for days in range(400)
    }
    values |= {
        f"{rng.randint(1, 665):03d}-{rng.randint(1, 99):02d}-0001" for _ in range(300)
    }
    values |= {f"10.0.0.{octet}" for octet in range(256)} | {
        f"{letter}@example.org" for letter in "abcXYZ"
    }
    results = run(spark, sorted(values))
    assert all(result["kinds"] for result in results) and len(
        set(extract_texts(results))
    ) == len(values)
    assert extract_texts(run(spark, extract_texts(results), restore=True)) == sorted(
        values
    )


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    domain = [([a, b, c],) for a in range(3) for b in range(10) for c in range(7)]
    input_df = spark.createDataFrame(domain, "digits array<bigint>")
    permuted_df = input_df.select(
        "digits",
        feistel.permute(col("digits"), lit([3, 10, 7]), lit("key")).alias("new"),
    )
    assert sorted_tuples(permuted_df, "new") == sorted_tuples(domain)
    assert permuted_df.where("digits = new").count() < 10


def test_handles_edge_case_rows_and_preserves_columns_without_python_udfs_or_shuffle(
    spark, pseudonyms
):
    long_text = (
        generate_text(1, 50_000)
        + " "
        + "7" * 100_000
        + " "
        + "a." * 50_000
        + " 1111" * 20_000
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "192.0.2.44"),
        (3, "plain"),
        (3, "plain"),
        (4, long_text + " 192.0.2.44"),
    ]
    input_df = documents(spark, rows, clashing=True)
    result = pseudonymize_documents(input_df, SECRET)
    pseudonym = pseudonyms["192.0.2.44"]["text"]
    expected = [
        (doc_id, text and text.replace("192.0.2.44", pseudonym))
        for doc_id, text in rows
    ]
    assert result.columns == input_df.columns and sorted_tuples(
        result, "doc_id", "text"
    ) == sorted_tuples(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
    assert sorted_tuples(pseudonymize_documents(documents(spark, []), SECRET)) == []


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(col("text"), "")


def test_job_replaces_pii_and_is_reversible_with_session_secret(spark, data_dir):
    with session_settings(spark, {SECRET_CONFIG_KEY: SECRET}):
        result = pseudonymized_documents(spark, data_dir).toArrow()
    original_texts = {
        row["doc_id"]: row["text"] for row in input_rows(data_dir, "documents")
    }
    for row in records(result):
        pii_values = re.findall(
            r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}",
            original_texts[row["doc_id"]] or "",
        )
        assert not any(value in row["text"] for value in pii_values)
        assert (row["n_replaced"] == 0) == (
            row["text"] == original_texts[row["doc_id"]]
        )
    restored_df = pseudonymize_documents(
        spark.createDataFrame(result), SECRET, restore=True
    )
    assert dict(sorted_tuples(restored_df, "doc_id", "text")) == original_texts
