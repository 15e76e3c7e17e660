"""Test that pseudonymization is format-preserving, consistent and reversible.

All card numbers, accounts, phone numbers and addresses in this file are synthetic test data.
"""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tarjetero.llm import plans
from tarjetero.llm.feistel import FeistelCipher
from tarjetero.llm.pii import pseudonymize
from tarjetero.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import read_stored_rows

KEY = "made-up key"
EXAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "phone": ["+1 (988) 555-2485", "988-555-2485", "+44 20 7946 0958", "+4520123456"],
    "email": ["ana.Perez+7@mail8.example.com", "ANA.PEREZ+7@MAIL8.EXAMPLE.COM"],
    "ipv4": ["203.0.113.45", "255.99.100.9"],
    "ssn": ["219-09-9999", "667-01-0001"],
    "date": [
        "2024-02-29",
        "29/02/2024",
        "29.02.2024",
        "02/29/2024",
        "1800/01/01",
        "2199-12-31",
    ],
}
NON_PII_TEXTS = [
    "4111111111111112 9000000000000001",
    "0.4111111111111111",
    "x4111111111111111",
    "GB83WEST12345698765432",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "666-12-3456 000-12-3456 219-00-9999 900-12-3456",
    "2023-02-29 1799-12-31 13/13/2020 0012-01-01 00/00/0000",
    "version 4.0, page 12, +12 34",
    "٤١١١١١١١١١١١١١١١ @handle a@b",
]


def run_masking(spark, texts, key=KEY, reverse=False):
    result = pseudonymize(documents(spark, enumerate(texts)), key, reverse=reverse)
    return sorted(result.select("doc_id", "masked_text", "findings").collect())


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    terms = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def test_feistel_cipher_is_an_invertible_permutation(spark):
    plaintext_df = spark.range(3 * 7 * 10).selectExpr(
        "array(id % 3, id DIV 3 % 7, id DIV 21) AS plain"
    )
    radices = lit([3, 7, 10])
    encrypted_df = plaintext_df.withColumn(
        "moved", FeistelCipher(KEY).permute(col("plain"), radices, "test")
    )
    decrypted_col = FeistelCipher(KEY, inverse=True).permute(
        col("moved"), radices, "test"
    )
    rows = encrypted_df.withColumn("back", decrypted_col).collect()
    assert sorted(row.moved for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.moved == row.plain for row in rows) < 10


def test_pseudonyms_are_format_preserving_and_consistent_for_each_pii_type(spark):
    examples = [
        (pii_type, value) for pii_type, values in EXAMPLES.items() for value in values
    ]
    rows = run_masking(spark, [f"See {value}, or ({value})." for _, value in examples])
    pseudonyms = {}
    for (pii_type, value), row in zip(examples, rows):
        pseudonyms[value] = row.findings[0].pseudonym
        assert row.findings == [(pii_type, pseudonyms[value])] * 2
        assert row.masked_text == f"See {pseudonyms[value]}, or ({pseudonyms[value]})."
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)

    assert all(passes_luhn(pseudonyms[card]) for card in EXAMPLES["card"])
    for iban in (pseudonyms[value].replace(" ", "") for value in EXAMPLES["iban"]):
        assert (
            int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
            == 1
        )
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (988) 555-2485"]) == "1" + extract_digits(
        pseudonyms["988-555-2485"]
    )
    assert len({pseudonyms[address].lower() for address in EXAMPLES["email"]}) == 1
    assert (
        f"{date.fromisoformat(pseudonyms['2024-02-29']):%d/%m/%Y}"
        == pseudonyms["29/02/2024"]
    )
    assert datetime.strptime(pseudonyms["02/29/2024"], "%m/%d/%Y").day > 12


def test_pseudonyms_are_reversible_and_key_dependent(spark):
    rng = random.Random(5)
    texts = [" and ".join(values) for values in EXAMPLES.values()]
    for _ in range(300):
        day = date(1800, 1, 1) + timedelta(rng.randrange(146_097))
        address = ".".join(str(rng.randrange(256)) for _ in range(4))
        ssn = f"{rng.randrange(1000):03}-{rng.randrange(100):02}-{rng.randrange(10_000):04}"
        texts.append(
            f"{day}T10:00 {day:%m/%d/%Y}; {address}; {ssn}; {rng.randrange(10**16)}"
        )
    masked_texts = [row.masked_text for row in run_masking(spark, texts)]
    assert all(masked != original for masked, original in zip(masked_texts, texts))
    assert [
        row.masked_text for row in run_masking(spark, masked_texts, reverse=True)
    ] == texts
    assert not {
        row.masked_text for row in run_masking(spark, texts, "another key")
    } & set(masked_texts)


def test_non_pii_text_is_unchanged(spark):
    texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        "7" * 300_000,
        "a." * 300_000 + "@",
        "1 " * 300_000,
    ]
    assert [row[1:] for row in run_masking(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_long_duplicate_texts_are_fully_masked(spark):
    first, second = run_masking(
        spark, ["filler " * 50_000 + "203.0.113.45 " * 3000] * 2
    )
    assert first[1:] == second[1:] and len(first.findings) == 3000
    assert "203.0.113.45" not in first.masked_text


def test_empty_input_clashing_columns_and_empty_key(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []
    docs = with_clashing_columns(
        documents(spark, [(None, "a")]), "masked_text", "findings"
    )
    assert_extra_columns_preserved(pseudonymize(docs, KEY))
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_job_masks_all_pii_without_python_udfs_or_shuffles(spark, corpus, capsys):
    with settings(spark, {plans.PSEUDONYM_SECRET_CONF_KEY: KEY}):
        result = plans.pii_pseudonyms(spark, corpus)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    masked_by_id = {row.doc_id: row for row in result.collect()}
    pii_pattern = r"[\w.]+@[\w.]+\w|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\+1 \(\d+\) \d+-\d+"
    for doc_id, text, *_ in read_stored_rows(corpus, "documents"):
        row, values = masked_by_id[doc_id], re.findall(pii_pattern, text or "")
        values = [
            v for v in values if not v.isdigit() or v[0] in "23456" and passes_luhn(v)
        ]
        assert row.n_replaced == len(values) and (row.text == text) == (not values)
        assert not any(value in row.text for value in values)
