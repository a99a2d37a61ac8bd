import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest

from flatmart.llm import defaults, queries
from flatmart.llm.feistel import Permutation
from flatmart.llm.pseudonyms import pseudonymize, restore
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
)

# The key and all PII in this file are synthetic test data.
KEY = b"sixteen or more test bytes"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "5500-0000-0000-0004",
    "3782 822463 10005",
]
IBANS = ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"]
PHONES = [
    "+1 (415) 555-0132",
    "415-555-0132",
    "(415) 555-0132",
    "+44 20 7946 0958",
    "+14155550132",
]
DATES = [
    "1984-03-07",
    "03/07/1984",
    "07.03.1984",
    "March 7, 1984",
    "7 March 1984",
    "25/12/1990",
]
OTHER_PII = ["Jo.Doe42@mail.example.com", "a@example.org", "078-05-1120", "192.0.2.17"]
VALID_PII = CARDS + IBANS + PHONES + DATES + OTHER_PII
INVALID_PII = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "000-12-3456",
        "666-12-3456",
        "192.0.2.300",
    ),
    *(
        "1.2.3.4.5",
        "2023-02-30",
        "13/13/2020",
        "115-555-0132",
        "version 4.0",
        "x4111111111111111",
    ),
    *("user@localhost", "3.4111111111111111", "1234567", "+49 123"),
]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def rewrite_texts(
    spark, texts: list[str], operator=pseudonymize, key=KEY, **options
) -> list[str]:
    result_df = operator(make_documents_df(spark, enumerate(texts)), key, **options)
    return [row.text for row in result_df.collect()]


@pytest.fixture(scope="module")
def pseudonym(spark) -> dict[str, str]:
    return dict(zip(VALID_PII, rewrite_texts(spark, VALID_PII)))


@pytest.mark.parametrize("size", [1, 2, 10, 26, 997])
def test_permutation_is_bijective_and_shift_is_reversible_without_fixed_points(size):
    permutation = Permutation(KEY, "test", size)
    assert sorted(map(permutation.encrypt, range(size))) == list(range(size))
    assert all(
        permutation.shift(permutation.shift(value, 1), -1) == value
        for value in range(size)
    )
    assert size == 1 or all(
        permutation.shift(value, 1) != value for value in range(size)
    )


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonym):
    assert all(new != old for old, new in pseudonym.items())
    assert all(
        shape(new) == shape(old) for old, new in pseudonym.items() if "March" not in old
    )


def test_pseudonyms_are_valid(pseudonym):
    for card in (re.sub(r"\D", "", pseudonym[original]) for original in CARDS):
        luhn_digits = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(card))
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    for iban in (pseudonym[original].replace(" ", "") for original in IBANS):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert IPv4Address(pseudonym["192.0.2.17"])
    assert datetime.strptime(pseudonym["25/12/1990"], "%d/%m/%Y").day > 12


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert pseudonym[CARDS[1]].replace(" ", "") == pseudonym[CARDS[0]]
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonym[phone])[-10:]
                for phone in PHONES
                if "0132" in phone
            }
        )
        == 1
    )
    formats = ["%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    dates = {
        datetime.strptime(pseudonym[text], fmt).date()
        for text, fmt in zip(DATES[1:], formats)
    }
    assert dates == {date.fromisoformat(pseudonym[DATES[0]])}


@pytest.mark.parametrize("separator", [" ", ", ", ".\n", " and "])
def test_adjacent_values_are_pseudonymized_and_restored(spark, pseudonym, separator):
    pairs = [(left, right) for left in VALID_PII for right in VALID_PII]
    texts = [separator.join(pair) for pair in pairs]
    pseudonymized = rewrite_texts(spark, texts)
    assert pseudonymized == [separator.join(map(pseudonym.get, pair)) for pair in pairs]
    assert rewrite_texts(spark, pseudonymized, restore) == texts


def test_invalid_pii_is_unchanged(spark):
    assert rewrite_texts(spark, INVALID_PII) == INVALID_PII


def test_key_and_kinds_are_applied_and_validated(spark, pseudonym):
    card, date_text = rewrite_texts(
        spark, [CARDS[0], DATES[0]], key=KEY[::-1], kinds=["card"]
    )
    assert card not in (CARDS[0], pseudonym[CARDS[0]]) and date_text == DATES[0]
    with pytest.raises(ValueError, match="key"):
        rewrite_texts(spark, [], key=b"short")
    with pytest.raises(ValueError, match="kinds"):
        rewrite_texts(spark, [], kinds=["shoe_size"])


def test_preserves_edge_case_rows_and_other_columns(spark, pseudonym):
    prefix = f"{make_random_text(1, 150_000)} {'a' * 100_000}@ {'7' * 100_000} "
    unchanged = [*enumerate(EDGE_CASE_TEXTS)]
    docs_df = make_documents_df(
        spark, [*unchanged, (20, prefix + CARDS[0]), (None, CARDS[0]), (None, CARDS[0])]
    )
    result_df = pseudonymize(docs_df, KEY, count_col="count")
    new_card = pseudonym[CARDS[0]]
    assert result_df.columns == docs_df.columns
    assert [(row.doc_id, row.text, row["count"]) for row in result_df.collect()] == [
        *((*row, 0) for row in unchanged),
        (20, prefix + new_card, 1),
        (None, new_card, 1),
        (None, new_card, 1),
    ]
    assert rewrite_texts(spark, []) == []


def test_query_pseudonymizes_contact_details_with_session_key(spark, messy_dir):
    texts = dict(read_table_rows(messy_dir, "documents", "doc_id", "text"))
    with settings(spark, {defaults.KEY_SETTING: KEY.decode()}):
        result_df = queries.pseudonymized_documents(spark, messy_dir)
    contact_pattern = re.compile(r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    contact_count = 0
    for row in result_df.collect():
        contacts = contact_pattern.findall(texts[row.doc_id] or "")
        contact_count += len(contacts)
        assert row.n_replaced >= len(contacts) and not any(
            contact in row.text for contact in contacts
        )
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
    assert contact_count > 20
    assert {row.doc_id: row.text for row in restore(result_df, KEY).collect()} == texts
