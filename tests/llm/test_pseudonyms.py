import re
import time
from datetime import date

import pytest

from retailkit.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_documents

KEY = b"made up for the test"


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_permutation(size):
    assert sorted(permute(v, size, KEY, "x") for v in range(size)) == list(range(size))


# All values are made up for the test.
VALID = {
    "4111 1111 1111 1111": r"(\d{4} ){3}\d{4}",
    "4845168114407329": r"\d{16}",
    "+1 (171) 555-2028": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "555.123.4567": r"\d{3}\.\d{3}\.\d{4}",
    "555 123 4567": r"\d{3} \d{3} \d{4}",
    "1-800-555-1234": r"1-\d{3}-\d{3}-\d{4}",
    "06 12 34 56 78": r"0\d( \d\d){4}",
    "020 7946 0958": r"0\d\d \d{4} \d{4}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "64.147.79.24": r"(\d{1,3}\.){3}\d{1,3}",
    "2024-02-29": r"\d{4}-\d\d-\d\d",
    "31/12/1999": r"\d\d/\d\d/\d{4}",
    "The.72@mail3.example.com": r"[A-Z][a-z]{2}\.\d\d@mail3\.example\.com",
}
INVALID = [
    "4845168114407328", "9807915762804490", "2023-02-29", "300.1.2.3", "DE88 3704 0044 0532 0130 00",
    "666-45-6789", "version 3.14", "1234567", "01-13-2024", "000-12-3456", "a1b2c3d4e5f60718", "32/13/1999",
]


@pytest.mark.parametrize("value", VALID)
def test_same_format_and_linked(value):
    new, count = pseudonymise(f"See {value}. Again: {value}, end", KEY)
    first, second = re.fullmatch(r"See (.+)\. Again: (.+), end", new).groups()
    assert count == 2 and first == second != value
    assert re.fullmatch(VALID[value], first)
    # The pseudonym is valid too, so it is found and changed again.
    assert pseudonymise(first, KEY)[1] == 1
    assert pseudonymise(value, b"another key")[0] != first


@pytest.mark.parametrize("value", INVALID)
def test_other_numbers_stay(value):
    text = f"See {value} there"
    assert pseudonymise(text, KEY) == (text, 0)


def test_check_digits_and_dates_remain_valid():
    for k in range(50):
        payload = f"4{k:014}"
        new = pseudonymise(payload + luhn_digit(payload), KEY)[0]
        assert luhn_digit(new[:-1]) == new[-1]
        date.fromisoformat(pseudonymise(f"19{k:02}-01-{k % 28 + 1:02}", KEY)[0])


def test_values_keep_their_link_across_formats():
    spaced, plain = (pseudonymise(v, KEY)[0] for v in ("4111 1111 1111 1111", "4111111111111111"))
    assert spaced.replace(" ", "") == plain
    numbers = "555-123-4567", "(555) 123-4567", "1.555.123.4567", "+1 555 123 4567"
    assert len({re.sub(r"\D", "", pseudonymise(v, KEY)[0])[-10:] for v in numbers}) == 1
    day = pseudonymise("2024-01-05", KEY)[0]
    assert pseudonymise("at 2024-01-05T10:00:00Z", KEY) == (f"at {day}T10:00:00Z", 1)
    assert pseudonymise("7536784127813050 4845168114407329", KEY)[1] == 2


# Accounts are the published examples of their countries.
@pytest.mark.parametrize("text", [
    "BE68 5390 0754 7034 BIC GKCCBEBB", "BE68539007547034 BIC", "ES91 2100 0418 4502 0005 1332 BBVA",
    "REF AB12 BE68 5390 0754 7034 BANK", "NO93 8601 1117 947 DNB",
])
def test_words_beside_an_iban_stay(text):
    new, count = pseudonymise(text, KEY)
    assert count == 1 and new != text
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)


def test_ibans_in_a_row():
    new, count = pseudonymise("BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332", KEY)
    assert count == 2 and pseudonymise(new, KEY)[1] == 2


def test_documents(documents):
    long = "word " * 100_000 + "10.0.0.1"
    docs = documents([(1, "call +1 (171) 555-2028"), (2, None), (3, ""), (4, "clean text 12"), (5, long),
                      (1, "call +1 (171) 555-2028"), (None, "x")])
    found = pseudonymise_documents(docs, "key", count_col="kept")
    assert sorted(found.columns) == sorted(docs.columns)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, None: 0}
    assert rows[2].text is None and rows[4].text == "clean text 12" and len(rows[5].text) > 500_000
    assert found.count() == 7
    assert pseudonymise_documents(docs.limit(0), "key").count() == 0
    with pytest.raises(ValueError):
        pseudonymise_documents(docs, "")


def test_time_grows_with_the_values():
    """All addresses are made up; twice the values take about twice the time."""
    def seconds(values):
        text = " ".join(f"10.{k % 250}.{k // 250}.7" for k in range(values))
        begin = time.perf_counter()
        assert pseudonymise(text, b"key")[1] == values
        return time.perf_counter() - begin

    assert seconds(40_000) < 3 * seconds(20_000)
