"""Made-up people, addresses and numbers, and what their surrogates keep."""

from __future__ import annotations

import re

import pytest

from railyard.llm import surrogates as s
from tests.llm.rows import documents, odd_texts

# All made up for the test.
TEXT = ("Mr John Smith wrote to Mrs Smith at anna.b@mail5.example.com from 10.1.2.3; "
        "ANNA.B@mail5.example.com called +1 (152) 555-8590 with 4111-1111-1111-1111. господин Иван Петров")


def luhn(number: str) -> int:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def replaced(spark, texts, key="k"):
    return {r.doc_id: r.text for r in s.replace_personal_data(documents(spark, texts), key).collect()}


def test_surrogates_keep_type_form_and_reference(spark):
    got = replaced(spark, [(1, TEXT), (2, "Dear Mr Smith,")])
    for private in ("Smith", "John", "anna", "10.1.2.3", "555-8590", "4111", "Иван", "Петров"):
        assert private.lower() not in got[1].lower()
    found = re.fullmatch(
        r"Mr (\w+n) (\w+) wrote to Mrs (\w+) at (\S+) from ([\d.]+); (\S+) called (\+1 \(\d{3}\) \d{3}-\d{4}) "
        r"with (\d{4}-\d{4}-\d{4}-\d{4})\. господин ([а-яА-Я]+н) ([а-яА-Я]+)", got[1])
    assert found and found[2] == found[3] and found[4].upper() == found[6].upper() and found[4].endswith(".com")
    assert luhn(found[8]) == luhn("4111-1111-1111-1111")
    assert all(int(x) < 256 for x in found[5].split("."))
    assert got[2] == f"Dear Mr {found[2]},"
    assert replaced(spark, [(2, "Dear Mr Smith,")]) == {2: got[2]}
    assert replaced(spark, [(2, "Dear Mr Smith,")], key="other") != {2: got[2]}


def test_distinct_values_stay_distinct(spark, monkeypatch):
    # Few names to draw from, so that many surrogates meet at first.
    monkeypatch.setattr(s, "_LATIN", ("ba", "do", "ki"))
    names = [f"{a}{b}{c}" for a in ("Al", "Be", "Cu", "Do") for b in ("ra", "ne", "so") for c in ("k", "t", "m", "l")]
    got = replaced(spark, [(i, f"Mr {name} came") for i, name in enumerate(names)])
    assert len(set(got.values())) == len(names)


@pytest.mark.parametrize("clean", ["2024-10-12 at 1.5 or 3.2.1", "pages 12, 13 and 14", "", None, "ISBN 9781234567890", "ts 1700000000000",
                                   "version 2023102455", "part 4111 1111 1111 1112", "lot AB12 CDEF 3456 7890", "at 12:30:45:10", "std::fe::x"])
def test_other_text_stays(spark, clean):
    assert replaced(spark, [(1, clean)]) == {1: clean}


def test_odd_rows_stay(spark):
    docs = documents(spark, odd_texts())
    got = s.replace_personal_data(docs, "k")
    assert sorted(map(str, got.drop("replaced").collect())) == sorted(map(str, docs.collect()))
    assert s.replace_personal_data(documents(spark, []), "k").count() == 0


def test_later_and_untitled_mentions_change_alike(spark):
    # All made up for the test.
    got = replaced(spark, [(1, "Mr John Smith came. Smith's car was SMITH red; John left."), (2, "John Smith wrote."),
                           (3, "Hello, my name is Zorvik Quandle. Quandle agrees with Dr. A. Smith-Jones."), (4, "Smithson and a smith")])
    found = re.fullmatch(r"Mr (\w+n) (\w+) came\. (\w+)'s car was (\w+) red; (\w+) left\.", got[1])
    assert found and found[2] == found[3] == found[4].capitalize() and found[1] == found[5] and found[2] != "Smith"
    assert got[2] == f"{found[1]} {found[2]} wrote."
    named = re.fullmatch(r"Hello, my name is (\w+) (\w+)\. (\w+) agrees with Dr\. [A-Z]\. (\w+)\.", got[3])
    assert named and named[2] == named[3] and not {"Zorvik", "Quandle", "Smith"} & set(re.findall(r"\w+", got[3]))
    assert got[4] == "Smithson and a smith"


@pytest.mark.parametrize("number", ["+4915112345678", "phone 5551234567", "+33 6 12 34 56 78", "06 12 34 56 78", "015112345678", "+49 (0)151 1234567"])
def test_phone_numbers_in_any_grouping(spark, number):
    got = replaced(spark, [(1, f"call {number} now")])[1]  # made-up numbers
    assert got != f"call {number} now" and re.sub("[0-9]", "9", got) == re.sub("[0-9]", "9", f"call {number} now")


def test_accounts_and_addresses(spark):
    # Published examples of their forms, no one's own.
    got = replaced(spark, [(1, "pay DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432"), (2, "SSN 123-45-6789."),
                           (3, "from fe80::1ff:fe23:4567:890a and 2001:db8:85a3:0:0:8a2e:370:7334")])
    accounts = re.fullmatch(r"pay (DE\d\d(?: \d{4}){4} \d\d) or (GB\d\d[A-Z]{4}\d{14})", got[1])
    assert accounts and "3704" not in got[1] and "WEST" not in got[1]
    for account in accounts.groups():
        compact = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert re.fullmatch(r"SSN \d{3}-\d\d-\d{4}\.", got[2]) and "123-45-6789" not in got[2]
    assert re.fullmatch(r"from 2001:db8(:[0-9a-f]{4}){6} and 2001:db8(:[0-9a-f]{4}){6}", got[3])


def test_no_plan_shows_the_key(spark, capsys):
    s.replace_personal_data(documents(spark, [(1, TEXT)]), "made-up-key").explain("extended")
    assert "made-up-key" not in capsys.readouterr().out
