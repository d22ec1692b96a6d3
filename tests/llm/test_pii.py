"""Test PII replacement with surrogates. All names, numbers and credentials are synthetic."""

import re
from ipaddress import ip_address

import pytest

from flightmart.llm.entities import GIVEN_NAMES
from flightmart.llm.pii import replace_pii
from flightmart.llm.surrogates import assign_surrogates
from flightmart.operators import joins
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.rows import make_df

# Each case is (mention, PII kind, regex that the surrogate must match).
PII_CASES = [
    ("Jo.34@mail7.example.com", "email", r"[A-Z][a-z]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    ("иван@почта.рф", "email", r"[а-я]{4}@[а-я]{5}\.рф"),
    ("田中@example.jp", "email", r"[一-鿿]{2}@[a-z]{7}\.jp"),
    ("+1 (017) 555-7713", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("+49 30 1234567", "phone", r"\+49 \d\d \d{7}"),
    ("415-555-0100", "phone", r"\d{3}-\d{3}-\d{4}"),
    ("192.0.2.17", "ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    (
        "2001:db8:0:0:0:ff00:42:8329",
        "ipv6",
        r"\d{4}:[a-f]{2}\d(:\d){3}:[a-f]{2}\d\d:\d\d:\d{4}",
    ),
    ("2001:db8::8a2e:7334", "ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("000-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
]


def run_replace_pii(spark, samples, key="key") -> list:
    return collect_by_id(
        replace_pii(make_documents_df(spark, samples), key), "text", "spans"
    )


@pytest.fixture(scope="module")
def surrogates(spark) -> list:
    [(text, spans)] = run_replace_pii(
        spark, ["😀 " + ", or ".join(mention for mention, *_ in PII_CASES)]
    )
    assert text == "😀 " + ", or ".join(span.surrogate for span in spans)
    assert all(text[span.start :].startswith(span.surrogate) for span in spans)
    return spans


def test_surrogates_preserve_kind_script_and_format(surrogates):
    for (mention, kind, pattern), span in zip(PII_CASES, surrogates, strict=True):
        assert span.kind == kind and span.surrogate != mention
        assert re.fullmatch(pattern, span.surrogate), span


def test_surrogates_pass_ip_luhn_and_iban_validation(surrogates):
    by_kind = {span.kind: span.surrogate.replace(" ", "") for span in surrogates}
    assert ip_address(by_kind["ipv4"]) and ip_address(by_kind["ipv6"])
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(by_kind["card"]))
    ]
    assert sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    rotated_iban = by_kind["iban"][4:] + by_kind["iban"][:4]
    assert int("".join(str(int(char, 36)) for char in rotated_iban)) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    samples = [
        "Smith left. Mary Smith and John Smith wrote to Mary.",
        "Mrs. Smith",
        "Анна Иванова",
    ]
    english, titled, russian = (text for text, _ in run_replace_pii(spark, samples))
    pattern = r"(\w+) left\. (\w+) \1 and (\w+) \1 wrote to \2\."
    surname, female_name, male_name = re.fullmatch(pattern, english).groups()
    assert surname != "Smith" and titled == f"Mrs. {surname}"
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Mary"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
    given_name, family_name = russian.split()
    assert given_name in GIVEN_NAMES["Cyrillic", "female"].split()
    assert re.fullmatch("[А-Я][а-я]{3}ова", family_name) and family_name != "Иванова"


def test_replaces_surname_after_unknown_given_name_or_initial(spark):
    expected_patterns = {
        "Mrs Helga Brandt left, said Brandt.": r"Mrs (?!Helga)\w+ (?!Brandt)(\w+) left, said \1\.",
        "John F. Miller met Miller.": r"(?!John )\w+ F\. (?!Miller)(\w+) met \1\.",
        "Carmen García López vino.": r"(?!Carmen)\w+ (?!García)\w+ (?!López)\w+ vino\.",
        "Mary Stone John Baker": r"(?!Mary)\w+ (?!Stone)\w+ (?!John )\w+ (?!Baker)\w+",
        "Charles I. The end of feed::add.": r"Charles I\. The end of feed::add\.",
    }
    for (text, _), pattern in zip(
        run_replace_pii(spark, list(expected_patterns)),
        expected_patterns.values(),
        strict=True,
    ):
        assert re.fullmatch(pattern, text)


def test_surrogates_are_consistent_across_formats_and_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    samples = ["415-555-0100 AB@EXAMPLE.ORG", *["(415) 555 0100 ab@example.org"] * 50]
    normalized_texts = {
        re.sub(r"\W", "", text).lower() for text, _ in run_replace_pii(spark, samples)
    }
    assert len(normalized_texts) == 1


def test_secret_surrogates_depend_on_key_and_clean_texts_are_unchanged(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 4.0 or 1.2.3.4.5 of 2023-10-24, token = next",
        "Mary had a lamb",
    ]
    samples = ['TOKEN = "04DBEBAB91AB85687D33EEAA"!', *clean_texts]
    [(key1_text, _), *clean_results], [(key2_text, _), *_] = run_replace_pii(
        spark, samples
    ), run_replace_pii(spark, samples, "2")
    assert (
        re.fullmatch('TOKEN = "[0-9A-F]{24}"!', key1_text)
        and len({key1_text, key2_text, samples[0]}) == 3
    )
    assert clean_results == [(text, []) for text in clean_texts]


def test_surrogates_do_not_collide_when_value_space_is_nearly_exhausted(spark):
    surnames = [consonant + vowel for consonant in "bcdfghjklmnp" for vowel in "aeiou"]
    entities_df = make_df(
        spark,
        "kind string, value string",
        [("surname", surname) for surname in surnames],
    )
    assigned = [
        row.surrogate for row in assign_surrogates(entities_df, "key").collect()
    ]
    assert len({*assigned, *surnames}) == 2 * len(surnames) == 2 * len(assigned)
    assert min(map(len, assigned)) == 2 < max(map(len, assigned))
