import re
import time

import pytest

from facetwork.llm import surrogates as su

# People, numbers and secrets below are made up for the tests.
TEXT = ('Anna Keller (anna.k77@mail3.example.com) called +1 (389) 555-5010 from 203.0.113.9, card 4111 1111 1111 1111; '
        'token = "0123456789abcdef0123456789abcdef01234567". Мария Петрова и Иван Петров. Again ANNA.K77@mail3.example.com, '
        '+1-389-555-5010 and 4111111111111111. Not personal: 1234567812345678, 1.2.3, 2024-01-01, Anna lives.')
KEY = b"k" * 32


def test_finds_entities_in_different_writings():
    found = [(k, v) for _, _, k, v in su.find_entities(TEXT)]
    assert found == [
        ("name", "Anna Keller"), ("email", "anna.k77@mail3.example.com"), ("phone", "+13895555010"), ("ip", "203.0.113.9"),
        ("card", "4111111111111111"), ("secret", "0123456789abcdef0123456789abcdef01234567"), ("name", "Мария Петрова"),
        ("name", "Иван Петров"), ("email", "anna.k77@mail3.example.com"), ("phone", "+13895555010"), ("card", "4111111111111111")]
    for start, end, kind, value in su.find_entities(TEXT):
        if kind != "secret":
            assert [v for *_, v in su.find_entities(TEXT[start:end])] == [value]


@pytest.mark.parametrize("word", ["TOKEN", "API_KEY", "Password", "Secret", "api-key"])
def test_finds_secrets_in_any_case(word):
    assert [(k, v) for _, _, k, v in su.find_entities(f'{word} = "madeUpForThisTest"')] == [("secret", "madeUpForThisTest")]


# Made up for the test, like those above.
@pytest.mark.parametrize("text,found", [
    ("call 389-555-5010 now", [("phone", "3895555010")]), ("at 389.555.5010.", [("phone", "3895555010")]),
    ("from 2001:DB8:0:0:1::7, not aa:bb:cc:dd:ee:ff, 12:30:45:10 or a::b", [("ip6", "2001:db8::1:0:0:7")]),
    ("Anna Keller-Braun wrote 1", [("name", "Anna Keller-Braun")]), ("id 389-555-50101, 1389-555-5010, 389-555.5010", [])])
def test_finds_other_writings(text, found):
    assert [(k, v) for *_, k, v in su.find_entities(text)] == found
    for start, end, kind, value in su.find_entities(text):
        new = su.write_like(text[start:end], su.surrogate(KEY, kind, value, 0), kind)
        assert new != text[start:end] and [k for *_, k, _ in su.find_entities(new)] == [kind]


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_surrogates_keep_type_format_and_identity(spark, monkeypatch, broadcast):
    monkeypatch.setattr(su, "BROADCAST_TEXTS", broadcast)
    df = spark.createDataFrame([(1, TEXT, 5, "a"), (2, TEXT, 6, "b"), (None, None, None, None), (3, "", 1, "c"), (4, "clean", 1, "c"),
                                (5, "x " * 100_000 + "anna.k77@mail3.example.com", 1, "d")],
                               "doc_id long, text string, n_replaced int, surrogate string")
    out = su.replace_personal_data(df, KEY)
    rows = {r.doc_id: r for r in out.collect()}
    assert set(out.columns) == set(df.columns) and len(rows) == 6
    new = rows[1].text
    assert new == rows[2].text and rows[1].n_replaced == 11 and rows[4].text == "clean" and rows[None].text is None
    for _, _, kind, value in su.find_entities(TEXT):
        assert value not in new
    got = list(su.find_entities(new))
    assert [k for _, _, k, _ in got] == [k for _, _, k, _ in su.find_entities(TEXT)]
    assert got[1][3] == got[8][3] and got[2][3] == got[9][3] and got[4][3] == got[10][3] and len({v for *_, v in got}) == 8
    assert re.search(r"called \+1 \(\d{3}\) \d{3}-\d{4} from", new) and re.search(r"card \d{4} \d{4} \d{4} \d{4};", new)
    assert su._NAME_KIND[got[6][3].split()[0]] == ("cyrillic", "f") and su._NAME_KIND[got[7][3].split()[0]] == ("cyrillic", "m")
    assert rows[5].text.endswith(got[1][3]) and rows[5].text.startswith("x x ")
    assert "Not personal: 1234567812345678, 1.2.3, 2024-01-01, Anna lives." in new


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(su, "surrogate", lambda key, kind, value, attempt: str((int(value) + attempt) % 60))
    values = [str(i) for i in range(100, 130)] + ["45"]
    got = su.assign_surrogates(spark.createDataFrame([("ip", v) for v in values], "kind string, value string"), KEY).collect()
    assert len({r.surrogate for r in got}) == len(values) and not {r.surrogate for r in got} & set(values)


def test_empty_table(spark):
    assert su.replace_personal_data(spark.createDataFrame([], "text string"), KEY).count() == 0


def test_masked_secrets_stay_and_nearly_masked_ones_get_surrogates(spark):
    texts = ['password = "********"', *[f'password = "*******{i}"' for i in range(10)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in su.replace_personal_data(df, KEY).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and len(set(got)) == 11 and not set(got[1:]) & set(texts)


def test_long_runs_of_letters_take_linear_time():
    begun = time.monotonic()
    assert [v for *_, v in su.find_entities("QmFzZTY0" * 125_000 + " ann@mail3.example.com")] == ["ann@mail3.example.com"]
    assert time.monotonic() - begun < 5


def test_columns_of_any_name_are_kept(spark):
    df = spark.createDataFrame([(1, TEXT, 7, "a", "b"), (2, "clean", 8, "c", "d")],
                               "_key long, text string, text_key long, surrogates string, Surrogates_ string")
    got = su.replace_personal_data(df, KEY)
    assert got.columns == [*df.columns, "n_replaced"]
    assert sorted((r[0], *r[2:]) for r in got.collect()) == [(1, 7, "a", "b", 11), (2, 8, "c", "d", 0)]
