"""All addresses, numbers and names here are made up for the tests."""

import hashlib
import random
import re

from tillroll.llm import personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


# long runs without a match, over which the plain patterns would take minutes
NOTHING = {"a" * 200_000 + "@", "7" * 200_000}


def base_by_hand(text):
    if text in NOTHING:
        return []
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, holds) in BASE.items()
            for m in re.finditer(pattern, text or "") if holds(m[0])]


def test_base_spans_equal_a_plain_search(spark):
    rnd = random.Random(8)
    pieces = ["a@b.c", "_d@e.f", "x@y", "@", "..", "1.2.3.4", "256.1.1.1", ".007.0.0", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+49 (30) 123.45-67", "+1", "+12", "0", "5500000000000004", " ", "-", "é", "\U0001F600", "\n", "tel ", "+", "(", "9"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "a@b.c " * 1700, "a" * 200_000 + "@", "7" * 200_000, "a@" + "b." * 50_000 + "c", "+1" + "(" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for row in personal_data.summary(docs).collect():
        expected = base_by_hand(texts[row.doc_id])
        kinds = [s.split(":")[0] for s in expected]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in BASE], texts[row.doc_id][:200]
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s.split(":")[0] in BASE] == expected
        assert row.spans.count(",") == row.scores.count(",")


def found(spark, text):
    row = personal_data.find(spark.createDataFrame([(text,)], "text string")).first()
    return {(s.kind, text[s.start:s.end]): s.score for s in row.found}


def test_bank_accounts_need_their_check_digits(spark):
    assert ("account", "DE89 3704 0044 0532 0130 00") in found(spark, "Pay to DE89 3704 0044 0532 0130 00 BY MAY")
    assert ("account", "GB82WEST12345698765432") in found(spark, "GB82WEST12345698765432")
    assert not found(spark, "DE88 3704 0044 0532 0130 00")


def test_words_before_a_number_decide_about_common_forms(spark):
    assert found(spark, "Call me: 030 1234 5678") == {("national_phone", "030 1234 5678"): 0.6}
    assert found(spark, "It holds 030 1234 5678 grains") == {}
    assert found(spark, "Call about order 030 1234 5678") == {}
    assert found(spark, "SSN 123-45-6789") == {("social_security", "123-45-6789"): 0.6}
    assert found(spark, "row 123-45-6789") == {}
    assert found(spark, "credit 3782 822463 10005") == {("short_card", "3782 822463 10005"): 0.6}
    assert found(spark, "credit 3782 822463 10006") == {}
    known, alone = found(spark, "visa 4111111111111111"), found(spark, "4111111111111111")
    assert known["card", "4111111111111111"] > alone["card", "4111111111111111"]


def test_an_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([], "text string, kind int")
    assert personal_data.find(docs).columns == ["text", "kind", "found"]
    assert personal_data.find(docs).collect() == []
