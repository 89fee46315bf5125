"""Spans of personal data against plain regular expressions. All data in the texts are made up for the test."""

import random
import re

from fanread.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, found: str) -> bool:
    numbers = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(numbers) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(numbers))) % 10 == 0
    return kind == "email" or 10 <= len(numbers) <= 15


def by_hand(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if confirmed(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(spark, texts: list) -> list[list[tuple]]:
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = personal_data.find_personal_data(documents).collect()
    found = {r["row"]["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in rows}
    assert len(rows) == len(texts)
    return [found[i] for i in range(len(texts))]


def test_spans_match_plain_patterns(spark):
    rng = random.Random(31)
    parts = ["a.b@c.org", "x@y", "@", ".", "-", " ", "_", "1.2.3.4", "256.1.1.1", ".010.0.0.255", "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "+12", "7", "é", "🙂", "\n", "key", "%+", "..", "5500-0000-0000-0004"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "", "no data here", " ".join(["é a@b.org +1 555 010 9999"] * 700), texts[0]]
    for text, found in zip(texts, spans(spark, texts)):
        assert [s for s in found if s[2] in PLAIN] == by_hand(text)
    assert spans(spark, [None, "a@b.org"]) == [[], [(0, 7, "email")]]


def test_checksums_and_context_decide_on_other_kinds(spark):
    iban, wrong = "DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"
    texts = [f"Pay to {iban} NOW", f"Pay to {wrong} NOW", "GB29NWBK60161331926819", "SSN: 123-45-6789", "part 123-45-6789", "Phone (030) 555 0199.", "Order (030) 555 0199.", "fax +49 30 5550199 9"]
    kinds = [[s for s in found if s[2] not in ("card", "ip")] for found in spans(spark, texts)]
    assert kinds[0] == [(7, 7 + len(iban), "iban")] and kinds[2] == [(0, 22, "iban")]
    assert kinds[3] == [(5, 16, "national_id")] and kinds[5] == [(6, 20, "local_phone")]
    assert kinds[1] == kinds[4] == kinds[6] == [] and kinds[7] == [(4, 20, "phone")]


def test_long_texts_take_linear_time(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" + "b." * 150_000, "+1 " + " " * 300_000, "DE89" * 75_000, "a1 " * 100_000, "1-" * 150_000]
    found = spans(spark, runs)
    assert found[0] == found[5] == [] and len(found[2]) == 37_500


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(documents).collect() == []
