"""Personal data against plain regular expressions; all addresses and numbers are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from lotwise.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def strict_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if passes(kind, m.group())]


def spans(spark, texts):
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = pd.find_personal_data(table).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(texts)))
    return {r["id"]: [(pd.KINDS[s["kind"]], s["start"], s["stop"], s["strict"]) for s in r["spans"]] for r in rows}


def test_strict_finds_equal_plain_expressions(spark):
    draw = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "23", "255", "0256", " ", "4111 1111 1111 1111", "x@y.z", "+1 (555) 010-9999", "10.0.0.1", "é", "\U0001f600", "\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(1500)]
    texts += [None, "", "7" * 3000, "a." * 1500, "+1" * 1500, "1 " * 1500, "a@b.c " * 1000]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        assert [s[:3] for s in found[i] if s[3]] == strict_spans(text), text


def test_very_long_runs(spark):
    found = spans(spark, ["7" * 2_000_000, "a." * 1_000_000, "+1" * 500_000, "1 " * 1_000_000 + "a@b.c", "+1 555 010 9999\n" * 50_000])
    assert [len(found[i]) for i in range(5)] == [0, 0, 0, 1, 50_000]
    assert found[3] == [("email", 2_000_000, 2_000_005, True)]


def test_loose_forms_are_added_and_other_numbers_left(spark):
    draw = random.Random(3)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    texts = []
    for i in range(240):
        phone = f"({draw.randint(200, 999)}) {digits(3)}-{digits(4)}"
        # Plenty of ordinary rows to learn from: personal data with its name near, other numbers with theirs.
        texts.append([f"Please call +1 {phone} today", f"mail to user{i}@mail.example.com now", f"serial={digits(16)}x", f"build 300.{i}.400.{digits(3)}"][i % 4])
    hidden = [
        ("call (212) 555-0188 today", "(212) 555-0188"), ("mail to jane(at)mail.example.com now", "jane(at)mail.example.com"),
        ("call +1 (212) 555-0188 10.20.30.40 99999 today", "+1 (212) 555-0188"),
    ]
    found = spans(spark, texts + [text for text, _ in hidden])
    for i, (text, wanted) in enumerate(hidden, len(texts)):
        assert wanted in [text[a:b] for _, a, b, strict in found[i] if not strict], text
    # A tenth of all numbers has a right check digit by chance and counts as a card.
    assert [(texts[i], s) for i in range(240) if i % 4 > 1 for s in found[i] if not s[3]] == []


def test_reliabilities_tell_good_labelers_from_guessing_ones(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(4000):
        personal = draw.random() < 0.3
        rows.append([(1 if draw.random() < (right if personal else 1 - right) else -1) for right in (0.95, 0.9, 0.5, 0.85)])
    votes = spark.createDataFrame([(r,) for r in rows], "votes array<int>").groupBy("votes").agg(F.count("*").alias("n"))
    model = votes.agg(pd.reliabilities(F.collect_list(F.struct("votes", "n"))).alias("model")).first()["model"]
    assert abs(model["share"] - 0.3) < 0.05
    for rate, right in zip(model["rates"], (0.95, 0.9, 0.5, 0.85)):
        assert abs(rate["personal"] - right) < 0.06 and abs(rate["other"] - (1 - right)) < 0.06


def test_empty_table(spark):
    assert spans(spark, []) == {}
