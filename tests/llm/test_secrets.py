"""Secrets found among look-alikes. All credentials here are made up for the test."""

from __future__ import annotations

import random

import pytest

from gatehouse.llm import secrets

WORDS = "the of and tion with ther here that station international understanding responsibility".split()


def made_up(seed):
    """Texts with made-up secrets: (doc_id, text, secrets in it)."""
    random.seed(seed)
    rows = []
    for n in range(600):
        words = random.choices(WORDS, k=60)
        value = "".join(random.choices("0123456789abcdef", k=40))
        key = "AKIA" + "".join(random.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
        put, hidden = random.choice([
            (f'token = "{value}"', [value]), (f"password={value[:18]}", [value[:18]]), (key, [key]), (f"commit {value}", []),
            ("someone.else@mail.example.com", []), ("4041894974608795", []), ("INTERNATIONALSTATION", []), ("", []),
        ])
        words.insert(random.randrange(60), put)
        rows.append((n, " ".join(words), hidden))
    return rows


@pytest.fixture(scope="module")
def rows():
    return [*made_up(1), (700, None, []), (701, "", []), (None, "password=0a1b2c3d4e5f6a7b8c end", ["0a1b2c3d4e5f6a7b8c"])]


def test_finds(spark, rows):
    documents = spark.createDataFrame([(d, t, 1) for d, t, _ in rows], "doc_id long, text string, length int")
    found = secrets.find_secrets(documents).collect()
    want = {(d, v) for d, _, hidden in rows for v in hidden}
    got = {(r.doc_id, r.value) for r in found}
    assert len(got & want) >= 0.98 * len(want) and len(got - want) <= 0.02 * len(want)
    masked = secrets.mask_secrets(documents)
    assert masked.columns == documents.columns
    masked = {r.doc_id: r.text for r in masked.collect()}
    assert len(masked) == len(rows) and masked[700] is None
    for doc_id, text, _ in rows:
        for value in (v for d, v in got if d == doc_id):
            text = text.replace(value, secrets.MASK)
        assert masked[doc_id] == text


def test_few_rows(spark):
    documents = spark.createDataFrame([(1, "plain"), (1, "plain"), (2, None)], "doc_id long, text string")
    assert secrets.find_secrets(documents).count() == 0
    assert secrets.mask_secrets(documents).count() == 3
    assert secrets.mask_secrets(documents.limit(0)).count() == 0


def test_every_value_of_a_word(spark):
    """Names are long, words hold several values, and a web token has dots; all values are made up."""
    random.seed(3)
    hexes = ["".join(random.choices("0123456789abcdef", k=32)) for _ in range(6)]
    slashed = "wJ4lrXUt7FEMI/K7MDENG/bPx2fiCY9EXAMPLE3K"
    web = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dBjftJeZ4CVPmB92K27uhbUJU1p1r8wW1gFWFOEjXk4"
    texts = [
        (f"AWS_SECRET_ACCESS_KEY={slashed} end", {slashed}), (f"aws_secret_access_key = {slashed}", {slashed}),
        (f"access_token={hexes[0]}&client_secret={hexes[1]}", {hexes[0], hexes[1]}),
        (f"https://example.com/a?access_token={hexes[4]}&client_secret={hexes[5]}", {hexes[4], hexes[5]}),
        (f'{{"access_token":"{hexes[2]}","client_secret":"{hexes[3]}"}}', {hexes[2], hexes[3]}),
        (f"Authorization: Bearer {web}", {web}),
    ]
    rows = [(n, text) for n, text, _ in made_up(2)] + [(1000 + n, text) for n, (text, _) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(documents).where("doc_id >= 1000").collect()
    assert sorted((r.doc_id, r.value) for r in found) == sorted((1000 + n, v) for n, (_, want) in enumerate(texts) for v in want)


@pytest.mark.parametrize("text, value", [
    ("password=Xk7pQ2mW", "Xk7pQ2mW"), ('password = "Xk7pQ2mW9sLd"', "Xk7pQ2mW9sLd"), ("DB_PASSWORD: 'p@ss,W0rd!7'", "p@ss,W0rd!7"),
    ("mysql --password Xk7pQ2mW -h", "Xk7pQ2mW"), ("the password is Xk7pQ2mW.", "Xk7pQ2mW"), ('{"pwd":"a8$Kq","id":7}', "a8$Kq"),
    ("?user=me&password=Xk7pQ2mW&page=2", "Xk7pQ2mW"), ("a secret password", None), ("password: ", None), ("max_tokens=4096", None),
])
def test_short_candidates(spark, text, value):
    """Passwords made up for the test, of any length and with marks."""
    found = secrets.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.value for r in found] == ([value] if value else [])


def test_short_passwords(spark):
    """Passwords made up for the test are found and masked among ordinary settings."""
    random.seed(4)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    rows = [(n, text) for n, text, _ in made_up(5)]
    want = {}
    for n in range(1000, 1060):
        want[n] = "".join(random.choices(letters, k=6)) + random.choice("23456789") + random.choice("23456789")
        rows.append((n, random.choice(["password={}", 'password = "{}" end', "pwd: {}"]).format(want[n])))
    rows += [(2000, "password = get_password()"), (2001, "the secret of the station"), (2002, "password: required")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.value for r in secrets.find_secrets(documents).where("doc_id >= 1000").collect()}
    assert found == want
    masked = secrets.mask_secrets(documents).where("doc_id BETWEEN 1000 AND 1999").collect()
    assert len(masked) == 60 and all(secrets.MASK in r.text and want[r.doc_id] not in r.text for r in masked)
