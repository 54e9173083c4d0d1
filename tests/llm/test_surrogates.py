"""Surrogates: nothing real is left, shapes and links stay. All personal data is made up for the tests."""

import re

from pyspark.sql import functions as F

from tidemark.llm import surrogates

SCHEMA = "doc_id bigint, text string, n_replaced string"
TEXTS = {
    1: "Mail anna.berg.01@mail4.example.com or call +1 (017) 555-7713. Again anna.berg.01@mail4.example.com!",
    2: "FROM ANNA.BERG.01@MAIL4.EXAMPLE.COM!! card 9807915762804490, host 97.51.17.173.",
    3: 'set token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" now',
    4: "Frau Anna Schmidt met Mr. John Brown. Later Schmidt left, and Anna too.",
    5: "Version 3.0 of 12 parts, 1999-2001; the cost was 1,234.56 at 10:30. Annaberg is a town.",
    6: None, 7: "", 8: "x" * 100_000 + "@", 9: "9" * 5000, 10: "Госпожа Анна Петрова и Г-н Иван Сидоров",
    11: "SSN 123-45-6789 and DE44500105175407324931",
}


def test_entities_are_replaced_in_kind(spark):
    rows = [(k, t, "old") for k, t in TEXTS.items()] + [(1, TEXTS[1], "old"), (None, TEXTS[3], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = surrogates.replace_entities(docs, "a key").collect()
    assert len(got) == len(rows)
    new = {r["doc_id"]: r["text"] for r in got}
    assert [r["text"] for r in got if r["doc_id"] == 1] == [new[1]] * 2 and new[None] == new[3]
    for k in (5, 6, 7, 8, 9):
        assert new[k] == TEXTS[k]
    mail = re.search(r"Mail ([a-z]{4}\.[a-z]{4}\.\d\d@[a-z]{4}\d\.example\.com) or call (\+1 \(\d{3}\) \d{3}-\d{4})\. Again (.*)!", new[1])
    assert mail and mail[1] == mail[3] != "anna.berg.01@mail4.example.com" and mail[2] != "+1 (017) 555-7713"
    assert re.fullmatch(rf"FROM {re.escape(mail[1].upper())}!! card \d{{16}}, host \d+\.\d+\.\d+\.\d+\.", new[2])
    assert re.fullmatch(r'set token = "[0-9a-f]{40}" now', new[3]) and new[3] != TEXTS[3]
    people = re.fullmatch(r"Frau (\w+) (\w+) met Mr\. (\w+) (\w+)\. Later (\w+) left, and (\w+) too\.", new[4])
    assert people[1] == people[6] in surrogates.GIVEN_NAMES["female"] and people[3] in surrogates.GIVEN_NAMES["male"]
    assert people[2] == people[5] != "Schmidt" and len({"Anna", "Schmidt", "John", "Brown", *people.groups()}) == 8
    assert re.fullmatch(r"Госпожа [А-Яа-яё]+ [А-Яа-я]+а и Г-н [А-Яа-яё]+ [А-Яа-я]+в", new[10]) and "Петрова" not in new[10]
    assert re.fullmatch(r"SSN \d{3}-\d\d-\d{4} and DE\d{20}", new[11]) and "123-45" not in new[11]
    assert {r["doc_id"]: r["n_replaced"] for r in got}[4] == 6
    assert surrogates.replace_entities(docs.limit(0), "a key").count() == 0


def test_surrogates_are_distinct_and_keyed(spark):
    # two-letter names leave few choices, so many have to draw again
    short = spark.createDataFrame([("name", f"{a}{b}") for a in "BCDFGHKLMNPRSTVWZ" for b in "aeiou"], "kind string, entity string")
    many = spark.range(20_000).select(F.lit("address").alias("kind"), F.concat_ws(".", F.lit("10"), F.lit("0"), (F.col("id") / 250).cast("int"), F.col("id") % 250).alias("entity"))
    entities = short.union(many)
    first = {(r["kind"], r["entity"]): r["surrogate"] for r in surrogates.draw_surrogates(entities, "one").collect()}
    assert len(first) == len(set(first.values())) == entities.count()
    assert not {e for _, e in first} & set(first.values())
    again = {(r["kind"], r["entity"]): r["surrogate"] for r in surrogates.draw_surrogates(entities.repartition(3), "one").collect()}
    other = {(r["kind"], r["entity"]): r["surrogate"] for r in surrogates.draw_surrogates(entities, "two").collect()}
    assert again == first and sum(other[k] == v for k, v in first.items()) < 50


def test_common_forms_are_found(spark):
    # all made up for the test
    forms = ["+15551234567", "+491701234567", "555.123.4567", "555 123 4567", "1-555-123-4567", "030 1234567", "020 7946 0958", "01 23 45 67 89",
             "3782 822463 10005", "password=correcthorse", "api_key: k3yk3yk3y", "token='abcdefgh1'", "2001:db8::8a2e:370:7334", "2001:DB8:0:0:8:800:200C:417A",
             "fe80::1", "Dr. Zoltan Kovacs", "Prof. Dr. Greta Lindqvist", "Anna Schmidt", "Иван Сидоров"]
    plain = ["password=read_password()", "The secret: everybody knows", "std::vector at 10:30:15", "Anna went home", "0.123 4567", "a=b", "Dr. who"]
    docs = spark.createDataFrame([(k, f"see {t}, then") for k, t in enumerate(forms + plain)], "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(docs, "a key").collect()}
    for k, form in enumerate(forms):
        left = [w for w in re.findall(r"\w{3,}", re.sub(r"^(Prof\. )?Dr\.|^\w+(?==|: )", "", form)) if re.search(rf"\b{w}\b", new[k])]
        assert not left and new[k] != f"see {form}, then", (form, new[k])
        assert re.sub(r"\w", "x", new[k]) == re.sub(r"\w", "x", f"see {form}, then") or form[-1].isalpha(), (form, new[k])
    assert "Prof. Dr. " in new[forms.index("Prof. Dr. Greta Lindqvist")]
    assert [new[len(forms) + k] for k in range(len(plain))] == [f"see {t}, then" for t in plain]


def test_secrets_that_differ_in_case_stay_two(spark):
    # made up for the test
    secrets = ["AbCdEfGh1234XyZ", "aBcDeFgH1234xYz", "AB12CD34EF56", "ab12cd34ef56"]
    docs = spark.createDataFrame([(k, f'token = "{s}"') for k, s in enumerate(secrets * 2)], "doc_id int, text string")
    new = {r["doc_id"]: r["text"][9:-1] for r in surrogates.replace_entities(docs, "a key").collect()}
    assert len(set(new.values())) == 4 and not set(new.values()) & set(secrets)
    for k, secret in enumerate(secrets):
        assert new[k] == new[k + 4]
        assert [(c.isdigit(), c.isupper()) for c in new[k]] == [(c.isdigit(), c.isupper()) for c in secret]
    assert re.fullmatch("[0-9A-F]+", new[2]) and re.fullmatch("[0-9a-f]+", new[3])
