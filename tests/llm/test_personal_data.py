"""Personal data against plain patterns, and disguised forms that training has not seen. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from bidscope.llm import personal_data as P
from bidscope.llm.queries import document_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, string):
    digits = re.sub("[^0-9]", "", string)
    if kind == "ip":
        return all(int(part) <= 255 for part in string.split("."))
    if kind == "card":
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    found = [(k, *m.span()) for k, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(k, m[0])]
    return [f"{kind}:{start}:{end}" for kind, start, end in found]


def person(rng):
    card = "".join(rng.choices("0123456789", k=15))
    card += next(d for d in "0123456789" if P.luhn(card + d))
    return {
        "email": f"{rng.choice(['ann', 'bob.li', 'c_d'])}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.org",
        "ip": ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    }


def test_usual_forms_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b1", "+", "1", "23", "-", " ", "(", "255", ".", "4871316720949013", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        assert [f"{P.KINDS[k]}:{a}:{b}" for k, a, b in P.usual_forms(text)] == plain(text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = [f"Word {i} about {rng.choice(list(person(rng).values()))} and 2021-03-04, é {i * 977}." for i in range(600)]
    return [*made, None, "", "  ", "no data at all. " * 20_000, made[0], "tel +1 (310) 555-0142 4111111111111111 end"]


def test_counts_digests_and_spans(spark, workdir, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int").write.parquet(f"{workdir}/documents.parquet")
    got = {row["doc_id"]: row for row in document_personal_data(spark, workdir).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        usual, row = plain(text), got[i]
        assert [row[f"n_{kind}"] for kind in P.KINDS] == [sum(s.startswith(kind) for s in usual) for kind in P.KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(usual).encode()).hexdigest()
        assert set(usual) <= set(filter(None, row["spans"].split(",")))
    # The patterns read both numbers as one; the model tells them apart.
    assert got[len(texts) - 1]["spans"] == "card:22:38,phone:4:21"


def test_disguised_data_is_found_and_other_numbers_are_not(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = P.train_personal_data_model(docs)
    rng = random.Random(3)
    hidden, harmless = [], []
    for i in range(400):
        kind = i % 4
        string = P.disguised(kind, person(rng)[P.KINDS[kind]], rng)
        hidden.append(bool(model.accepted(f"write {string} now", [])))
        harmless.append(bool(model.accepted(f"since {rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} and 1.2.{i} or {i} 000 000", [])))
    assert sum(hidden) >= 0.8 * len(hidden)
    assert sum(harmless) <= 0.02 * len(harmless)


def test_without_examples_the_fixed_patterns_remain(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = P.train_personal_data_model(none)
    assert model.trees == {} and P.find_personal_data(none, model).count() == 0
    one = spark.createDataFrame([(None, "a@b.c")], "doc_id long, text string")
    assert P.find_personal_data(one, model).first()["usual"][0].asDict() == {"kind": "email", "start": 0, "end": 5}


def test_every_document_is_learned_from(spark, texts):
    docs = spark.createDataFrame([(i, f"pay {person(random.Random(i))['card']} now") for i in range(12_000)], "doc_id long, text string").repartition(8)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    P.train_personal_data_model(docs.mapInPandas(counted, docs.schema))
    assert read.value == 12_000
