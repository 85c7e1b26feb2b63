"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, copies string, score int, accepted boolean, lang_pred string"
RNG = random.Random(6)
WORDS = {"aa": ["".join(RNG.choices("abcdef", k=6)) for _ in range(500)], "zz": ["".join(RNG.choices("uvwxyz", k=6)) for _ in range(500)]}


def rows():
    found = []
    for i in range(120):
        lang = "aa" if i % 2 else "zz"
        found.append((i, " ".join(random.Random(i).choices(WORDS[lang], k=60)), lang, f"s{i % 3}" if i % 7 else None))
    near = found[1][1].split(" ")
    near[30] = "changed"
    found += [(200, found[0][1].upper(), "zz", "s0"), (201, " ".join(near), "aa", "s1"), (202, None, None, None), (203, "", "aa", "s1"), (204, "12 34", None, "s2")]
    found += [found[3], (None, found[4][1] + " more", "zz", "s1")]
    return [(*row, "three", 7, None, "mine") for row in found]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def ids(df):
    return sorted(row["doc_id"] if row["doc_id"] is not None else -1 for row in df.collect())


EVERY = sorted(-1 if row[0] is None else row[0] for row in rows())


def without(*dropped):
    left = list(EVERY)
    for doc_id in dropped:
        left.remove(doc_id)
    return left


@pytest.mark.parametrize(
    ("stage", "want"),
    [
        (pipeline.known_language, without(202, 203, 204)),
        (pipeline.distinct_texts, without(0, 3, 202)),
        (pipeline.dissimilar_texts, None),
        (pipeline.weighted_sources, None),
    ],
)
def test_stages_keep_columns_and_clean_documents(spark, docs, stage, want):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    kept = got.collect()
    assert {tuple(row) for row in kept} <= set(rows())
    if want is not None:
        assert ids(got) == want
    assert stage(spark, docs.limit(0), "").count() == 0


def test_one_near_copy_stays(spark, docs):
    kept = ids(pipeline.dissimilar_texts(spark, docs, ""))
    assert sum(kept.count(i) for i in (1, 201)) == 1 and sum(kept.count(i) for i in (0, 200)) == 1
    assert set(EVERY) - set(kept) <= {0, 1, 200, 201, 4, -1}


def test_tokens_of_every_row(spark, docs):
    found = pipeline.token_ids(spark, docs, "").collect()
    assert len(found) == len(EVERY)
    assert {row["n_tokens"] for row in found if row["doc_id"] in (202, 203)} == {0}
