"""The preparation stages on odd rows, and all of them in a row; texts are made up for the test."""

import pytest

import corpus_pipeline as pipeline
from windfleet.llm.queries import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row int, _language string, _source string, place long"


def _rows(texts):
    return [(i, t, lang, source, 1, None, "a", "b", 7) for i, t, lang, source in texts]


@pytest.fixture
def docs(spark, tmp_path):
    def write(texts):
        path = str(tmp_path / "documents.parquet")
        spark.createDataFrame(_rows(texts), SCHEMA).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture(autouse=True)
def needs_tokenizer():
    try:
        word_tokenizer()
    except (KeyError, FileNotFoundError):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer")


def test_one_of_equal_rows_stays_whatever_their_ids(spark, docs):
    long = " ".join(f"word{i}" for i in range(60))
    near = long + " more"
    table = docs([(1, long, "en", "x"), (1, long, "en", "x"), (None, long, "en", "x"), (None, long + " ", "en", "y"), (1, near, "en", "y"), (2, "other", "en", None)])
    exact = pipeline.without_copies(spark, table, "")
    assert sorted(r.text.strip() for r in exact.collect()) == sorted([long, near, "other"])
    assert exact.columns == table.columns
    assert pipeline.without_near_copies(spark, table, "").count() == 2


def test_stages_take_empty_tables_nulls_and_clashing_columns(spark, docs):
    table = docs([(1, None, "en", None), (2, "", None, "x"), (3, "some words in here", "en", "x"), (3, "et des mots ici", "fr", "y")])
    for part in (table, table.where("doc_id = 9")):
        for name, stage in pipeline.STAGES:
            got = stage(spark, part, "")
            assert got.count() >= (1 if part is table else 0), name
            if name != "packing":
                assert set(table.columns) <= set(got.columns)


def test_all_stages_in_a_row(spark, docs, tmp_path):
    english, french = "the cat and the dog are in the house with that man", "le chat et le chien sont dans la maison avec cet homme"
    texts = [(i, f"{english if i % 2 else french} numéro {i} " * (1 + i % 5), "en" if i % 2 else "fr", "web") for i in range(60)]
    docs([*texts, *texts[:20], (99, None, "en", "web")])
    packed = pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert 0 < len(kept) <= 60 and 99 not in kept and len(packed) == len(kept)
    assert all(len(r.ids) == 4 * r.length for r in packed)
