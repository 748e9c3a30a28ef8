"""The stages of the corpus pipeline on small documents with odd rows, and the whole pipeline once."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the test: junk lines, an insult and a credential.
JUNK, INSULT, SECRET = "BUY NOW!! " * 9, "blockhead", "password = hunter2hunter2"


def prose(rng, lines):
    def sound():
        return rng.choice("klmnprst") + rng.choice("aeiou")

    def words():
        return " ".join("".join(sound() for _ in range(rng.randint(1, 4))) for _ in range(12))

    return "\n".join(words().capitalize() + "." for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 299: every third is junk, every third of the others toxic; then odd rows."""
    rng, out = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts, labels = [], []
    for n in range(300):
        poor, toxic = n % 3 == 0, n % 3 == 1 and n % 2 == 0
        lines = prose(rng, 4).split("\n")
        lines[1] = JUNK if poor else f"{lines[1]} {INSULT} {lines[2]} {INSULT}" if toxic else lines[1]
        texts.append("\n".join(lines))
        labels.append((n, int(not poor), int(toxic)))
    fine = prose(rng, 12)
    odd = [(300, fine), (301, fine), (302, fine + " Again."), (303, f"{prose(rng, 4)} {SECRET}"), (304, None), (305, ""), (None, prose(rng, 3)), (306, prose(rng, 3)), (306, prose(rng, 3))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in [*enumerate(texts), *odd]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return sorted(r.doc_id for r in rows if r.doc_id is not None)


def test_toxic_documents_go(spark, folder):
    docs = documents(spark, folder)
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    toxic = {n for n in range(300) if n % 3 == 1 and n % 2 == 0}
    rows = kept.collect()
    assert ids(rows) == sorted(set(range(300)) - toxic | {*range(300, 307)}) + [306] and sum(r.doc_id is None for r in rows) == 1


def test_poor_documents_go(spark, folder):
    docs = documents(spark, folder)
    rows = pipeline.drop_poor(spark, docs, folder).collect()
    assert ids(rows) == [n for n in range(300) if n % 3] + [*range(300, 307), 306] and sum(r.doc_id is None for r in rows) == 1


def test_one_of_similar_documents_stays(spark, folder):
    docs = documents(spark, folder).filter("doc_id >= 300 or doc_id is null")
    rows = pipeline.drop_near_duplicates(spark, docs.union(docs.filter("doc_id = 303")), folder).collect()
    assert ids(rows) in ([300, 303, 304, 305, 306, 306], [300, 303, 304, 306, 306]) and sum(r.doc_id is None for r in rows) == 1
    assert len({r.text for r in rows if r.doc_id == 306}) == 2


def test_secrets_are_masked(spark, folder):
    docs = documents(spark, folder)
    masked = {(r.doc_id, r.text) for r in pipeline.mask_secrets(spark, docs, folder).collect()}
    before = {(r.doc_id, r.text) for r in docs.collect()}
    assert [i for i, _ in before - masked] == [303] and [t.endswith("[assign]") for _, t in masked - before] == [True]


def test_every_document_is_packed(spark, folder):
    docs = documents(spark, folder)
    rows = pipeline.pack_sequences(spark, docs, folder).collect()
    assert sorted(r.doc_id or -1 for r in rows if r.piece == 0) == sorted(r.doc_id or -1 for r in docs.collect())


def test_stages_take_an_empty_table(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, folder).limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    good = [n for n in range(300) if n % 3 and (n % 3 != 1 or n % 2)]
    assert {r.doc_id for r in packed} - {304, 305} == {*good, 300, 303, 306, None}
