"""Fill-in-middle, chunk fingerprints and collocations against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import chunk_fingerprints, collocations, fill_in_middle

ODD = [None, "", " ", "a", "é", "🎉é中", "a<P>b", "x <M", "<<S>>", "It's  we'll 12½ né　x\t", "ab" * 4000, "é1 " * 3000, "dup", "dup"]


def documents(spark, texts, langs=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(n, t, langs[n] if langs else "en", n, "x", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, copy string, range long")


def noise(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(["ab", "Z", " ", "é", "中", "🎉", "<", "P>", "1", "\n"], k=rng.randint(0, 40))) for _ in range(count)]


def plain_rearranged(text, key):
    """n, form, lengths of prefix and middle, and the output, by a regular expression over code points."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_are_restored(spark):
    texts = [*ODD, *noise(1500, 1)]
    key = F.col("doc_id").cast("string")
    done = documents(spark, texts).select("doc_id", fill_in_middle.rearrange("text", key).alias("done")).select("doc_id", "done.*")
    rows = done.withColumn("restored", fill_in_middle.restore("output", "form")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row[1:6] == plain_rearranged(text, str(row.doc_id)) and row.restored == text
    assert done.limit(0).count() == 0
    no_key = spark.range(1).select(fill_in_middle.rearrange(F.lit("a b c"), F.lit(None).cast("string")).alias("done")).first()
    assert tuple(no_key.done) == plain_rearranged("a b c", "")


def story(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


@pytest.mark.parametrize("texts", [[], ["only one"], ODD, noise(700, 3)])
def test_edits_are_made_from_the_next_document(spark, texts):
    found = {r.doc_id: r for r in chunk_fingerprints.compare_edits(documents(spark, texts)).collect()}
    assert found.keys() == set(range(len(texts)))
    for n, row in found.items():
        text, following = texts[n] or "", texts[n - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited) or not text or not edited
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1 if text == following else 0 <= row.near_next <= 1)


def test_rows_without_an_id_or_with_the_same_one_are_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None), (2, "a")], "doc_id long, text string")
    rows = chunk_fingerprints.compare_edits(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "2", "None", "None"]


def test_fingerprints_find_what_texts_share(spark):
    rng = random.Random(5)
    a, b = story(rng, 600), story(rng, 600)
    half = len(a) // 2
    pairs = [(a, a), (a, b), (a, "new words " + a), (a, a[:half] + b), (a[half:], b + a), ("", ""), ("", a), (a, None)]
    docs = spark.createDataFrame(pairs, "one string, other string")
    prints = docs.select(chunk_fingerprints.fingerprint("one").alias("one"), chunk_fingerprints.fingerprint("other").alias("other"))
    same, apart, moved, edited, within, empty, nothing, missing = (
        r[0] for r in prints.select(chunk_fingerprints.containment("one", "other")).collect()
    )
    assert (same, apart, empty, nothing, missing) == (1, 0, 1, 0, 0)
    assert moved > 0.97 and within > 0.97 and 0.45 < edited < 0.52


def plain_collocations(docs, least, within_percent, most):
    """The definition, phrase by phrase."""
    found = []
    for lang in {lang or "und" for _, lang in docs}:
        counts, n = Counter(), 0
        for text, own in docs:
            if (own or "und") == lang:
                lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            inside = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * frequent[q] >= within_percent * a for q in inside):
                continue
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), (a, counts[p[:k]], counts[p[k:]], n, score)))
        found += [(lang, rank, phrase.decode(), *numbers) for rank, (_, _, phrase, numbers) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, within_percent, most", [(1, 100, 2000), (3, 100, 50), (4, 80, 2000)])
def test_collocations_equal_a_plain_count(spark, least, within_percent, most):
    rng = random.Random(least)
    parts = ["the", "The", "old", "house", "é", "É", "new york", "a a a", " ", "\t", ", ", ".", "\n", "x\xa0y"]
    texts = [*ODD[:6], "dup dup dup", "dup dup dup", *(" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(150))]
    langs = [rng.choice(["en", "en", "de", None, "und"]) for _ in texts]
    rows = collocations.mine(documents(spark, texts, langs), least=least, within_percent=within_percent, most=most).collect()
    assert sorted(map(tuple, rows)) == plain_collocations(list(zip(texts, langs)), least, within_percent, most)


def test_scores_pass_64_bits(spark):
    total = 4 * 10**12
    counts = [("en", "a b", 2, 10**9), ("en", "a", 1, 3 * 10**9), ("en", "b", 1, 7 * 10**9), ("en", "", 0, total)]
    rows = collocations.ranked(spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).collect()
    assert [r.score for r in rows] == [1000 * 10**9 * total // (21 * 10**18)]


def test_no_documents_have_no_collocations(spark):
    assert collocations.mine(documents(spark, [])).count() == 0
