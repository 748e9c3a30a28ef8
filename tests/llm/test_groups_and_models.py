"""Search, duplicate and scoring operators against brute force and held-out texts."""

import itertools
import random
import re

import numpy as np
import pytest

from estatelens.llm import near_duplicates, quality, toxicity, vector_duplicates, vector_search
from estatelens.llm.components import connected

VECTORS = "vec_id long, embedding array<double>, label int, score int"


def components(ids, links):
    """Smallest id that each id reaches."""
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    found = connected(spark.createDataFrame([*links, (5, 5), (7, None)], "a long, b long")).collect()
    wanted = components({x for a, b in links if a != b for x in (a, b)}, links)
    assert len(found) == len(wanted) and {r.id: r.component_id for r in found} == wanted
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def vector_rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 8)) * rng.choice([0.02, 0.3], size=(300, 1))
    rows = [(i, p.tolist(), int(i % 3), 0) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7]
    return rows, [(1000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(2000, [1.0] * 8, None, 0), (2001, [1.0] * 8, None, 0), (None, [1.0] * 8, 1, 0)]


@pytest.mark.parametrize("block_values", [vector_duplicates.BLOCK_VALUES, 200])
def test_vector_groups_equal_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VALUES", block_values)
    rows, odd = vector_rows()
    found = vector_duplicates.group_vectors(spark.createDataFrame([*rows, *rows[:5], *odd], VECTORS)).collect()
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a in range(300) for b in range(300) if a != b and a % 3 == b % 3 and unit[a] @ unit[b] >= 0.93]
    top = components(range(300), links)
    assert len(found) == 300 + len(odd) - 1
    for r in found:
        count = sum(a == r.vec_id for a, _ in links)
        assert (r.n_links, r.component_id) == (count, top.get(r.vec_id, r.vec_id)) and r.kept == (r.component_id == r.vec_id)


def test_vectors_are_sent_once_for_each_block_and_not_for_each_cell(spark, monkeypatch):
    vectors = spark.range(1000).selectExpr("id AS vec_id", "array(1D, id) AS embedding", "int(id % 2) AS label", "2 AS dims")
    assert vector_duplicates.block_pairs(vectors).count() == 1000
    monkeypatch.setattr(vector_duplicates, "BLOCK_VALUES", 250)
    pairs = vector_duplicates.block_pairs(vectors)
    assert pairs.count() == 4000 and pairs.select("label", "a", "b").distinct().count() == 2 * 10


def test_links_across_matrices_join_groups():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(5000, 2))
    points = points[np.abs(np.arctan2(points[:, 1], points[:, 0])) > 0.5]  # one wide gap
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, rows = np.arange(len(points)) * 3, np.arange(len(points))
    count, first = vector_duplicates.compare_blocks(ids, points, rows, rows, points[:5], 0.99)
    linked = points @ points.T >= 0.99
    assert count.tolist() == (linked.sum(1) - 1).tolist() and not first.any()
    left, right = rows[::2], rows[1::2]
    count, first = vector_duplicates.compare_blocks(ids, points, left, right, points[:5], 0.99)
    assert count[left].tolist() == linked[::2, 1::2].sum(1).tolist() and count[right].tolist() == linked[1::2, ::2].sum(1).tolist()
    assert not first.any()


@pytest.mark.parametrize("components_of_one", [False, True])
def test_cells_reach_every_link(components_of_one):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 4 if components_of_one else 12))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    own, visited = vector_duplicates.visited(points, points[:7], np.sqrt(2 - 2 * 0.9))
    a, b = np.nonzero(points @ points.T >= 0.9)
    assert visited[b, own[a]].all()


def test_nearest_vectors_equal_brute_force(spark):
    rows, odd = vector_rows()
    rows += [(300 + i, rows[7][1], 0, 0) for i in range(4)]  # ties
    df = spark.createDataFrame([*rows, *rows[:5], *odd], VECTORS)
    found = vector_search.top_k(df, df.filter("vec_id % 7 = 0"), 5).collect()
    usable = {r[0]: np.floor(256 * np.array(r[1])) for r in rows} | {2000: np.full(8, 256.0), 2001: np.full(8, 256.0)}
    wanted = set()
    for q in (i for i in usable if i % 7 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        wanted |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0


def test_threshold_search_stops_early_with_the_right_answer():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(5000, 3)) * 100)
    lists = vector_search.SortedLists(np.arange(5000), vectors)
    for own in range(0, 5000, 250):
        scores = vectors @ vectors[own]
        best = [i for i in np.lexsort((np.arange(5000), -scores)) if i != own][:5]
        at, found = lists.top(vectors[own], own, 5)
        assert lists.ids[at].tolist() == best and found.tolist() == scores[best].tolist()


class CountedRows:
    """Vectors that count how many of them are read."""

    def __init__(self, vectors):
        self.vectors, self.read = vectors, 0

    def __getitem__(self, at):
        self.read += len(at)
        return self.vectors[at]


def test_threshold_search_of_many_dimensions_leaves_most_vectors_unread():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(2000, 64)))
    vectors[:, 0] = np.floor(rng.normal(size=2000) * 1000)
    lists = vector_search.SortedLists(np.arange(2000), vectors)
    lists.vectors = CountedRows(vectors)
    own = int(vectors[:, 0].argmax())
    at, _ = lists.top(vectors[own], own, 5)
    scores = vectors @ vectors[own]
    assert at.tolist() == [i for i in np.lexsort((np.arange(2000), -scores)) if i != own][:5]
    assert lists.vectors.read < 1000


def made_up_words(rng, count, syllables=("ka", "lo", "mi", "ter", "su", "ven", "dra", "po")):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up_words(rng, rng.choice([3, 60, 200]))) for _ in range(150)]
    for _ in range(120):  # near copies, with up to a tenth of the words changed
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, max(1, len(words) // 60))):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", "!!", texts[0].upper() + "."]
    ids = list(range(len(texts)))
    docs = spark.createDataFrame([*zip(ids, texts, ids), (3, texts[3], 3), (None, texts[1], 0)], "doc_id long, text string, band long")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_documents(docs).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    alike = {(a, b): len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1) for a in ids for b in range(a)}
    sure = components(ids, [p for p, s in alike.items() if s >= 0.84])
    loose = components(ids, [p for p, s in alike.items() if s >= 0.76])
    assert set(found) == set(ids)
    assert all(found[i] == found[sure[i]] and loose[found[i]] == loose[i] for i in ids)
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_docs", [1024, 8])
def test_every_similar_pair_of_a_template_is_found(spark, monkeypatch, part_docs):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", part_docs)
    rng = random.Random(5)
    template, texts = made_up_words(rng, 300), []
    for _ in range(90):  # most pairs lie just below the threshold, some just above
        words = list(template)
        for at in rng.sample(range(300), 2):
            words[at] = "".join(made_up_words(rng, 3))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_duplicates.document_frequencies(docs)
    sets = []
    for text in texts:
        _, hashes, counts, _ = near_duplicates.shingles([text])
        sets.append({h: n * float(rarity[h % near_duplicates.BUCKETS]) for h, n in zip(hashes.tolist(), counts.tolist())})

    def alike(one, other):
        shared = sum(min(w, other[h]) for h, w in one.items() if h in other)
        return shared / (sum(one.values()) + sum(other.values()) - shared)

    exact = np.array([[alike(a, b) for b in sets] for a in sets])
    assert np.allclose(near_duplicates.similarities(texts, rarity), exact)
    least = float(np.quantile(exact[np.triu_indices(90, 1)], 0.99))
    wanted = components(range(90), np.argwhere(exact >= least).tolist())
    assert 45 < len(set(wanted.values())) < 90
    assert {r.doc_id: r.component_id for r in near_duplicates.group_documents(docs, least).collect()} == wanted


def test_samples_agree_as_often_as_sets_are_similar():
    hashes = near_duplicates.mixed(np.arange(3000, dtype=np.uint64))
    weights = np.random.default_rng(0).uniform(1, 9, 3000)
    shared = []
    for turn in range(30):
        h, w = hashes[turn * 100 : turn * 100 + 100], weights[turn * 100 : turn * 100 + 100]
        changed = np.where(np.arange(100) < 30, w / 2, w)
        _, one = near_duplicates.samples(np.zeros(100, int), h, w)
        _, two = near_duplicates.samples(np.zeros(100, int), h, changed)
        shared.append((one == two).mean() - changed.sum() / w.sum())
    assert abs(np.mean(shared)) < 0.02


def labelled(rng, count, spoil):
    """Made-up texts; `spoil` turns a line into one that deserves the label."""
    rows = []
    for n in range(count):
        lines = [" ".join(made_up_words(rng, 12)).capitalize() + "." for _ in range(rng.randint(1, 6))]
        if n % 3 == 0:
            lines[rng.randrange(len(lines))] = spoil(rng)
        rows.append(("\n".join(lines), int(n % 3 == 0)))
    return rows


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    junk = [lambda r: "BUY NOW!! " * 9, lambda r: "ka " * 60, lambda r: " | ".join(made_up_words(r, 30))]
    rows = [(t, 1 - bad) for t, bad in labelled(rng, 900, lambda r: r.choice(junk)(r))]
    model = quality.fit(spark.createDataFrame([*rows[:600], (None, 1), ("x", None)], "text string, label int"))
    tested = spark.createDataFrame([*rows[600:]], "text string, label int").select("label", quality.score("text", model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in tested]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), (" \n ",), ("ka lo\n" * 20_000,)], "text string")
    scores = [r.s for r in odd.select(quality.score("text", model).alias("s")).collect()]
    assert scores[0] == scores[1] == scores[2] >= 0.5 and all(0 <= s <= 1 for s in scores)
    empty = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert odd.select(quality.score("text", empty).alias("s")).first().s == 0.5
    assert odd.limit(0).select(quality.score("text", model)).count() == 0


def test_quality_of_long_texts(spark):
    rng = random.Random(18)
    rows = []
    for n in range(160):
        lines = [" ".join(made_up_words(rng, 12)).capitalize() + "." for _ in range(140)]
        for at in rng.sample(range(140), 60 if n % 2 else 0):
            lines[at] = "BUY NOW!! " * 9
        rows.append(("\n".join(lines), int(n % 2 == 0)))
    assert min(len(text) for text, _ in rows) > 5000
    model = quality.fit(spark.createDataFrame(rows[:100], "text string, label int"))
    tested = spark.createDataFrame(rows[100:], "text string, label int").select("label", quality.score("text", model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in tested]) > 0.95
    few = quality.fit(spark.createDataFrame(rows[:100], "text string, label int"), most_chars=1)  # still one whole text
    assert len(few.weights) == len(model.weights)


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    sizes = [1, 2, 5, 7, 1]
    text = np.repeat(np.arange(len(sizes)), sizes)
    potentials, transitions = rng.normal(size=len(text)), rng.normal(size=(2, 2))
    bad, pairs = quality.marginals(potentials, transitions, text)
    expected, expected_pairs = np.zeros(len(text)), np.zeros((2, 2))
    for n in range(len(sizes)):
        at = np.flatnonzero(text == n)
        total, lines, seen = 0.0, np.zeros(len(at)), np.zeros((2, 2))
        for labels in itertools.product([0, 1], repeat=len(at)):
            steps = np.zeros((2, 2))
            np.add.at(steps, (labels[:-1], labels[1:]), 1)
            weight = np.exp(potentials[at] @ np.array(labels) + (steps * transitions).sum())
            total, lines, seen = total + weight, lines + weight * np.array(labels), seen + weight * steps
        expected[at] = lines / total
        expected_pairs += seen / total
    assert np.allclose(bad, expected) and np.allclose(pairs, expected_pairs)


def edits(one, other):
    """Letters to insert, delete or replace."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_matches_equal_plain_edit_distances():
    rng = random.Random(4)

    def word():
        return "".join(rng.choices("abc", k=rng.randint(1, 7)))

    words, stems = {word() for _ in range(12)}, {"abca", "ccba"}
    misspelt = {w for w in words if len(w) >= 5}
    matcher = toxicity.Matcher(toxicity.Lexicon(tuple(words), tuple(stems), tuple(misspelt), 1.0, 0.0))
    for tried in {word() for _ in range(4000)}:
        if tried in words or any(tried.startswith(s) for s in stems):
            expected = toxicity.EXACT
        else:
            expected = toxicity.MISSPELT if any(edits(tried, w) == 1 for w in misspelt) else 0.0
        assert matcher(tried) == expected, tried


def test_toxicity_on_held_out_misspelt_and_quoted_texts(spark):
    rng = random.Random(9)
    insults = ["blockhead", "nitwit", "dimbulb"]
    rows = labelled(rng, 900, lambda r: " ".join([*made_up_words(r, 5), r.choice(insults), *made_up_words(r, 5), r.choice(insults)]))
    model = toxicity.fit(spark.createDataFrame([*rows[:600], (None, 0), ("x", None)], "text string, label int"))

    def scores(texts):
        df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string")
        return [r.s for r in df.select("n", toxicity.score("text", model).alias("s")).orderBy("n").collect()]

    found = scores([t for t, _ in rows[600:]])
    assert np.mean([(s >= 0.3) == bad for s, (_, bad) in zip(found, rows[600:])]) > 0.97
    plain, misspelt, quoted, clean, null, empty = scores(["ka lo nitwit mi", "ka lo nutwit mi", 'ka "lo nitwit" mi', "ka lo mi", None, ""])
    assert plain > misspelt > clean and plain > quoted > clean and clean == null == empty
