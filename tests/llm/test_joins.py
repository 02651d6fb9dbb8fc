"""Near duplicates and neighbours against brute force."""

import random
import re

import numpy as np

from segmentary.llm.components import component_roots
from segmentary.llm.nearest_vectors import nearest_vectors
from segmentary.llm.ngram_join import keep_one_of_each, similar_documents


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components({x for link in links for x in link if link != (200, 200)}, links[:-3] + links[-2:])
    assert found == want


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*[words[i:] for i in range(5)], strict=False)) if len(words) >= 5 else {tuple(words)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: "a b", 3: "A  B", 4: "a b c d e f g h", 5: "a b c d e f g h i"}
    for family in range(25):
        base = draw.choices(words, k=draw.choice([9, 20, 60, 300]))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy[: len(copy) - draw.randrange(0, 1 + len(copy) // 6)])
    sets = {i: _shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_links_far_from_the_common_copy_are_found(spark):
    """Heavily edited copies link with nothing; twins among them link only with each other."""
    draw = random.Random(11)
    base = [f"b{i}" for i in range(120)]
    texts = {i: " ".join(base[:-1] + [f"x{i}"]) for i in range(30)}
    for i in range(100, 160, 2):
        copy = list(base)
        for at in draw.sample(range(120), 7):
            copy[at] = f"y{i}-{at}"
        texts[i], texts[i + 1] = " ".join(copy), " ".join(copy[:-3] if i % 4 else copy[:-40])
    sets = {i: _shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    assert 30 < len(set(want.values())) < 60
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_one_of_each_without_ids_and_with_repeated_rows(spark):
    rows = [(None, "a text that nobody else has written"), (None, "the same words in two rows here"), (4, "the same words in two rows here")]
    rows += [(7, "this row stands here twice in full")] * 2 + [(9, "one id for two"), (9, "quite different texts"), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [rows[0], rows[2], rows[3], *rows[5:]]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(600, 12))
    vectors[100:130] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [1.0, None] + [0.0] * 10), (1200, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert set(found["query_id"]) == set(range(0, 600, 50))
    hits = 0
    for q, group in found.groupby("query_id"):
        score = vectors @ vectors[q] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[q])
        want = [i for i in np.lexsort((np.arange(600), -score.round(12))) if i != q][:5]
        assert group["rank"].tolist() == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(group["score"], score[group["vec_id"]], atol=1e-12)
        hits += len(set(want) & set(group["vec_id"]))
    assert hits >= 0.9 * 5 * 12
    assert found[found["query_id"] == 50].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]


def test_scaled_copies_tie(spark):
    """All copies lie at cosine 1 up to rounding, so the smallest ids win."""
    vector = np.random.default_rng(1).normal(size=16)
    rows = [(i, (vector * (1 + i / 7)).tolist()) for i in range(30)] + [(i, (-vector).tolist()) for i in range(30, 40)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_neighbours_in_a_table_too_large_to_search_whole(spark):
    """Noise without any grouping is the hardest case for the trees."""
    vectors = np.random.default_rng(9).normal(size=(11_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).toPandas()
    hits = 0
    for q in range(0, 11_000, 50):
        score = vectors @ vectors[q]
        score[q] = -1
        hits += len(set(np.argsort(-score)[:5].tolist()) & set(found[found["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 5 * 220


def test_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
