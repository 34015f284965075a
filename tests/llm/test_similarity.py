"""Near-duplicate and nearest-neighbour operators against brute force on small rows."""

import random

import numpy as np
import pytest

from riverbed.llm import embedding_dedup, links, neighbours, ngram_join
from tests.support import shuffled_bytes


def smallest_reachable(ids, pairs):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (3, 2), (2, 3), (1, 3)]
    got = {r["id"]: r["component"] for r in
           links.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    ids = {i for pair in pairs for i in pair} - {5}
    assert got == smallest_reachable(ids, [p for p in pairs if p != (5, 5)])


def test_components_without_links(spark):
    assert links.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited(words, share, chance):
    return [chance.choice("abcdefgh") * 3 if chance.random() < share else w for w in words]


def random_documents(chance):
    """Invented texts: families of copies with few and many edits, around a shared passage."""
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \t\n", "One", "one", "two words", "TWO  words", "x y z", "ÄB äB c", "äb äB c"]
    for size in (4, 11, 13, 30, 80, 300, 900):
        for _ in range(4):
            base = [f"w{chance.randrange(3000)}" for _ in range(size)]
            texts.append(" ".join(base))
            for share in (0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1):
                copy = edited(base, share, chance)
                texts.append(" ".join(copy + (passage if size == 900 else [])))
    texts += [" ".join(passage + [f"q{chance.randrange(10 ** 6)}" for _ in range(60)]) for _ in range(40)]
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("width,threshold", [(3, 0.9), (5, 0.8)])
def test_ngram_components_equal_brute_force(spark, width, threshold):
    texts = random_documents(random.Random(width))

    def plain(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [plain(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9]
    want = smallest_reachable(range(len(texts)), pairs)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = ngram_join.jaccard_components(docs, width=width, threshold=threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), want[i]) for i in want}


def test_ngram_components_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.jaccard_components(docs).collect() == []


def test_equal_parts_find_sets_at_the_threshold():
    chance = np.random.default_rng(1)
    for size in (10, 19, 40, 77, 150, 260, 500, 2000):
        for _ in range(60):
            spare = ngram_join.most_differences(2 * size, 0.9) // 2
            values = np.unique(chance.integers(0, 2 ** 64, size + 2 * spare, np.uint64))
            chance.shuffle(values)
            left, right = np.sort(values[spare:size + spare]), np.sort(values[:size])
            assert set(ngram_join.band_keys(left, 0.9)) & set(ngram_join.band_keys(right, 0.9))


def vector_rows(count, length, chance):
    """Invented vectors: random ones, near copies of some, exact copies, and unusable ones."""
    base = chance.standard_normal((count, length))
    near = base[:40] + 0.02 * chance.standard_normal((40, length))
    group = base[0] + 0.05 * chance.standard_normal((60, length))
    rows = [v.tolist() for v in np.vstack([base, near, group, base[5:15]])]
    rows += [None, [0.0] * length, [float("nan")] + [1.0] * (length - 1), [None] + [1.0] * (length - 1),
             [float("inf")] * length, [1.0, 2.0]]
    return list(enumerate(rows))


def test_embedding_links_equal_brute_force(spark):
    rows = vector_rows(300, 24, np.random.default_rng(4))
    usable = {i: np.array(v) for i, v in rows[:-6]}
    unit = np.stack([v / np.linalg.norm(v) for v in usable.values()])
    near = unit @ unit.T >= 0.9
    want = smallest_reachable([i for i, _ in rows], np.argwhere(np.tril(near, -1)).tolist())
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embedding_dedup.near_duplicates(df, "vec_id", "embedding").collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (int(near[i].sum()) - 1 if i in usable else 0, want[i], want[i] == i) for i, _ in rows}
    assert embedding_dedup.near_duplicates(df.limit(0), "vec_id", "embedding").count() == 0


def test_nearest_vectors_against_brute_force(spark):
    rows = vector_rows(1200, 24, np.random.default_rng(9))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = neighbours.build_index(df, "vec_id", "embedding")
    got = {}
    for r in neighbours.search(index, df.where("vec_id % 20 = 0 or vec_id = 1205"), "vec_id", "embedding", k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    vectors = np.array([v for _, v in rows[:-6]])
    hits = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:10]
        assert sorted(found) == list(range(1, 11))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found.values())
        assert [s for _, s in sorted(found.values(), key=lambda f: (-f[1], f[0]))] == [found[r][1] for r in range(1, 11)]
        hits += len({i for i, _ in found.values()} & set(order))
    assert hits >= 0.9 * 10 * len(got)


def test_many_queries_share_one_copy_of_the_index(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 8)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).standard_normal((1500, 24)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = neighbours.build_index(df, "vec_id", "embedding")
    before = shuffled_bytes(spark)
    assert neighbours.search(index, df, "vec_id", "embedding", k=2).count() == 2 * 1500
    assert shuffled_bytes(spark) - before < 20_000_000


def test_recall_holds_and_fewer_vectors_are_verified_as_the_index_grows():
    chance, shares = np.random.default_rng(2), []
    for count in (500, 2000, 16000):
        vectors = chance.standard_normal((count, 64))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        along = (neighbours.lifted(vectors, 1.0) @ neighbours.directions(64)).T
        order = np.argsort(along, axis=1)
        verified = []

        class Counted(np.ndarray):
            def __matmul__(self, other):
                verified.append(len(self))
                return np.asarray(self) @ other

        ids = np.arange(count)
        found = neighbours.nearest(vectors.view(Counted), ids, order, np.take_along_axis(along, order, axis=1), 1.0,
                                   vectors[:40], ids[:40], 20, 0.92, 0.65, 1.15)
        scores = vectors[:40] @ vectors.T
        best = np.argsort(-scores, axis=1)[:, 1:21]
        hits = sum(len(set(found[1][found[0] == q].tolist()) & set(best[q].tolist())) for q in range(40))
        assert hits >= 0.95 * 40 * 20
        shares.append(max(verified) / count)
    assert shares == sorted(shares, reverse=True) and shares[2] < shares[0] / 2


def test_vectors_of_every_length_meet_their_own_kind(spark):
    rows = [(i, [1.0, 2.0, float(i)]) for i in range(8)] + [(8, [3.0, 1.0]), (9, [3.0, 1.0]), (10, [3.0, 1.01])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = {r["vec_id"]: (r["n_links"], r["component_id"])
             for r in embedding_dedup.near_duplicates(df, "vec_id", "embedding").collect()}
    assert [links[i] for i in (8, 9, 10)] == [(2, 8)] * 3
    index = neighbours.build_index(df, "vec_id", "embedding")
    found = neighbours.search(index, df.where("vec_id = 9"), "vec_id", "embedding").orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [10, 8]


def test_few_vectors_are_all_found_and_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 0.0]) for i in range(6)] + [(6, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = neighbours.build_index(df, "vec_id", "embedding")
    found = neighbours.search(index, df.where("vec_id = 3"), "vec_id", "embedding").orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 4, 5, 6]
    empty = neighbours.build_index(df.limit(0), "vec_id", "embedding")
    assert neighbours.search(empty, df, "vec_id", "embedding").count() == 0
    assert neighbours.search(index, df.limit(0), "vec_id", "embedding").count() == 0


def test_long_texts_hash_slice_by_slice_like_in_one_go(monkeypatch):
    text = " ".join(f"Wörd{i % 97}" + "\n" * (i % 3) for i in range(5000)) + "x" * 3000
    whole = ngram_join.word_hashes(text)
    assert len(whole) == len(text.split())
    monkeypatch.setattr(ngram_join, "SLICE_BYTES", 500)
    assert np.array_equal(ngram_join.word_hashes(text), whole)
