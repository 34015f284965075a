"""The dataset manifest against a plain computation, on rows that the tests make up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riverbed.llm import manifest
from riverbed.llm.storage import ship_package


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The last node, and for each first node the siblings before and after it, level by level."""
    witnesses, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            first = place - place % 3
            witnesses[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], witnesses


def written(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_one(spark, levels):
    ship_package(spark)
    sizes = {"a": 40, None: 1, "é": 9, "": 3, "b": 10, "a b": 28, "Z": 2}
    rows = [(1000 * k + i, f"line {i}\n" if i % 5 else None, source, None if i % 3 else "en", i, "same")
            for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "", "b", None, None, "same"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, place string")
    got = manifest.manifest(docs.repartition(3), keep=("place",), levels=levels).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("witness"))).collect()
    trees = {}
    for doc_id, text, source, lang, n_chars, _ in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, written(doc_id, source, lang, n_chars, text)))
    order = sorted(trees, key=lambda source: (source is not None, (source or "").encode()))
    built = {source: plain_tree([leaf for *_, leaf in sorted(trees[source])]) for source in order}
    root, above = plain_tree([built[source][0] for source in order])
    want = sorted((leaf, built[source][0], root, witness + above[place]) for place, source in enumerate(order)
                  for (*_, leaf), witness in zip(sorted(trees[source]), built[source][1]))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.witness]) for r in got) == want
    assert all(r.folded == root and r.place == "same" for r in got)
    assert manifest.manifest(docs.limit(0)).count() == 0

