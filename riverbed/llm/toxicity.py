"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over terms that tell toxic from other texts; its nearest examples by exact
cosine vote on it, weighted by their similarity. The examples stand in an inverted index cut into
blocks: the largest weight of each term in a block bounds what any example there can reach, so most
blocks are never scored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.ngram_join import shingles
from riverbed.llm.storage import sample_ids, saved

WORD = re.compile(r"[^\W\d_]+")
# Besides whole words, their beginnings of these lengths are terms: they hold what the forms of a word share.
BEGINNINGS = (4, 5, 6)
BLOCK = 64
# Of a text's runs of five words, those with the smallest hashes tell how much it shares with another.
SKETCH = 128
SKETCH_KEYS = 8
PRIOR = 10


def first_copies(sketches: list[np.ndarray]) -> list[int]:
    """The places of the texts that no earlier text resembles by 0.8 or more, judged by their sketches.

    Texts that much alike have one of their smallest hashes in common, but for a few in a million.
    """
    holders: dict[int, int] = {}
    firsts = []
    for place, sketch in enumerate(sketches):
        for key in sketch[:SKETCH_KEYS].tolist():
            other = sketches[holders.setdefault(key, place)]
            union = np.union1d(sketch, other)[:SKETCH]
            if holders[key] != place and np.isin(union, np.intersect1d(sketch, other)).sum() >= 0.8 * len(union):
                break
        else:
            firsts.append(place)
    return firsts


def word_terms(word: str) -> list[str]:
    """A word and its marked beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def term_starts(terms: dict[str, int]) -> frozenset[str]:
    """The first letters of all terms; words that start otherwise hold none."""
    return frozenset(term.rstrip("-")[:BEGINNINGS[0]] for term in terms)


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    starts: frozenset[str]
    idf: np.ndarray
    examples: np.ndarray    # doc_id of each example
    toxic: np.ndarray       # 0 or 1
    votes: np.ndarray       # weight of an example's vote, so that the sample votes like all labelled texts
    blocks: list[np.ndarray]  # TF-IDF of a block's own terms x its examples, each of length 1; row 0 is zero
    rows: np.ndarray        # blocks x terms: the term's row in the block, 0 if no example there has it
    highest: np.ndarray     # terms x blocks: largest weight of the term in the block
    base: float             # share of toxic texts among those without any known term

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each known term occurs."""
        found: dict[int, int] = {}
        for word in WORD.findall((text or "").lower()):
            if word[:BEGINNINGS[0]] in self.starts:
                for term in word_terms(word):
                    if (at := self.terms.get(term)) is not None:
                        found[at] = found.get(at, 0) + 1
        return found

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text as a TF-IDF vector of length 1."""
        at = np.fromiter(sorted(counts), int, len(counts))
        weight = (1 + np.log([counts[i] for i in at])) * self.idf[at]
        return at, weight / np.linalg.norm(weight)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosine, ties to the earlier example, and the cosines.

        Blocks are scored from the highest bound down; the search ends when no bound exceeds the
        k-th cosine found.
        """
        bounds = weight @ self.highest[at]
        best, similar = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < similar[-1] - 1e-6:
                break
            start = block * BLOCK
            cosines = weight @ self.blocks[block][self.rows[block, at]]
            best = np.concatenate([best, start + np.arange(len(cosines))])
            similar = np.concatenate([similar, np.round(cosines, 6)])
            order = np.lexsort((best, -similar))[:k]
            best, similar = best[order], similar[order]
        return best[similar > 0], similar[similar > 0]

    def score(self, text: str | None, k: int) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the examples that say so, nearest first.

        The texts without known terms have one vote between them, for their share of toxic texts.
        """
        counts = self.counts(text)
        if not counts or not len(self.examples):
            return self.base, []
        best, similar = self.nearest(*self.vector(counts), k)
        votes = similar * self.votes[best]
        least = 0.1 * self.votes.min()
        score = (votes @ self.toxic[best] + self.base * least) / (votes.sum() + least)
        return float(score), self.examples[best].tolist()


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000, most_terms: int = 2000,
          least_examples: int = 3) -> ToxicityModel:
    """Learn from labelled texts: `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1).

    At most `per_label` texts of each label serve as examples, chosen by a hash of doc_id. Terms are
    the up to `most_terms` that occur in at least `least_examples` examples and depend most on the
    label (chi-squared above 15, one in ten thousand by chance). Rows with a null label are left out.
    Without examples or terms every text gets the share of toxic labels (0 if there are none).
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    totals = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = sample_ids(labels, "toxic", "doc_id", per_label)

    @F.pandas_udf("term array<string>, times array<int>")
    def text_terms(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            counts: Counter = Counter()
            for word, times in Counter(WORD.findall(text.lower())).items():
                for term in word_terms(word):
                    counts[term] += times
            rows.append((list(counts), list(counts.values())))
        return pd.DataFrame(rows, columns=["term", "times"])

    @F.pandas_udf("array<bigint>")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, 5)[:SKETCH].view(np.int64))

    examples = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .select("doc_id", "toxic", text_terms("text").alias("found"), sketch("text").alias("sketch"))
                     .select("doc_id", "toxic", "sketch", F.arrays_zip("found.term", "found.times")
                             .cast("array<struct<term:string,times:int>>").alias("terms")))
    rows = examples.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "sketch").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    sampled = rows["toxic"].value_counts().to_dict()
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    # Copies and near copies of a text count once, or the words of an often copied one would look telling.
    firsts = pd.concat([label.iloc[first_copies([np.array(row, np.int64).view(np.uint64) for row in label["sketch"]])]
                        for _, label in rows.groupby("toxic")] or [rows])
    once = examples.join(F.broadcast(docs.sparkSession.createDataFrame(
        [(int(doc_id),) for doc_id in firsts["doc_id"]], "doc_id long")), "doc_id").dropDuplicates(["doc_id"])
    different = firsts["toxic"].value_counts().to_dict()
    bad, all_ = different.get(1, 0), sum(different.values())
    # Chi-squared of term against label, from the four counts.
    n, b = F.col("n"), F.col("b")
    chi = (F.pow(b * F.lit(float(all_)) - n * F.lit(float(bad)), 2) * F.lit(float(all_))
           / (n * (F.lit(float(all_)) - n) * F.lit(float(max(1, bad * (all_ - bad))))))
    postings = examples.select("doc_id", "toxic", F.inline("terms"))
    terms = (once.select("toxic", F.inline("terms")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("b"))
             .where((n >= least_examples) & (n < all_)).withColumn("chi", chi).where(F.col("chi") > 15)
             .orderBy(F.desc("chi"), "term").limit(most_terms))
    known = terms.select("term", "n").toPandas()
    chosen_terms = docs.sparkSession.createDataFrame([(term,) for term in known["term"]], "term string")
    found = (postings.join(F.broadcast(chosen_terms), "term")
             .select("doc_id", "term", "times").toPandas())
    return _index(rows, known, found, totals, sampled, share, all_)


def _index(rows: pd.DataFrame, known: pd.DataFrame, found: pd.DataFrame, totals: dict, sampled: dict,
           share: float, different: int) -> ToxicityModel:
    """Build the block index from examples, known terms and the terms found in examples.

    `different` is the number of different texts, among which the known terms were counted.
    """
    terms = {term: i for i, term in enumerate(known["term"])}
    place = {doc: i for i, doc in enumerate(rows["doc_id"])}
    each = {label: totals[label] / n for label, n in sampled.items()}
    toxic = rows["toxic"].to_numpy(float)
    votes = np.array([each[label] for label in rows["toxic"]], float)
    idf = np.log((1 + different) / known["n"].to_numpy(float)) if len(known) else np.empty(0)
    weights = np.zeros((len(terms), len(rows)))
    at = found["term"].map(terms).to_numpy(int)
    weights[at, found["doc_id"].map(place).to_numpy(int)] = (1 + np.log(found["times"].to_numpy(float))) * idf[at]
    empty = ~weights.any(axis=0)
    # A few examples without known terms say little, so the overall share counts as PRIOR more of them.
    base = float((votes[empty] @ toxic[empty] + PRIOR * share) / (votes[empty].sum() + PRIOR))
    # Examples without a known term are never near anything; the others go into the index by their
    # strongest term, so that a block holds few terms and has tight bounds.
    order = np.flatnonzero(~empty)
    order = order[np.argsort(weights[:, order].argmax(axis=0), kind="stable")] if len(order) else order
    weights = weights[:, order] / np.linalg.norm(weights[:, order], axis=0)
    starts = np.arange(0, len(order), BLOCK)
    highest = np.maximum.reduceat(weights, starts, axis=1) if len(order) else np.zeros((len(terms), 0))
    inside = highest.T > 0
    places = np.where(inside, inside.cumsum(axis=1), 0).astype(np.int32)
    blocks = [np.vstack([np.zeros((1, part.shape[1])), part[held]]).astype(np.float32)
              for held, part in ((inside[i], weights[:, start:start + BLOCK]) for i, start in enumerate(starts))]
    return ToxicityModel(terms, term_starts(terms), idf, rows["doc_id"].to_numpy()[order], toxic[order], votes[order], blocks,
                         places, highest.astype(np.float32), base)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column, neighbours: int = 15) -> Column:
    """Toxicity of a text column: struct<score double, evidence array<bigint>>.

    `score` is the estimated probability (0 to 1) that the text is toxic; `evidence` lists the labelled
    examples behind it, nearest first. Null and empty texts, and texts without a term that matters,
    get the share of toxic texts among such examples and no evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<bigint>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(text, neighbours) for text in texts],
                            columns=["score", "evidence"])

    return scores(text)
