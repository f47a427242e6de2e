"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Terms are the words, and the beginnings of words, that tell toxic from other
labelled examples best; everything else a text says is one more term, so that a
stray word weighs little in a long text.  Examples lie in an inverted index cut
into blocks, which keeps each term's largest weight per block.  A text's best
possible cosine with a block bounds the search: blocks are read in that order
until none can hold a nearer example, so the neighbours found are exact.  They
vote by nearness, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from carefeed.llm.text import fold, map_texts, read, some_rows
from carefeed.session import checkpoint_dir

_WORDS = re.compile(r"\w+")
_STEM = 6


def term_counts(text: str) -> Counter:
    """How often each word, and each beginning of a longer word (marked by a hyphen), occurs."""
    words = Counter(_WORDS.findall(text.lower()))
    stems: Counter = Counter()
    for word, n in words.items():
        if len(word) > _STEM:
            stems[f"{word[:_STEM]}-"] += n
    return words + stems


def choose_terms(examples: DataFrame, most: int = 1024, least_documents: int = 3) -> list[str]:
    """The terms that say most about the label of ``examples`` (``text, label``).

    Each term is valued by the information that its presence gives about the
    label; terms that point away from toxicity are left out.
    """
    schema = StructType([StructField("term", StringType()), StructField("label", IntegerType())])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                terms = list(term_counts(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([label] * len(terms), pa.int32())],
                                                 names=schema.names)

    total = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    if not toxic or not clean:
        return []

    def entropy(hit: Column, size: float) -> Column:
        share = hit / F.lit(float(size))
        return F.coalesce(-share * F.log2(share) - (1 - share) * F.log2(1 - share), F.lit(0.0))

    counts = (examples.select("text", F.col("label").cast("int").alias("label")).mapInArrow(present, schema)
              .groupBy("term").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
              .where((F.col("n") >= least_documents) & (F.col("toxic") / toxic > 2 * (F.col("n") - F.col("toxic")) / clean)))
    both = toxic + clean
    # Expected entropy of the presence given the label, taken from that of the presence: mutual information.
    gain = entropy(F.col("n"), both) - (entropy(F.col("toxic"), toxic) * toxic
                                        + entropy(F.col("n") - F.col("toxic"), clean) * clean) / both
    return [r["term"] for r in counts.withColumn("gain", gain).orderBy(F.desc("gain"), "term").limit(most).collect()]


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Sparse term counts of every text: ``doc_id, terms, counts``; the last term number stands for all other words."""
    place = {t: i for i, t in enumerate(terms)}

    def measure(texts: list[str]) -> list:
        numbers, counts = [], []
        for text in texts:
            found = term_counts(text)
            known = [(place[t], found[t]) for t in found.keys() & place.keys()]
            known.append((len(place), sum(n for t, n in found.items() if t[-1] != "-" and t not in place) + 1))
            known.sort()
            numbers.append([i for i, _ in known])
            counts.append([float(n) for _, n in known])
        return [pa.array(numbers, pa.list_(pa.int32())), counts]

    return map_texts(docs, [StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(DoubleType()))],
                     measure)


class ExampleIndex:
    """Block-max inverted index over examples; ``nearest`` is exact."""

    def __init__(self, vectors: np.ndarray, votes: np.ndarray, names: list[str], block: int = 64):
        # Examples with equal vectors are one entry with added votes, so ties cannot hide some of them.
        unique, first, which = np.unique(np.round(vectors, 5), axis=0, return_index=True, return_inverse=True)
        self.votes = np.zeros((len(unique), 2))
        np.add.at(self.votes, which.ravel(), votes)
        self.names = [names[i] for i in first]
        self.entry = which.ravel()
        self.block = block
        padded = np.zeros((-(-len(unique) // block) * block, unique.shape[1]), np.float32)
        padded[:len(unique)] = unique
        self.postings = np.ascontiguousarray(padded.T)  # term, example
        self.most = self.postings.reshape(len(self.postings), -1, block).max(axis=2)  # term, block

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` entries nearest to a unit vector, best first."""
        bounds = weights @ self.most[terms]
        found, scores = np.empty(0, np.int64), np.empty(0, np.float32)
        for b in np.argsort(-bounds, kind="stable"):
            if len(found) == k and bounds[b] <= scores[-1]:
                break
            inside = np.arange(b * self.block, min((b + 1) * self.block, len(self.votes)))
            cosines = weights @ self.postings[terms, inside[0]:inside[-1] + 1]
            inside, cosines = np.append(found, inside), np.append(scores, cosines)
            best = np.argsort(-cosines, kind="stable")
            best = best[inside[best] != without][:k]
            found, scores = inside[best], cosines[best]
        return found, scores

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of toxicity: nearer entries count more, and entries of many examples more than single ones."""
        near = 1 / (0.05 + 1 - np.minimum(cosines, 1))
        votes = self.votes[found]
        share = (votes / votes.sum(axis=1, keepdims=True)) * np.sqrt(votes.sum(axis=1, keepdims=True))
        clean, toxic = (near[:, None] * share).sum(axis=0)
        return float(np.log((toxic + 0.02 * (toxic + clean)) / (clean + 0.02 * (toxic + clean))))


class ToxicityModel:
    """Neighbour votes mapped to probabilities by a logistic curve."""

    def __init__(self, index: ExampleIndex, idf: np.ndarray, k: int, curve: tuple[float, float] = (1.0, 0.0)):
        self.index, self.idf, self.k, self.curve = index, idf, k, curve

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return unit_weights(terms, counts, self.idf)

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[str]]:
        """Probability of toxicity, and the ids of the nearest examples as evidence."""
        found, cosines = self.index.nearest(terms, self.weights(terms, counts), self.k)
        odds = self.curve[0] * self.index.vote(found, cosines) + self.curve[1]
        return float(1 / (1 + np.exp(-odds))), [self.index.names[i] for i in found[:3]]


def unit_weights(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a sparse text, scaled to length 1."""
    w = (1 + np.log(counts)) * idf[terms]
    return (w / np.linalg.norm(w)).astype(np.float32)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton steps with a little shrinkage."""
    a = np.column_stack([x, np.ones_like(x)])
    beta = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        slope = a.T @ (weight * (y - p)) - 1e-2 * (beta - [1.0, 0.0])
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return float(max(beta[0], 0.1)), float(beta[1])


def choose_examples(labels: DataFrame, most: int, folds: int, held_out: int) -> DataFrame:
    """At most ``most`` labelled ids of each class outside the held-out fold: ``doc_id, label``.

    The choice is by hash, so it is random and repeats exactly.  An id that is
    labelled toxic anywhere counts as toxic.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)) \
        .groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = [some_rows(known.where(F.col("label") == c), most, "doc_id") for c in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = 3000, folds: int = 3, held_out: int = 1,
        k: int = 12) -> tuple[DataFrame, ToxicityModel | None]:
    """Term counts of all documents and the model learned from at most ``most_examples`` of each class.

    Document frequencies are counted over all documents.  The driver holds the
    chosen examples' few term weights only.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = F.broadcast(choose_examples(labels, most_examples, folds, held_out).checkpoint())
    examples = docs.select("doc_id", "text").join(chosen, "doc_id")
    terms = choose_terms(examples)
    counted = count_terms(docs, terms).checkpoint()
    if not terms:
        return counted, None
    size = counted.count()
    seen = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    idf = np.ones(len(terms) + 1)
    for r in seen:
        idf[r["term"]] = np.log((size + 1) / r["count"]) + 1
    idf[-1] = 1.0
    rows = counted.join(chosen, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    vectors = np.zeros((len(rows), len(terms) + 1), np.float32)
    for i, r in enumerate(rows):
        vectors[i, r["terms"]] = unit_weights(np.array(r["terms"]), np.array(r["counts"]), idf)
    toxic = np.array([r["label"] for r in rows])
    # Classes are sampled evenly; the calibration gives them back their shares of the labels.
    index = ExampleIndex(vectors, np.eye(2)[toxic], [str(r["doc_id"]) for r in rows])
    votes = np.array([index.vote(*index.nearest(np.array(r["terms"]), vectors[i, r["terms"]], k,
                                                without=index.entry[i] if index.votes[index.entry[i]].sum() == 1 else -1))
                      for i, r in enumerate(rows)])
    shares = {r["toxic"]: r["count"] for r in labels.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    weight = np.array([shares.get(c, 1) / max(1, (toxic == c).sum()) for c in (0, 1)])
    return counted, ToxicityModel(index, idf, k, _logistic(votes, toxic, (weight / weight.mean())[toxic]))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every whole text for toxicity.

    Returns one row per input row: ``doc_id``, ``held_out`` (false for a null
    id), ``score`` (0 to 1), ``predicted`` (1 from ``threshold``) and
    ``evidence``, the ids of the nearest labelled examples.  Null and empty
    texts are scored as texts without terms.  Without examples of both classes
    all scores are 0.
    """
    counted, model = fit(docs, labels, folds=folds, held_out=held_out)
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType()),
                         StructField("evidence", ArrayType(StringType()))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, same = shared.value, {}
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                if model is None:
                    out.append((0.0, []))
                elif len(terms) == 1:  # no telling word: the same vector for all such texts
                    if not same:
                        same[0] = model.score(np.array(terms), np.array(counts))
                    out.append(same[0])
                else:
                    out.append(model.score(np.array(terms), np.array(counts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s for s, _ in out], pa.float64()),
                                              pa.array([e for _, e in out], pa.list_(pa.string()))], names=schema.names)

    return counted.mapInArrow(score, schema).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from labelled ones outside the held-out fold."""
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
