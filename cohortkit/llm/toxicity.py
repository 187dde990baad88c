"""Toxicity of documents, learned from document labels but judged by sentence.

Multiple-instance learning: a document is toxic if any of its sentences is. A
sentence's probability is a logistic function of its terms, and a document's
is the noisy-or of its sentences', 1 - (1 - p1)(1 - p2)... Fitting that to
document labels teaches the model which sentences offend, so it can point at
them. Terms are words and their first letters, which also catches inflected
and compound forms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, texts_of
from cohortkit.session import stored

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
PREFIXES = (4, 5)
# Distinct words whose weight a worker remembers.
REMEMBERED_WORDS = 500_000
OFFENDING = "array<struct<start:int,end:int,score:double>>"


def terms_of(word: str) -> list[str]:
    """The terms a word stands for: itself and, marked with *, its first letters."""
    word = word.strip(".,;:!?\"'()[]").lower()
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)] if word else []


def _examples(documents: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Text and label of at most `max_examples` labelled documents, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return texts_of(documents).join(F.broadcast(chosen), "doc_id")


def _choose_terms(examples: DataFrame, max_terms: int, min_documents: int) -> list[str]:
    """Terms that toxic documents hold at least three times as often, the surest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                words = set(text.as_py().split())
                totals[min(1, toxic.as_py())].update({term for word in words for term in terms_of(word)})
        terms = list(totals[0] | totals[1])
        columns = [terms, [totals[1][t] for t in terms], [totals[0][t] for t in terms]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()], strict=True)], ["term", "toxic", "clean"])

    total = examples.agg(F.sum((F.col("toxic") > 0).cast("int")), F.sum((F.col("toxic") <= 0).cast("int"))).first()
    toxic, clean = (max(1, n or 0) for n in total)
    in_toxic, in_clean = F.col("toxic") / toxic, F.col("clean") / clean
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    found = (
        examples.mapInArrow(count, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") + F.col("clean") >= min_documents) & (in_toxic > 3 * in_clean))
        .select("term", ((in_toxic - in_clean) / F.sqrt(share)).alias("strength"))
        .orderBy(F.desc("strength"), "term")
        .limit(max_terms)
    )
    return [row["term"] for row in found.collect()]


def _fit(docs: np.ndarray, sentences: np.ndarray, terms: np.ndarray, toxic: np.ndarray, silent: np.ndarray, n_terms: int) -> tuple[np.ndarray, float]:
    """Term weights and intercept that make the noisy-or of each document fit its label.

    `terms[i]` occurs in sentence `sentences[i]`; sentence j belongs to document
    `docs[j]`. `silent` counts the sentences of each document without any term.
    """
    # log(1 - p) of a sentence is -log(1 + exp(z)), so a document's is a plain sum over sentences.
    weights, slope, steps = np.append(np.full(n_terms, 2.0), -6.0), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, 401):
        bias = weights[-1]
        z = bias + np.bincount(sentences, weights[terms], len(docs))
        total = np.bincount(docs, np.logaddexp(0, z), len(toxic)) + silent * np.logaddexp(0, bias)
        total = np.maximum(total, 1e-9)
        by_total = np.where(toxic > 0, -1 / np.expm1(np.minimum(total, 500)), 1.0) / len(toxic)
        by_z = by_total[docs] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(terms, by_z[sentences], n_terms), by_z.sum() + (by_total * silent).sum() / (1 + math.exp(-bias)))
        gradient[:-1] += 1e-5 * weights[:-1]
        slope, steps = 0.9 * slope + 0.1 * gradient, 0.99 * steps + 0.01 * gradient**2
        weights -= 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(steps / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


class ToxicityModel(dict):
    """Weight of each word, worked out from its terms when first asked for."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(term, 0.0) for term in terms_of(word))
        if len(self) < REMEMBERED_WORDS:
            self[word] = weight
        return weight

    def judge(self, text: str, threshold: float, flagged: float = 1.0) -> tuple[float, list[dict]]:
        """The text's score, and its sentences that score `threshold` or more.

        If none does but the text scores `flagged` or more, its worst sentence comes.
        """
        total, offending, worst = 0.0, [], None
        base = math.log1p(math.exp(self.bias))
        for sentence in SENTENCE.finditer(text):
            weight = sum(map(self.__getitem__, sentence[0].split()))
            if not weight:
                total += base
                continue
            z = self.bias + weight
            total += max(z, 0) + math.log1p(math.exp(-abs(z)))
            found = {"start": sentence.start(), "end": sentence.end(), "score": 1 / (1 + math.exp(-max(z, -500)))}
            if found["score"] >= threshold:
                offending.append(found)
            elif worst is None or found["score"] > worst["score"]:
                worst = found
        score = -math.expm1(-total)
        return score, offending or [worst] * (worst is not None and score >= flagged)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 16_000, max_terms: int = 2_000, min_documents: int = 10) -> ToxicityModel:
    """Learn from the `toxic` labels of at most `max_examples` documents.

    Both bounds are fixed, so what reaches the driver does not grow with the
    corpus: the sentences of the examples, as numbers of the chosen terms.
    Null labels and ids are ignored; a document labelled twice counts as toxic
    if any label says so. Without examples every document scores near zero.
    """
    examples = stored(_examples(documents, labels, max_examples), "toxicity-examples")
    chosen = _choose_terms(examples, max_terms, min_documents)
    numbers = {term: i for i, term in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                found = [[numbers[t] for w in s.split() for t in terms_of(w) if t in numbers] for s in SENTENCE.findall(text.as_py())]
                speaking = [s for s in found if s]
                rows.append((toxic.as_py(), len(found) - len(speaking), speaking))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            types = [pa.int32(), pa.int64(), pa.list_(pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["toxic", "silent", "sentences"])

    rows = examples.mapInArrow(encode, "toxic int, silent bigint, sentences array<array<int>>").collect()
    docs = np.array([i for i, row in enumerate(rows) for _ in row["sentences"]], np.int64)
    sizes = [len(sentence) for row in rows for sentence in row["sentences"]]
    terms = np.array([term for row in rows for sentence in row["sentences"] for term in sentence], np.int64)
    toxic, silent = (np.array([row[name] for row in rows], np.float64) for name in ("toxic", "silent"))
    if not toxic.any():
        return ToxicityModel({}, -20.0)
    weights, bias = _fit(docs, np.repeat(np.arange(len(sizes)), sizes), terms, toxic, silent, len(chosen))
    return ToxicityModel(dict(zip(chosen, weights.tolist(), strict=True)), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5, document_threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every document.

    `offending` lists the character range and the score of each sentence that
    reaches `sentence_threshold`, or of the worst one if only the document
    reaches `document_threshold`. One row per row; null and empty texts have no
    sentence and score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offending = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            judged = [model.judge(text.as_py(), sentence_threshold, document_threshold) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([j[0] for j in judged], pa.float64()), pa.array([j[1] for j in judged], offending)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "offending"])

    return texts_of(documents).mapInArrow(score, f"doc_id bigint, score double, offending {OFFENDING}")


def drop_toxic_documents(documents: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of `documents` that score under `threshold`, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.judge(text.as_py() or "", 1.0)[0] for text in batch.column("text")]
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in four, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the labels held out for testing."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(~is_held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")
