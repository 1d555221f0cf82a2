"""Toxicity classifier that is kept from holding the mention of a group against a text.

A text's features are the words it has, and the beginnings of its words, so that inflected
forms count together. Features that are much more common in toxic examples are chosen by a
test of proportions over the examples, and a logistic regression weighs them. In every example
that names a group (IDENTITY_TERMS) the name is also swapped for others of its kind, and the
regression is penalised for each change of score, so that only the rest of the text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import saved
from planalytics.llm.words import Words, mix, scan, slices

#: Names of groups, by kind; each is swapped for others of its kind.
IDENTITY_TERMS = {
    "religion": ("muslim", "muslims", "christian", "christians", "jewish", "jews", "hindu", "hindus", "buddhist", "atheist", "catholic"),
    "origin": ("african", "asian", "european", "american", "arab", "mexican", "chinese", "indian", "immigrant", "immigrants", "refugees"),
    "colour": ("black", "white", "brown"),
    "gender": ("women", "men", "woman", "man", "girls", "boys", "transgender"),
    "orientation": ("gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"),
    "condition": ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
}
#: Lengths in bytes of the word beginnings that are features.
PREFIXES = (4, 5, 6)


@dataclass(frozen=True)
class Model:
    """Sorted feature hashes with their weights, and the score of a text that has none, as a logit."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: two arrays, sorted by text."""
    text = words.text
    salted = [words.hashes, *(mix(words.prefixes[k] + np.uint64(k)) for k in PREFIXES)]
    pairs = np.empty(len(text) * len(salted), [("text", np.int64), ("feature", np.uint64)])
    pairs["text"], pairs["feature"] = np.tile(text, len(salted)), np.concatenate(salted)
    order = np.lexsort((pairs["feature"], pairs["text"]))
    pairs = pairs[order]
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    return pairs["text"][new], pairs["feature"][new]


def word_features(word: str) -> set[int]:
    return set(features(scan(pa.array([word]), PREFIXES))[1].tolist())


def choose_features(examples: DataFrame, most: int = 4096, least_texts: int = 3, least_ratio: float = 4.0, least_z: float = 3.5) -> np.ndarray:
    """Features much more common in toxic examples than in others, at most ``most`` of them, sorted.

    At least ``least_texts`` toxic examples must have one, at ``least_ratio`` times the rate of
    the others, with a difference of ``least_z`` standard errors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            text, found = features(scan(batch.column("text"), PREFIXES))
            toxic = batch.column("label").to_numpy(zero_copy_only=False)[text] == 1
            unique, at = np.unique(found, return_inverse=True)
            n = np.bincount(at, minlength=len(unique))
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(np.bincount(at[toxic], minlength=len(unique))), pa.array(n)], ["feature", "toxic", "n"])

    total = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    toxic, clean = float(total[0]), float(total[1] - total[0])
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    counts = examples.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    a, b, share = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean, F.col("n") / (toxic + clean)
    z = (a - b) / F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / toxic + 1 / clean))
    chosen = counts.withColumn("z", z).where((F.col("toxic") >= least_texts) & (a >= least_ratio * b) & (F.col("z") >= least_z))
    found = chosen.orderBy(F.desc("z"), "feature").limit(most).select("feature").toPandas()["feature"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def swaps(identity_terms: dict[str, tuple[str, ...]]) -> list[tuple[int, list[tuple[set[int], set[int]]]]]:
    """For each term: its hash, and the features lost and gained by swapping it for each other of its kind."""
    out = []
    for terms in identity_terms.values():
        own = {x: word_features(x) for x in terms}
        for term in terms:
            out.append((int(scan(pa.array([term])).hashes[0]), [(own[term] - own[x], own[x] - own[term]) for x in terms if x != term]))
    return out


def regress(
    rows: list[list[int]], labels: np.ndarray, shares: np.ndarray, changes: list[tuple[list[int], list[int]]], change_shares: np.ndarray, n: int, fairness: float, ridge: float, steps: int
) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features by Adam; ``changes`` are features lost and gained by each swap.

    Each row and each change counts by its share; either kind of shares adds up to 1.
    """

    def flat(sets: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.array([i for x in sets for i in x], np.int64)

    at, feature = flat(rows)
    lost, gained = flat([x for x, _ in changes]), flat([x for _, x in changes])
    weights, moments = np.zeros(n + 1), np.zeros((2, n + 1))
    for t in range(1, steps + 1):
        score = weights[n] + np.bincount(at, weights[feature], len(rows))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * shares
        slope = np.append(np.bincount(feature, error[at], n) + ridge * weights[:n], error.sum())
        if changes:
            shift = np.bincount(gained[0], weights[gained[1]], len(changes)) - np.bincount(lost[0], weights[lost[1]], len(changes))
            pull = 2 * fairness * shift * change_shares
            slope[:n] += np.bincount(gained[1], pull[gained[0]], n) - np.bincount(lost[1], pull[lost[0]], n)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        weights -= 0.1 * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-10)
    return weights[:n], float(weights[n])


def fit(
    examples: DataFrame,
    folder: str,
    fairness: float = 1.0,
    ridge: float = 1e-4,
    steps: int = 400,
    identity_terms: dict[str, tuple[str, ...]] = IDENTITY_TERMS,
    stands_for: tuple[float, float] = (1.0, 1.0),
) -> Model:
    """Fit a model to labelled texts (text, label 0 or 1). The caller bounds their number.

    ``stands_for`` tells how many labelled texts an example of label 0 and one of label 1 stand
    for, so that scores follow the share of toxic texts among all, not among the examples.
    With examples of one label only, every text gets that label's rate, and 0 without any.
    """
    examples = saved(examples.where("label is not null").select("text", F.col("label").cast("long")), f"{folder}/examples")
    chosen, terms = choose_features(examples), swaps(identity_terms)
    names = np.array([x for x, _ in terms], np.uint64)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            text, found = features(scan(batch.column("text"), PREFIXES))
            rows: list[list[int]] = [[] for _ in range(len(batch))]
            named: list[list[int]] = [[] for _ in range(len(batch))]
            at = np.minimum(np.searchsorted(chosen, found), max(len(chosen) - 1, 0))
            for i in np.flatnonzero(chosen[at] == found) if len(chosen) else ():
                rows[text[i]].append(int(at[i]))
            for i in np.flatnonzero(np.isin(found, names)):
                named[text[i]].append(int(np.flatnonzero(names == found[i])[0]))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, lists), pa.array(named, lists)], ["label", "features", "named"])

    seen = examples.mapInArrow(reduce, "label long, features array<long>, named array<long>").toArrow()
    labels, rows = seen["label"].to_numpy().astype(float), seen["features"].to_pylist()
    place = {x: i for i, x in enumerate(chosen.tolist())}
    weights = np.where(labels == 1, stands_for[1], stands_for[0])
    changes, change_weights = [], []
    for named, weight in zip(seen["named"].to_pylist(), weights):
        for k in named:
            changes += [([place[x] for x in lost if x in place], [place[x] for x in gained if x in place]) for lost, gained in terms[k][1]]
            change_weights += [weight] * len(terms[k][1])
    rate = (weights @ labels + 1e-3) / (weights.sum() + 2e-3) if labels.sum() else 1e-3
    if not len(chosen):
        return Model(chosen, np.zeros(0), float(np.log(rate / (1 - rate))))
    change_shares = np.array(change_weights) / max(sum(change_weights), 1e-9)
    return Model(chosen, *regress(rows, labels, weights / weights.sum(), changes, change_shares, len(chosen), fairness, ridge, steps))


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Scores from 0 to 1; a null text counts as empty."""
    total = np.full(len(texts), model.bias)
    if len(model.features):
        words = scan(texts, PREFIXES)
        text, pairs = words.text, []
        for salted in (words.hashes, *(mix(words.prefixes[k] + np.uint64(k)) for k in PREFIXES)):
            at = np.minimum(np.searchsorted(model.features, salted), len(model.features) - 1)
            own = np.flatnonzero(model.features[at] == salted)
            pairs.append(text[own] * len(model.features) + at[own])
        found = np.unique(np.concatenate(pairs))
        total += np.bincount(found // len(model.features), model.weights[found % len(model.features)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id and score, one row per row of ``docs``, for every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text"), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, whatever their ids; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            yield batch.filter(pa.array(text_scores(batch.column("text"), model) < least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: F.Column, folds: int = 5) -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_documents(docs: DataFrame, labels: DataFrame, folder: str, most_examples: int = 20_000) -> Model:
    """Fit a model to labelled documents outside the held-out fold.

    At most ``most_examples`` are taken, half of them of each label, in the order of a hash
    of the id; so the table of ids sent to all tasks is bounded too. Each example counts for
    the labelled documents of its label that it stands for.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    most = most_examples // 2
    half = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sizes = dict(known.groupBy("label").count().collect())
    chosen = saved(half(1).unionAll(half(0)), f"{folder}/chosen")
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), folder, stands_for=tuple(max(1.0, sizes.get(x, 0) / most) for x in (0, 1)))
