"""Score texts for toxicity with a string-kernel support vector machine over words.

Two words are alike when they share subsequences of three letters, gaps allowed but weighing less, so
an insult with inserted, dropped or spelled-out letters stays close to its plain form.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import WORD, stored
from shelfwise.llm.textbytes import Texts
from shelfwise.llm.words import class_sample, held_out, letter_runs, letters_of, map_texts, word_values

#: Letters a-z are 1 to 26; all others share the remaining symbols; the start of a word is one more.
SYMBOLS = 40
SPAN = 6
DECAY = 0.7
LONGEST_RUN = 24
#: Compounds share their first letters, so these are counted besides whole words.
STEM = 5
_STEPS = [(a, b, DECAY ** (b + 1)) for a, b in combinations(range(1, SPAN), 2)]
_CHUNK = 4_000


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the numbers of its letter triples that span at most six places, and their weights.

    Weights fall with the span and are scaled by word length, so that a word has about unit length in the kernel's space.
    """
    size = np.array([len(w) + 1 for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    latin = (codes >= 97) & (codes <= 122)
    codes = np.where(latin, codes - 96, 27 + codes % (SYMBOLS - 27))
    grid = np.full((len(words), max(int(size.max(initial=1)), 3) + SPAN), -1)
    grid[:, 0] = 0
    row = np.repeat(np.arange(len(words)), size - 1)
    starts = np.concatenate([[0], np.cumsum(size - 1)])[:-1]
    grid[row, np.arange(len(codes)) - starts[row] + 1] = codes
    places = grid.shape[1] - SPAN
    features = np.full((len(words), len(_STEPS), places), SYMBOLS**3)
    weights = np.zeros((len(words), len(_STEPS), places), np.float32)
    for k, (a, b, weight) in enumerate(_STEPS):
        last = grid[:, b : b + places]
        there = last >= 0
        triple = (grid[:, :places] * SYMBOLS + grid[:, a : a + places]) * SYMBOLS + last
        features[:, k][there] = triple[there]
        weights[:, k][there] = weight
    features, weights = features.reshape(len(words), -1), weights.reshape(len(words), -1)
    return features, weights / np.maximum(np.sqrt((weights**2).sum(1, keepdims=True)), 1e-9)


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """The sum of a table of values over each word's subsequences; a very long word has that of its best part."""
    runs, word = letter_runs(words, LONGEST_RUN)
    width = table.shape[1]
    out = np.full((len(words), width), -1.0, np.float32)
    order = np.argsort([len(r) for r in runs], kind="stable")
    for k in range(0, len(runs), _CHUNK):
        own = order[k : k + _CHUNK]
        features, weights = subsequences([runs[i] for i in own])
        sums = np.zeros((len(own), width), np.float32)
        for j in range(features.shape[1]):
            sums += table[features[:, j]] * weights[:, j, None]
        np.maximum.at(out, word[own], sums)
    return out


def witnesses(toxic: np.ndarray, clean: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """How far each count of toxic documents lies above chance, in standard deviations, and whether that is far enough."""
    share = sizes[0] / max(sum(sizes), 1)
    seen = np.maximum(toxic + clean, 1)
    surprise = (toxic - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return surprise, (surprise > 4) & (toxic >= 3) & (toxic * sizes[1] > 10 * clean * sizes[0])


def train_words(
    words: list[str], toxic: np.ndarray, clean: np.ndarray, sizes: tuple[int, int], stems: set[str], landmarks: int = 384
) -> np.ndarray:
    """A value for every letter triple, so that a word's summed value is the machine's decision on it.

    toxic and clean count the labelled documents that have the word, out of ``sizes``. Words that come with
    the label far more often than chance are its witnesses, and so are those whose first letters are in ``stems``. The kernel is approximated on landmark words (Nystrom): the
    strongest witnesses and words spread over the rest. The squared-hinge machine is solved in that
    space by repeated least squares over the words inside the margin.
    """
    table = np.zeros((SYMBOLS**3 + 1, 1), np.float32)
    seen = toxic + clean
    surprise, witness = witnesses(toxic, clean, sizes)
    witness |= np.array([w[:STEM] in stems for w in words], bool)
    if not witness.any() or witness.all():
        return table
    order = np.lexsort([-surprise, ~witness])
    half = min(landmarks // 2, int(witness.sum()))
    best = order[np.linspace(0, witness.sum() - 1, half).astype(int)]
    chosen = np.unique(np.concatenate([best, order[np.linspace(witness.sum(), len(order) - 1, landmarks - half).astype(int)]]))
    basis = np.zeros((SYMBOLS**3 + 1, len(chosen)), np.float32)
    features, weights = subsequences([words[i][:LONGEST_RUN] for i in chosen])
    for k in range(len(chosen)):
        np.add.at(basis[:, k], features[k], weights[k])
    basis[-1] = 0
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(np.float64))
    held = values > 1e-4 * values.max()
    root = vectors[:, held] / np.sqrt(values[held])
    root = root.astype(np.float32)
    points = np.ones((len(words), root.shape[1] + 1), np.float16)  # the largest array by far, and half as large
    for k in range(0, len(words), _CHUNK):
        points[k : k + _CHUNK, :-1] = word_scores([w[:LONGEST_RUN] for w in words[k : k + _CHUNK]], basis) @ root
    label = np.where(witness, 1.0, -1.0)
    cost = np.where(witness, 0.5 * len(words) / witness.sum(), 0.5 * len(words) / (~witness).sum()) * np.sqrt(seen / seen.mean())
    weight = np.zeros(points.shape[1])
    for _ in range(12):
        square, right = np.eye(len(weight)), np.zeros(len(weight))
        for k in range(0, len(points), _CHUNK):
            some = points[k : k + _CHUNK].astype(np.float64)
            pull = np.where(label[k : k + _CHUNK] * (some @ weight) < 1, cost[k : k + _CHUNK], 0.0)
            square += (some * pull[:, None]).T @ some
            right += some.T @ (pull * label[k : k + _CHUNK])
        weight = np.linalg.solve(square, right)
    table[:, 0] = basis @ (root @ weight[:-1])
    return np.vstack([table, [[weight[-1]]]]).astype(np.float32)


class ToxicityModel:
    """Word machine and the logistic curve that turns a text's strongest words into a score."""

    def __init__(self, table: np.ndarray):
        self.table, self.bias = (table[:-1], float(table[-1, 0])) if len(table) > SYMBOLS**3 + 1 else (table, -1.0)
        self.curve = np.array([-3.0, 0, 0, 0])
        self.name = uuid.uuid4().hex

    def score(self, words: list[str]) -> np.ndarray:
        return word_scores(words, self.table) + self.bias

    def evidence(self, texts: Texts) -> np.ndarray:
        """For each text: a constant, its strongest word, how many words are witnesses, and its length (logarithms)."""
        n = len(texts.starts)
        row, values = word_values(texts, self.name, self.score)
        best = np.full(n, -2.0)
        np.maximum.at(best, row, values[:, 0])
        witnesses = np.bincount(row, np.clip(2 * values[:, 0] - 1, 0, 1), n)
        return np.stack([np.ones(n), np.clip(best, -2, 2), np.log1p(witnesses), np.log1p(np.bincount(row, minlength=n)) / 5], 1)


def _logistic(points: np.ndarray, label: np.ndarray) -> np.ndarray:
    weight = np.zeros(points.shape[1])
    for _ in range(30):
        odds = 1 / (1 + np.exp(-np.clip(points @ weight, -30, 30)))
        slope = points.T @ (label - odds) - 0.1 * weight
        weight += np.linalg.solve((points * (odds * (1 - odds) + 1e-6)[:, None]).T @ points + 0.1 * np.eye(len(weight)), slope)
    return weight


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from a bounded ``sample`` of labelled documents: doc_id, text and toxic (0 or 1).

    Two thirds of the sample teach the words, the rest the curve. Of the words that only one document of the
    sample has, one in twelve is learned from.
    """
    taught = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) > 0
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})")))

    def counted(parts: Column) -> pd.DataFrame:
        pairs = sample.where(taught).select("toxic", F.explode(parts).alias("word"))
        counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        return counts.where("toxic + clean > 1 or crc32(word) % 12 = 0").toPandas()

    table = counted(words)
    sizes = {r["toxic"]: r["count"] for r in sample.where(taught).groupBy("toxic").count().collect()}
    table["word"] = letters_of(table["word"].tolist()) if len(table) else []
    table = table[table["word"] != ""].groupby("word", as_index=False).sum()
    both = (sizes.get(1, 0), sizes.get(0, 0))
    stems = counted(F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM))))
    stems = stems[stems["word"].str.len() == STEM]
    strong = witnesses(stems["toxic"].to_numpy(float), stems["clean"].to_numpy(float), both)[1]
    learned = (table["word"].tolist(), table["toxic"].to_numpy(float), table["clean"].to_numpy(float), both, set(stems["word"][strong]))
    # The machine's matrices take hundreds of megabytes, so a task solves it and only its table of values comes back.
    trained = sample.sparkSession.sparkContext.parallelize([learned], 1).map(lambda x: train_words(*x)).first()
    model = ToxicityModel(trained)
    names = [f"e{k}" for k in range(4)]
    evidence = map_texts(
        sample.where(~taught).select("toxic", "text"),
        ", ".join(f"{n} double" for n in names),
        lambda texts: dict(zip(names, model.evidence(texts).T)),
    ).toPandas()
    if evidence["toxic"].nunique() == 2:
        label = evidence["toxic"].to_numpy(float)
        model.curve = _logistic(evidence[names].to_numpy(), label)
    return model


def _predict(model: ToxicityModel, threshold: float) -> Callable[[Texts], dict[str, object]]:
    def rows(texts: Texts) -> dict[str, object]:
        score = 1 / (1 + np.exp(-np.clip(model.evidence(texts) @ model.curve, -30, 30)))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return rows


def _taught(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """The model taught by about ``per_class`` documents of each label.

    The sample is drawn from the labels alone, so it is small enough to be sent to the documents, whose texts are not shuffled.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = stored(class_sample(known, "toxic", per_class), "taught-labels").withColumnRenamed("doc_id", "of_doc")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of_doc"))
    return learn_toxicity(stored(texts.select("doc_id", "text", "toxic"), "taught-texts"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text); ``labels`` has doc_id and toxic (0, 1 or null).

    Only labels of documents that are not held out are learned from; labels, ids and sources take no part in
    a score. Returns doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on). Null and empty
    texts get the score of a text without words. Without labels of both kinds every score is low.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), "text")
    return map_texts(scored, "score double, predicted int", _predict(_taught(docs, labels), threshold))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score_toxicity would predict as toxic; columns are kept."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    return map_texts(rows, "score double, predicted int", _predict(_taught(docs, labels), threshold)).where("predicted = 0").select("row.*")
