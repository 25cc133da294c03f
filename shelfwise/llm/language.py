"""Tell the language of a text by unigram piece models, summed over all ways to cut its words into pieces."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import WORD
from shelfwise.llm.textbytes import Texts, joined
from shelfwise.llm.words import class_sample, held_out, letter_runs, letters_of, map_texts, word_values

LONGEST_PIECE = 6
LONGEST_RUN = 16
#: Keeps products over the bytes of a run within range of a double; taken out again at the end.
_LIFT = 64.0
_CHUNK = 20_000


def public_pieces(path: str) -> list[bytes]:
    """Pieces of a public vocabulary (a .tiktoken file) of up to six bytes; all single bytes are among them."""
    with open(path, "rb") as lines:
        pieces = (base64.b64decode(line.split()[0]) for line in lines)
        return [p for p in pieces if len(p) <= LONGEST_PIECE]


class PieceModel:
    """Piece probabilities of each language over one vocabulary."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        hashes = joined(pieces)
        self.keys = hashes.hashes(hashes.starts, hashes.ends)
        order = np.argsort(self.keys)
        self.keys, self.sizes = self.keys[order], np.array([len(pieces[i]) for i in order])
        self.languages = languages
        self.odds = np.zeros((len(pieces) + 1, len(languages)))
        self.name = uuid.uuid4().hex

    def _chunks(self, runs: list[str]) -> object:
        """Runs of similar length together: their indexes, lengths and the piece that starts at each place, by size."""
        coded = [b" " + r.encode() for r in runs]
        order = np.argsort([-len(c) for c in coded], kind="stable")
        for k in range(0, len(order), _CHUNK):
            own = order[k : k + _CHUNK]
            texts = joined([coded[i] for i in own])
            size = texts.ends - texts.starts
            grid = np.full((LONGEST_PIECE + 1, len(own), int(size[0]) + 1), len(self.keys), np.int32)
            place = np.arange(len(texts.data))
            row = np.repeat(np.arange(len(own)), size)
            for n in range(1, LONGEST_PIECE + 1):
                fits = place + n <= texts.ends[row]
                key = texts.hashes(place[fits], place[fits] + n)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                grid[n, row[fits], (place - texts.starts[row])[fits]] = np.where(self.keys[at] == key, at, len(self.keys))
            yield own, size, grid

    def _forward(self, odds: np.ndarray, size: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """Summed probability of all cuttings of each run's first t bytes, for every t."""
        sums = np.zeros((int(size[0]) + 1, len(size), odds.shape[1]))
        sums[0] = 1
        for t in range(1, len(sums)):
            active = int(np.searchsorted(-size, -t, side="right"))
            for n in range(1, min(t, LONGEST_PIECE) + 1):
                sums[t, :active] += sums[t - n, :active] * odds[grid[n, :active, t - n]]
        return sums

    def learn(self, runs: list[str], counts: np.ndarray, rounds: int = 3) -> None:
        """Fit the odds to run counts (a column per language) by expectation maximisation."""
        chunks = list(self._chunks(runs))
        lift = _LIFT ** np.append(self.sizes, 0)[:, None]
        for step in range(rounds):
            seen = np.zeros_like(self.odds)
            for own, size, grid in chunks:
                weight = counts[own]
                if step:
                    ahead = self._forward(self.odds * lift, size, grid)
                    total = ahead[size, np.arange(len(size))]
                    behind = np.zeros_like(ahead)
                    behind[size, np.arange(len(size))] = weight / np.maximum(total, 1e-300)
                for t in range(int(size[0]) - 1, -1, -1):
                    for n in range(1, min(LONGEST_PIECE, int(size[0]) - t) + 1):
                        piece = grid[n, :, t]
                        share = weight * n
                        if step:
                            part = (self.odds * lift)[piece] * behind[t + n]
                            behind[t] += part
                            share = part * ahead[t]
                        for k in range(seen.shape[1]):
                            seen[:, k] += np.bincount(piece, share[:, k], len(seen))
            seen[-1] = 0
            smooth = seen[:-1] + 0.05
            self.odds[:-1] = smooth / smooth.sum(0)

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, and whether it has a letter."""
        runs, word = letter_runs(words, LONGEST_RUN)
        logs = np.zeros((len(runs), len(self.languages)))
        odds = self.odds * _LIFT ** np.append(self.sizes, 0)[:, None]
        for own, size, grid in self._chunks(runs):
            total = self._forward(odds, size, grid)[size, np.arange(len(size))]
            logs[own] = np.log(np.maximum(total, 1e-300)) - size[:, None] * np.log(_LIFT)
        out = np.zeros((len(words), len(self.languages) + 1))
        np.add.at(out[:, :-1], word, logs)
        out[word, -1] = 1
        return out


def learn_languages(docs: DataFrame, vocabulary: str, per_language: int = 400) -> PieceModel:
    """Learn from about ``per_language`` documents of each language; ``docs`` has doc_id, text and lang."""
    sample = class_sample(docs.where("lang is not null and text is not null"), "lang", per_language)
    words = sample.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"({WORD})"))).alias("word"))
    table = words.groupBy("lang", "word").count().toPandas()
    languages = sorted(table["lang"].unique())
    runs, word = letter_runs(letters_of(table["word"].tolist()) if len(table) else [], LONGEST_RUN)
    distinct = {r: i for i, r in enumerate(dict.fromkeys(runs))}
    counts = np.zeros((len(distinct), len(languages)))
    column = table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    if runs:
        np.add.at(counts, ([distinct[r] for r in runs], column[word]), table["count"].to_numpy()[word])
    model = PieceModel(public_pieces(vocabulary), languages)
    if distinct:
        model.learn(list(distinct), counts)
    return model


def _predict(model: PieceModel) -> Callable[[Texts], dict[str, object]]:
    names = np.array([*model.languages, "und"], object)

    def rows(texts: Texts) -> dict[str, object]:
        n, k = len(texts.starts), len(model.languages)
        row, values = word_values(texts, model.name, model.score)
        logs = np.stack([np.bincount(row, values[:, i], n) for i in range(k)] or [np.zeros(n)], 1)
        known = (np.bincount(row, values[:, k], n) > 0) & (k > 0)
        best = logs.argmax(1)
        share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        return {"lang_pred": names[np.where(known, best, k)], "score": np.where(known, share, 0.0)}

    return rows


def identify_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (doc_id, text, lang).

    Each language has a probability for every piece of a fixed public vocabulary (``vocabulary``: a .tiktoken file,
    by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR). A word's probability is the sum over all ways to cut it
    into pieces. Languages are learned from rows with a language whose id is not held out; neither
    language nor id take part in a prediction. Returns doc_id, held_out, lang_pred and score, the posterior.
    Texts that are null or have no letter give ``und`` and 0; so does everything if no row has a language.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang"), path)
    return map_texts(docs.select("doc_id", held_out().alias("held_out"), "text"), "lang_pred string, score double", _predict(model))
