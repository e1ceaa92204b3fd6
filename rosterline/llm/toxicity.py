"""Toxicity scores by weak supervision.

Many voters, each a word, the beginning of a word or a family of different words
with one beginning, say "toxic" when a text has them.  They are found in a bounded
sample of labelled texts.  A generative label
model then estimates, from labelled and unlabelled texts together, how often each
voter speaks up in toxic and in clean texts, and how far voters repeat each other.
Its posterior labels train the linear classifier that scores the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.samples import labelled_sample
from rosterline.llm.textscan import ByteHashes, TextChunk, chunks

#: Texts read for fitting, by label (1, 0 and none), and the longest of them in characters.
FIT_TEXTS = {1: 2_000, 0: 4_000, None: 1_000}
FIT_CHARS = 20_000
#: Bytes of the beginnings of words that can vote; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6)
#: Added to the hash of a beginning where two or more different words of a text share it.
FAMILY = np.uint64(0x5DEECE66D)
#: Voters of the label model, and patterns of the classifier.
VOTERS = 400
PATTERNS = 5_000
#: Patterns expected to pass as toxic by chance.
CHANCE_PATTERNS = 0.5
SCREEN_BITS = 20

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted pattern hashes with their weights, and the score of a text without any."""

    patterns: np.ndarray
    weights: np.ndarray
    bias: float


def _beginnings(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of a chunk, the text of each and the hash of its whole word."""
    chunk = chunk.lowered()
    solid = _WORD_BYTE[chunk.data]
    edge = np.diff(np.concatenate([[0], solid.view(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # a word ends with its text
    text = chunk.text_of(start)
    end = np.minimum(end, chunk.bounds[text + 1])
    hashes, found, texts, words = ByteHashes(chunk.data), [], [], []
    whole = hashes.of(start, end)
    for size in BEGINNINGS:
        long = end - start > size
        found.append(hashes.of(start[long], start[long] + size) + np.uint64(size) if size else whole[long])
        texts.append(text[long])
        words.append(whole[long])
    return np.concatenate(found), np.concatenate(texts), np.concatenate(words)


def _patterns(found: np.ndarray, text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once a text, in order of texts, and once more plus FAMILY where different words of the text share it."""
    order = np.lexsort((found, text))
    found, text, word = found[order], text[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])])[: len(found)])
    if not len(first):
        return found, text
    several = np.minimum.reduceat(word, first) != np.maximum.reduceat(word, first)
    found, text = found[first], text[first]
    found, text = np.concatenate([found, found[several] + FAMILY]), np.concatenate([text, text[several]])
    order = np.argsort(text, kind="stable")
    return found[order], text[order]


def _collect_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found, text = _patterns(*_beginnings(chunk))
            cuts = np.searchsorted(text, np.arange(len(chunk) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic")[chunk.first: chunk.first + len(chunk)].cast(pa.int64()),
                 pa.array([found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], type=pa.binary())],
                names=["toxic", "patterns"])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _chance_of_all_toxic(toxic: np.ndarray, seen: np.ndarray, rate: float) -> np.ndarray:
    """Bound on the chance that so many of the texts with a pattern are toxic although the pattern says nothing."""
    share = np.clip(toxic / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    gain = share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate))
    return np.where(share > rate, np.exp(-seen * gain), 1.0)


def _label_model(votes: np.ndarray, truth: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance that each text is toxic, from voters that speak up (True) or abstain.

    truth is 1, 0 or NaN by text and starts the estimate; a label counts as one
    more voter that is right 98 times in 100.  A voter that others repeat beyond
    what the labels explain loses weight in proportion.
    """
    posterior = np.where(np.isnan(truth), np.where(votes.any(axis=1), 0.9, 0.1), truth)
    label_says = np.where(np.isnan(truth), 0.0, np.where(truth == 1, 1, -1) * np.log(0.98 / 0.02))
    cast = votes.astype(np.float64)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 2, (1 - posterior).sum() + 2
        speaks_toxic, speaks_clean = (posterior @ cast + 0.5) / toxic, ((1 - posterior) @ cast + 0.05) / clean
        rest = cast - np.outer(posterior, speaks_toxic) - np.outer(1 - posterior, speaks_clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        repeated = 1 / np.maximum(np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1).sum(axis=1), 1)
        for_it = np.log(speaks_toxic / speaks_clean) * repeated
        silent = np.log((1 - speaks_toxic) / (1 - speaks_clean)) * repeated
        logit = np.log(toxic / clean) + label_says + cast @ for_it + (1 - cast) @ silent
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _classifier(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on pattern presence, by accelerated gradient steps; weights stay at or above zero."""
    weights, bias, pace, bias_pace = np.zeros(width), -2.0, np.zeros(width), 0.0
    seen = np.bincount(columns, minlength=width) + 5.0
    for _ in range(rounds):
        logit = np.bincount(rows, weights[columns], len(target)) + bias
        error = target - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        pace = 0.9 * pace + np.bincount(columns, error[rows], width) / seen - 0.0005 * weights
        bias_pace = 0.9 * bias_pace + error.mean()
        weights, bias = np.maximum(weights + 0.2 * pace, 0), bias + 0.2 * bias_pace
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most FIT_TEXTS texts, chosen by a hash of their id, none of them held out.

    docs needs doc_id and text, labels doc_id and toxic (1, 0 or null).  Without
    labelled texts of both kinds, no pattern counts and every text scores near 0.
    """
    docs = docs.where(~held_out(F.col("doc_id")))
    chosen = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), FIT_TEXTS, FIT_CHARS)
    sample = chosen.select(F.col("label").alias("toxic"), "text").mapInArrow(_collect_patterns, "toxic long, patterns binary").collect()
    truth = np.array([np.nan if r.toxic is None else r.toxic for r in sample], dtype=float)
    return _fit([np.frombuffer(r.patterns, dtype=np.uint64) for r in sample], truth)


def _fit(texts: list[np.ndarray], truth: np.ndarray) -> ToxicityModel:
    """Fit on the distinct patterns of each sampled text, and its label or NaN."""
    none = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -4.0)
    if not (truth == 1).any() or not (truth == 0).any():
        return none
    rows, found = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    known, columns = np.unique(found, return_inverse=True)
    toxic = np.bincount(columns, truth[rows] == 1, len(known))
    seen = toxic + np.bincount(columns, truth[rows] == 0, len(known))
    chance = _chance_of_all_toxic(toxic, seen, (truth == 1).sum() / (~np.isnan(truth)).sum())
    best = np.argsort(chance, kind="stable")[:PATTERNS]
    best = best[chance[best] * (seen > 1).sum() < CHANCE_PATTERNS]
    if not len(best):
        return none
    place = np.full(len(known), -1)
    place[best] = np.arange(len(best))
    inside = place[columns] >= 0
    rows, columns = rows[inside], place[columns[inside]]
    votes = np.zeros((len(texts), min(len(best), VOTERS)), dtype=bool)
    votes[rows[columns < VOTERS], columns[columns < VOTERS]] = True
    weights, bias = _classifier(rows, columns, _label_model(votes, truth), len(best))
    order = np.argsort(known[best])
    return ToxicityModel(known[best][order], weights[order], float(bias))


def _score(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    low = np.uint64((1 << SCREEN_BITS) - 1)
    screen = np.zeros(1 << SCREEN_BITS, dtype=bool)
    screen[model.patterns & low] = True
    screen[(model.patterns - FAMILY) & low] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, text, word = _beginnings(chunk)
                maybe = screen[found & low]
                found, text = _patterns(found[maybe], text[maybe], word[maybe])
                place = np.searchsorted(model.patterns, found)
                hit = place < len(model.patterns)
                hit[hit] = model.patterns[place[hit]] == found[hit]
                logit = np.bincount(text[hit], model.weights[place[hit]], len(chunk)) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[chunk.first: chunk.first + len(chunk)].cast(pa.int64()), pa.array(1 / (1 + np.exp(-logit)))],
                    names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row of docs.

    docs needs doc_id and text; nothing but the text enters the score.  Null and
    empty texts get the score of a text without any known pattern.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
