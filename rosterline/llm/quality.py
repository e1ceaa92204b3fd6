"""Quality verdicts from line labels.

A linear-chain conditional random field labels every line of a text as content
or boilerplate, taking its neighbours into account.  The share of a text's
characters on content lines decides whether the text is kept.  Plain counts of
words, symbols and repetition come along and reject texts on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.samples import labelled_sample
from rosterline.llm.textscan import ByteHashes, TextChunk, chunks, mix, windows

#: What the labeller sees of a line: a constant, symbols per word, share of capitals, equal to an
#: earlier line, share of words in repeated windows, at most three words, closing punctuation.
FEATURES = ("constant", "symbols", "capitals", "duplicate", "repetition", "short", "closed")
#: Labelled texts of each class that the labeller is fitted on, and the longest of them in characters.
FIT_TEXTS = 400
FIT_CHARS = 20_000
#: Texts with a smaller share of content are dropped.
MIN_CONTENT = 0.5
#: A line counts as boilerplate only where that is so many times likelier than content.
BOILERPLATE_ODDS = 1.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"#*$%&|<>!_=~^{}[]\\@"))
_CAPITAL = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_LETTER = _CAPITAL | np.isin(np.arange(256), list(range(ord("a"), ord("z") + 1)))
_CLOSING = np.isin(np.arange(256), list(b".?!:;\"'"))
_RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


@dataclass(frozen=True)
class LineModel:
    """Weights of FEATURES for content against boilerplate, and of each pair of neighbouring labels (0: boilerplate)."""

    weights: tuple[float, ...]
    steps: tuple[tuple[float, float], tuple[float, float]]


#: Used where no labelled texts of both classes exist.
PRIOR = LineModel((2.0, -4.0, -4.0, -1.0, -4.0, -0.5, 1.0), ((1.0, -1.0), (-1.0, 1.0)))


def _within(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of set flags in each stretch."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[end] - total[start]


@dataclass
class _Lines:
    """Counts by text of a chunk, and its lines with words: their text, length and features."""

    counts: dict[str, np.ndarray]
    text: np.ndarray
    length: np.ndarray
    features: np.ndarray


def _read(chunk: TextChunk) -> _Lines:
    data, bounds = chunk.data, chunk.bounds
    hashes = ByteHashes(data)
    start, end = chunk.words()
    text = chunk.text_of(start)
    found, first = windows(hashes.of(start, end), text, REPEAT_WINDOW)
    _, back, times = np.unique(mix(found + text[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = first[times[back] > 1] if len(found) else first
    edge = np.zeros(len(start) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEAT_WINDOW, -1)
    repeated = np.cumsum(edge)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    line_start = np.union1d(bounds[filled], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.append(line_start[1:], len(data)), bounds[chunk.text_of(line_start) + 1])
    line_end = line_end - (data[line_end - 1] == 10)
    from_word, to_word = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    used = to_word > from_word
    line_start, line_end, from_word, to_word = line_start[used], line_end[used], from_word[used], to_word[used]
    line_text, n_words = chunk.text_of(line_start), to_word - from_word
    same = mix(hashes.of(line_start, line_end) + line_text.astype(np.uint64))
    duplicate = np.ones(len(same), dtype=bool)
    duplicate[np.unique(same, return_index=True)[1]] = False

    by_text = np.arange(len(chunk))
    word_from, word_to = np.searchsorted(text, by_text), np.searchsorted(text, by_text, side="right")
    length = end - start
    inner = _within((data & 0xC0) == 0x80, start, end)
    counts = {
        "n_words": word_to - word_from,
        "word_chars": _sum(length - inner, word_from, word_to),
        "n_symbols": _within(_SYMBOL[data], bounds[:-1], bounds[1:]),
        "n_dup_lines": np.bincount(line_text[duplicate], minlength=len(chunk)),
        "n_repeat_words": _within(repeated, word_from, word_to),
    }
    letters = np.maximum(_within(_LETTER[data], line_start, line_end), 1)
    features = np.stack([
        np.ones(len(line_start)),
        np.minimum(_within(_MARK[data], line_start, line_end) / np.maximum(n_words, 1), 2),
        _within(_CAPITAL[data], line_start, line_end) / letters,
        duplicate,
        _within(repeated, from_word, to_word) / np.maximum(n_words, 1),
        n_words <= 3,
        _CLOSING[data[end[to_word - 1] - 1]] if len(start) else np.zeros(0),
    ], axis=1).astype(np.float64)
    return _Lines(counts, line_text, line_end - line_start, features)


def _sum(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[end] - total[start]


def viterbi(scores: np.ndarray, text: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best label sequence (1: content) of each text at once.

    scores holds the content score of every line, text its ascending text index.
    All texts advance line by line together, longest first, so that those that
    have ended drop off the end of the arrays.
    """
    found = np.zeros(len(scores), dtype=np.int8)
    if not len(scores):
        return found
    _, first, count = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(1, count[0] + 1), side="right")
    best = np.stack([np.zeros(len(first)), scores[first]], axis=1)
    came = [None]
    for k in range(1, count[0]):
        n = active[k]
        ways = best[:n, :, None] + steps
        came.append(ways[:, 1] > ways[:, 0])
        best[:n] = ways.max(axis=1)
        best[:n, 1] += scores[first[:n] + k]
    label = best[:, 1] > best[:, 0]
    for k in range(count[0] - 1, -1, -1):
        n = active[k]
        found[first[:n] + k] = label[:n]
        if k:
            label[:n] = came[k][np.arange(n), label[:n].astype(np.int8)]
    return found


def _measure(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights, steps = np.array(model.weights), np.array(model.steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                lines = _read(chunk)
                label = viterbi(lines.features @ weights + np.log(BOILERPLATE_ODDS), lines.text, steps)
                total = np.bincount(lines.text, lines.length, len(chunk))
                content = np.bincount(lines.text, lines.length * label, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[chunk.first: chunk.first + len(chunk)].cast(pa.int64()),
                     *[pa.array(v.astype(np.int64)) for v in lines.counts.values()],
                     pa.array(content / np.maximum(total, 1))],
                    names=["doc_id", *lines.counts, "content_share"])

    return run


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            lines = _read(chunk)
            cuts = np.searchsorted(lines.text, np.arange(len(chunk) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("good")[chunk.first: chunk.first + len(chunk)],
                 pa.array([lines.features[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], type=pa.binary())],
                names=["good", "lines"])


def fit_line_model(docs: DataFrame, labels: DataFrame, rounds: int = 80) -> LineModel:
    """Fit the labeller on texts marked good (quality 1) or bad (quality 0).

    It reads FIT_TEXTS texts of each class, of at most FIT_CHARS characters,
    chosen by a hash of their id.  Every line takes the mark of its text.  Without
    texts of both classes the result is PRIOR.
    """
    chosen = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), {1: FIT_TEXTS, 0: FIT_TEXTS}, FIT_CHARS)
    rows = [(r.good, np.frombuffer(r.lines).reshape(-1, len(FEATURES)))
            for r in chosen.select((F.col("label") == 1).alias("good"), "text").mapInArrow(_line_features, "good boolean, lines binary").collect() if r.lines]
    if len({good for good, _ in rows}) < 2:
        return PRIOR
    return _fit(rows, rounds)


def _fit(rows: list[tuple[bool, np.ndarray]], rounds: int) -> LineModel:
    """Conditional likelihood by gradient ascent; forward and backward passes run over all texts at once."""
    longest = max(len(x) for _, x in rows)
    seen = np.zeros((len(rows), longest, len(FEATURES)))
    here = np.zeros((len(rows), longest), dtype=bool)
    for i, (_, x) in enumerate(rows):
        seen[i, : len(x)], here[i, : len(x)] = x, True
    truth = np.array([good for good, _ in rows])
    lines, pairs = here.sum(), max(here[:, 1:].sum(), 1)
    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    true_steps = np.diag([here[~truth, 1:].sum(), here[truth, 1:].sum()]).astype(float)
    for _ in range(rounds):
        local = np.exp(np.stack([np.zeros_like(here, dtype=float), np.clip(seen @ weights, -30, 30)], axis=2))
        move = np.exp(steps)
        ahead, behind = np.zeros_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for k in range(1, longest):
            ahead[:, k] = (ahead[:, k - 1] @ move) * local[:, k]
            ahead[:, k] /= ahead[:, k].sum(axis=1, keepdims=True)
        for k in range(longest - 2, -1, -1):
            back = (local[:, k + 1] * behind[:, k + 1]) @ move.T
            behind[:, k] = np.where(here[:, k + 1, None], back / back.sum(axis=1, keepdims=True), 1.0)
        each = ahead * behind
        content = each[..., 1] / each.sum(axis=2)
        both = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
        both = (both / both.sum(axis=(2, 3), keepdims=True))[here[:, 1:]].sum(axis=0)
        slopes = [((truth[:, None] - content) * here)[..., None] * seen, (true_steps - both) / pairs]
        slopes[0] = slopes[0].sum(axis=(0, 1)) / lines - 0.002 * weights
        slopes[1] = slopes[1] - 0.02 * steps
        for value, pace, slope in zip((weights, steps), speed, slopes, strict=True):
            pace *= 0.9
            pace += slope
            value += 0.5 * pace
    return LineModel(tuple(weights.tolist()), tuple(map(tuple, steps.tolist())))


def judge_quality(docs: DataFrame, model: LineModel = PRIOR) -> DataFrame:
    """Measure every text and decide whether to keep it.

    docs needs doc_id and text; other columns are ignored and repeated rows are
    judged each.  Returns doc_id, n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words
    in word windows that occur twice or more), base_failed, kept and
    content_share.  Null and empty texts have no words, so they are dropped.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure(model), _RESULT)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & (F.col("content_share") >= MIN_CONTENT)).alias("kept"),
                           "content_share")


def drop_low_quality(docs: DataFrame, model: LineModel = PRIOR) -> DataFrame:
    """The rows of docs whose text judge_quality keeps, with all their columns, in one pass and without a shuffle."""
    measure = _measure(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(np.arange(len(batch)))
            plain = pa.RecordBatch.from_arrays([ids, batch.column("text")], names=["doc_id", "text"])
            keep = [np.zeros(0, dtype=bool)]
            for found in measure(iter([plain])):
                words, repeated, share = (found.column(c).to_numpy() for c in ("n_words", "n_repeat_words", "content_share"))
                keep.append((words >= MIN_WORDS) & (100 * repeated <= MAX_REPEAT_PERCENT * words) & (share >= MIN_CONTENT))
            yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)
