"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks: its runs of text between block-level tags, in order.
Each block becomes a vector of hashed tag-path names, hashed words and a few
measures.  A bidirectional LSTM reads the whole sequence of blocks, so the verdict
on one block takes the rest of the page into account.  The network is trained on
pages composed from common layouts, where it is known what the article is.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterline.llm.textscan import ByteHashes, chunks

PATH_SLOTS, WORD_SLOTS, MEASURES = 509, 16, 4
WIDTH = PATH_SLOTS + WORD_SLOTS + MEASURES
HIDDEN = 12
#: Pages that the labeller is trained on, and passes over them.
TRAINING_PAGES, EPOCHS = 720, 10
#: Pages cut into blocks at once, blocks described by full vectors at once, and blocks (each page counted
#: as long as the longest) labelled at once.
PAGES_AT_ONCE, BLOCKS_AT_ONCE, PADDED_BLOCKS = 1024, 2048, 16_384

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.  Those of the first kind hold no tags and run to the end of the page if unclosed.
_RAW = "script|style|title|textarea"
_SILENT = frozenset("template noscript svg iframe object select button".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|<[a-z][^>]*+\Z",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
#: Tags that end an open element of the first kind.
_CLOSES = {"p": frozenset("p div ul ol li table section article aside header footer nav form main h1 h2 h3 h4 h5 h6 blockquote pre figure hr".split()),
           "li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
           "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"])}


@dataclass(frozen=True)
class Block:
    """A run of text: the names of the elements around it, the text, and how much of it is links."""

    path: tuple[str, ...]
    text: str
    linked: float


@lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> str:
    names = " ".join(x for m in _NAMES.finditer(attributes) for x in m.groups() if x) if attributes else ""
    return f"{tag} {names}".lower()


def _silent_ends(marks: list[re.Match]) -> dict[int, int]:
    """Places of the start tags of silent elements, and of their end tags; an unclosed element ends where it starts."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in _SILENT}
    for i, mark in enumerate(marks):
        tag = (mark.group(3) or "").lower()
        if tag in _SILENT and not mark.group(2):
            ends[i] = i
            if tag != "svg" or not mark.group(4).endswith("/"):
                opened[tag].append(i)
        elif tag in _SILENT and opened[tag]:
            ends[opened[tag].pop()] = i
    return ends


def blocks(page: str | None) -> list[Block]:
    """Cut a page into blocks; broken and missing tags are tolerated."""
    page, found = page or "", []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, at = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(tuple(name for _, name in stack), text, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            parts.append(piece)
            if any(tag == "a" for tag, _ in stack):
                linked += len(piece)

    marks = list(_MARKUP.finditer(page))
    ends, silent_to = _silent_ends(marks), -1
    for i, mark in enumerate(marks):
        if i > silent_to:
            read(page[at: mark.start()])
        at = mark.end()
        silent_to = max(silent_to, ends.get(i, -1))
        tag = (mark.group(3) or "").lower()
        if not tag or i <= silent_to or tag in _SILENT:
            continue
        if tag not in _INLINE:
            flush()
        if mark.group(2):
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in _VOID:
            while stack and tag in _CLOSES.get(_open_block(stack), ()):
                while stack.pop()[0] in _INLINE:
                    pass
            stack.append((tag, _element(tag, mark.group(4))))
    read(page[at:])
    flush()
    return found


def _open_block(stack: list[tuple[str, str]]) -> str:
    return next((tag for tag, _ in reversed(stack) if tag not in _INLINE), "")


def _slot(name: str) -> int:
    value = 0
    for c in name.encode():
        value = (value * 16777619 ^ c) & 0xFFFFFFFF
    return (value ^ value >> 15) % PATH_SLOTS


@lru_cache(maxsize=2_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SLOTS)
    for name in path:
        tag, _, rest = name.partition(" ")
        vector[_slot(tag)] = 1
        for part in _PART.findall(rest):
            vector[_slot(part)] = 1
    return vector


def _vectors(found: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(found), WIDTH))
    for chunk in chunks(pa.array([b.text for b in found], type=pa.string())):
        start, end = chunk.words()
        text = chunk.text_of(start)
        slot = (ByteHashes(chunk.data).of(start, end) % np.uint64(WORD_SLOTS)).astype(np.int64)
        counts = np.bincount(text * WORD_SLOTS + slot, minlength=len(chunk) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
        out[chunk.first: chunk.first + len(chunk), PATH_SLOTS: PATH_SLOTS + WORD_SLOTS] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for i, block in enumerate(found):
        out[i, :PATH_SLOTS] = _path_vector(block.path)
        out[i, -MEASURES:] = 1, min(np.log1p(len(block.text)) / 6, 1.5), block.linked, block.text[-1] in ".!?:;\"'"
    return out


@dataclass
class BlockLabeller:
    """Weights of both LSTM directions and of the output unit."""

    cells: list[np.ndarray]
    out: np.ndarray

    def weigh(self, found: list[Block]) -> np.ndarray:
        """What the blocks feed to the gates of both directions, side by side; wide vectors are made for few blocks at once."""
        weights = np.concatenate([cell[:WIDTH] for cell in self.cells], axis=1)
        return np.concatenate([_vectors(found[at: at + BLOCKS_AT_ONCE]) @ weights for at in range(0, len(found), BLOCKS_AT_ONCE)])

    def scores(self, fed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance of article text by page and block; pages are padded to equal length and come longest first."""
        ahead, behind = np.split(fed, 2, axis=2)
        states = _run(self.cells[0], ahead, lengths), _turned(_run(self.cells[1], _turned(behind, lengths), lengths), lengths)
        return _squash(np.concatenate(states, axis=2) @ self.out[:-1] + self.out[-1])


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _turned(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every page's blocks in reverse order, padding left at the end."""
    step = np.arange(values.shape[1])
    place = np.where(step < lengths[:, None], lengths[:, None] - 1 - step, step)
    return np.take_along_axis(values, place[:, :, None], axis=1)


def _run(cell: np.ndarray, fed: np.ndarray, lengths: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of one direction; training passes a list that gets what it needs of every step.

    The gates are input, forget, output and candidate, and ``fed`` is what the inputs
    bring to them.  Pages that have ended are skipped, as they lie at the end of the arrays.
    """
    pages, steps, _ = fed.shape
    state, memory, states = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN)), np.zeros((pages, steps, HIDDEN))
    for k in range(steps):
        n = int(np.searchsorted(-lengths, -k, side="left"))
        gates = fed[:n, k] + state[:n] @ cell[WIDTH:]
        opened, fresh = _squash(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
        take, hold, give = opened[:, :HIDDEN], opened[:, HIDDEN: 2 * HIDDEN], opened[:, 2 * HIDDEN:]
        before = state[:n].copy(), memory[:n].copy()
        memory[:n] = hold * before[1] + take * fresh
        shown = np.tanh(memory[:n])
        state[:n] = give * shown
        states[:n, k] = state[:n]
        if kept is not None:
            kept.append((n, take, hold, give, fresh, shown, before))
    return states


def _slopes(cell: np.ndarray, inputs: np.ndarray, kept: list, errors: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights from the gradient of its states."""
    slope, later_state, later_memory = np.zeros_like(cell), np.zeros((len(inputs), HIDDEN)), np.zeros((len(inputs), HIDDEN))
    for k in range(len(kept) - 1, -1, -1):
        n, take, hold, give, fresh, shown, (state, memory) = kept[k]
        at_state = errors[:n, k] + later_state[:n]
        at_memory = later_memory[:n] + at_state * give * (1 - shown**2)
        gates = np.concatenate([at_memory * fresh * take * (1 - take), at_memory * memory * hold * (1 - hold),
                                at_state * shown * give * (1 - give), at_memory * take * (1 - fresh**2)], axis=1)
        slope[:WIDTH] += inputs[:n, k].T @ gates
        slope[WIDTH:] += state.T @ gates
        later_state[:n], later_memory[:n] = gates @ cell[WIDTH:].T, at_memory * hold
    return slope


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    out = np.zeros((len(pages), max(lengths.max(initial=0), 1), pages[0].shape[1]))
    for i, page in enumerate(pages):
        out[i, : len(page)] = page
    return out, lengths


#: Names that sites give to the parts of a page.
_ARTICLE_NAMES = ("article", "main", 'div class="content"', 'div class="post"', 'div class="entry"', 'div id="article"',
                  'div class="story"', 'section class="article"', 'div class="text"', 'div class="post-body"')
_OTHER_NAMES = ("nav", "header", "footer", "aside", "form", 'div class="menu"', 'div class="sidebar"', 'div class="ad"', 'div class="ads"',
                'div class="advert"', 'div class="cookie"', 'div class="notice"', 'div class="banner"', 'div class="promo"', 'div class="related"',
                'div class="share"', 'div class="newsletter"', 'div class="comments"', 'section id="comments"', 'div class="comment"',
                'div class="consent"', 'div class="breadcrumb"', 'div class="popup"', 'div class="sponsored"', 'ul class="nav"', 'div id="footer"', 'div id="header"')


def _sentence(draw: random.Random, words: int) -> str:
    """Made-up words, some with signs attached; now and then one word over and over."""
    word = lambda: "".join(draw.choice("bcdfghlmnprstvw") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    said = [word()] * words if draw.random() < 0.1 else [word() for _ in range(words)]
    mark = draw.choice(["", "", "", "", "", "", "***", " |", ",", "!!"])
    return (mark + " ").join(said).capitalize()


def training_page(draw: random.Random) -> tuple[str, set[str]]:
    """A made-up page of a common layout, and the texts of its article blocks."""
    article: set[str] = set()

    def own(tag: str, words: int) -> str:
        text = _sentence(draw, words) + ("" if tag.startswith("h") else ".")
        article.add(text)
        return f"<{tag}>{text}</{tag}>"

    def other() -> str:
        name = draw.choice(_OTHER_NAMES)
        tag, make = name.split()[0], draw.random()
        if make < 0.4:
            inside = "<ul>" + "".join(f'<li><a href="/x">{_sentence(draw, draw.randint(1, 3))}</a></li>' for _ in range(draw.randint(2, 6))) + "</ul>"
        elif make < 0.7:
            inside = "".join(f"<p>{_sentence(draw, draw.randint(3, 40))}.</p>" for _ in range(draw.randint(1, 3)))
        else:
            inside = f"{_sentence(draw, draw.randint(2, 25))}."
        return f"<{name}>{inside}</{tag}>"

    name = draw.choice(_ARTICLE_NAMES)
    body = [own("h1", draw.randint(2, 9))] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 9)):
        body.append(own(draw.choice(["p"] * 9 + ["h2", "li", "blockquote", "div"]), draw.choice([2, 5, 15, 30, 60])))
        if draw.random() < 0.08:
            body.append(other())
    around = [[other() for _ in range(draw.randint(0, 3))] for _ in range(2)]
    wrap = draw.choice(["{}", "<div>{}</div>", '<div class="page"><div class="row">{}</div></div>'])
    return "<html><body>" + wrap.format("".join([*around[0], f"<{name}>", *body, f"</{name.split()[0]}>", *around[1]])) + "</body></html>", article


def train_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 5) -> BlockLabeller:
    """Train on made-up pages, by back-propagation through the sequences with Adam steps."""
    draw, rng = random.Random(seed), np.random.RandomState(seed)
    examples = []
    for _ in range(pages):
        page, article = training_page(draw)
        found = blocks(page)
        examples.append(np.column_stack([_vectors(found), [b.text in article for b in found]]))
    cells = [rng.normal(0, 0.15, (WIDTH + HIDDEN, 4 * HIDDEN)) for _ in range(2)]
    model = BlockLabeller(cells, rng.normal(0, 0.15, 2 * HIDDEN + 1))
    values = [*model.cells, model.out]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        pace = 0.02 * (1 - epoch / epochs)
        order = rng.permutation(pages)
        for part in np.array_split(order, max(pages // 24, 1)):
            table, lengths = _padded(sorted((examples[i] for i in part), key=len, reverse=True))
            inputs, truth = table[..., :-1], table[..., -1]
            turned = _turned(inputs, lengths)
            kept, kept_behind = [], []
            ahead = _run(model.cells[0], inputs @ model.cells[0][:WIDTH], lengths, kept)
            behind = _run(model.cells[1], turned @ model.cells[1][:WIDTH], lengths, kept_behind)
            both = np.concatenate([ahead, _turned(behind, lengths)], axis=2)
            here = np.arange(table.shape[1]) < lengths[:, None]
            error = (_squash(both @ model.out[:-1] + model.out[-1]) - truth) * here / here.sum()
            back = error[..., None] * model.out[:-1]
            slopes = [_slopes(model.cells[0], inputs, kept, back[..., :HIDDEN]),
                      _slopes(model.cells[1], turned, kept_behind, _turned(back[..., HIDDEN:], lengths)),
                      np.append(np.tensordot(error, both, 2), error.sum())]
            step += 1
            for value, a, b, slope in zip(values, first, second, slopes, strict=True):
                a += 0.1 * (slope - a)
                b += 0.01 * (slope**2 - b)
                value -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The article text of every page: the blocks that the labeller accepts, joined by spaces."""
    cut = [blocks(page) for page in pages]
    order = sorted(range(len(pages)), key=lambda i: -len(cut[i]))
    out = [""] * len(pages)
    order = order[: sum(map(bool, cut))]
    while order:
        # As many pages as fill the padded table, one at least; the first is the longest.
        part = order[: max(PADDED_BLOCKS // len(cut[order[0]]), 1)]
        order = order[len(part):]
        fed = np.split(model.weigh([b for i in part for b in cut[i]]), np.cumsum([len(cut[i]) for i in part])[:-1])
        scores = model.scores(*_padded(fed))
        for i, row in zip(part, scores, strict=True):
            out[i] = " ".join(b.text for b, s in zip(cut[i], row, strict=False) if s >= 0.5)
    return out


def _extract(model: BlockLabeller) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = pa.array(main_texts(part.column("html").to_pylist(), model), type=pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """page_id, url and text of every row of pages: the article without what surrounds it.

    pages needs page_id, url and html; other columns are ignored and repeated rows
    are read each.  Character references are decoded and white space inside a block
    becomes one space.  Null and empty pages, and pages without an article, give an
    empty text.  Without a model, one is trained first.
    """
    pages = pages.select("page_id", "url", "html")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.mapInArrow(_extract(model or train_labeller()), schema)
