"""Main-text extraction: a small bidirectional LSTM labels every text block of a page.

A page is the sequence of its text blocks. Each block is described by its path (tags, class and id words from
the root down) and by its words, both hashed into short vectors, with its length. The network reads the sequence
in both directions, so a block is judged in the context of the whole page, and keeps the blocks of the article.

The network is trained before use, on layouts put together from the texts of a bounded sample of pages
(``TRAINING_PAGES``): article blocks in one of many containers, between menus, headers, footers, side bars,
notices, adverts, forms and comments. Inside tasks it runs on batches of pages of similar length.

Defined results: null pages and pages without an article have an empty text. Scripts, styles and other parts
that are never shown are no blocks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.word_arrays import word_blocks

TRAINING_PAGES, LAYOUTS, EPOCHS = 200, 600, 6
PATH_SIZE, WORDS_SIZE, HIDDEN = 96, 32, 24
INPUTS = PATH_SIZE + WORDS_SIZE + 2
PAGES_AT_ONCE = 64
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head script style noscript template title textarea select button svg iframe object".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())


@lru_cache(maxsize=100_000)
def _places(words: tuple[str, ...]) -> frozenset[int]:
    """Where the words of a path stand in a block's vector."""
    return frozenset(zlib.crc32(word.encode()) % PATH_SIZE for word in words)


class _Blocks(HTMLParser):
    """Collects the text blocks of a page as (places of the path's words, text).

    Each open element keeps the places of all words down to it, so a block costs the same at any depth.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[int]]] = []
        self.found: list[tuple[frozenset[int], str]] = []
        self.pieces: list[str] = []
        self.hidden = 0

    def path(self) -> frozenset[int]:
        return self.open[-1][1] if self.open else frozenset()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append((self.path(), text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and any(t == tag for t, _ in self.open[-3:]):
                self.handle_endtag(tag)
        elif tag == "br":
            self.pieces.append(" ")
        if tag == "body":
            self.open, self.hidden = [], 0
        if tag not in _VOID:
            words = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, self.path() if tag in _INLINE else self.path() | _places((tag, *words))))
            self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.hidden -= sum(t in _HIDDEN for t, _ in self.open[k:])
                del self.open[k:]
                break
            if tag in _INLINE and self.open[k][0] not in _INLINE:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # browsers skip sections of unknown kinds like comments
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)


def page_blocks(html: str | None) -> list[tuple[frozenset[int], str]]:
    """The text blocks of a page in order, each with the places of its path's words."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def block_vectors(blocks: list[tuple[frozenset[int], str]]) -> np.ndarray:
    """One input row per block."""
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    if not blocks:
        return out
    for vector, (path, _) in zip(out, blocks):
        vector[list(path)] = 1
    for words in word_blocks(pa.array([text for _, text in blocks], pa.string())):
        n = words.counts()
        row = np.repeat(np.arange(len(n)), n)
        cell = row * WORDS_SIZE + (words.hashes(lower=True) % np.uint64(WORDS_SIZE)).astype(np.int64)
        spread = np.bincount(cell, minlength=len(n) * WORDS_SIZE).reshape(len(n), WORDS_SIZE)
        out[words.rows, PATH_SIZE:-2] = spread / np.maximum(n, 1)[:, None]
        out[words.rows, -2] = np.log1p(n) / 5
        out[words.rows, -1] = 1 / np.maximum(n, 1)
    return out


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one output per block. ``cells`` holds (input, recurrent, bias) weights of each direction."""

    cells: list[list[np.ndarray]]
    out: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(random: np.random.Generator) -> BlockLabeller:
        def cell() -> list[np.ndarray]:
            bias = np.zeros(4 * HIDDEN, dtype=np.float32)
            bias[HIDDEN:2 * HIDDEN] = 1
            return [random.normal(0, n**-0.5, (n, 4 * HIDDEN)).astype(np.float32) for n in (INPUTS, HIDDEN)] + [bias]

        return BlockLabeller([cell(), cell()], random.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [*self.cells[0], *self.cells[1], self.out, self.bias]

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def _run(self, x: np.ndarray, cell: list[np.ndarray]) -> tuple[np.ndarray, list[tuple]]:
        """States of one direction for inputs (blocks, pages, INPUTS), and what the way back needs."""
        wx, wh, b = cell
        ahead = x @ wx + b
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        states, tape = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            z = ahead[t] + h @ wh
            gates = self._sigmoid(z[:, :3 * HIDDEN])
            i, f, o, g = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:], np.tanh(z[:, 3 * HIDDEN:])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            tape.append((i, f, o, g, c, *before))
        return states, tape

    def _back(self, x: np.ndarray, cell: list[np.ndarray], tape: list[tuple], d_states: np.ndarray) -> list[np.ndarray]:
        wh = cell[1]
        dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
        d_wh, dh, dc = np.zeros_like(wh), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, c, h_before, c_before = tape[t]
            dh = dh + d_states[t]
            tc = np.tanh(c)
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            dz_all[t] = dz
            d_wh += h_before.T @ dz
            dh, dc = dz @ wh.T, dc * f
        return [np.einsum("tbi,tbz->iz", x, dz_all, optimize=True), d_wh, dz_all.sum(axis=(0, 1))]

    @staticmethod
    def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse order; the padding stays at the end."""
        at = np.arange(len(x))[:, None]
        return np.take_along_axis(x, np.where(at < sizes, sizes - 1 - at, at)[:, :, None], axis=0)

    def scores(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log odds of being article text, for inputs (blocks, pages, INPUTS) of pages with ``sizes`` blocks."""
        ahead, behind = self._run(x, self.cells[0])[0], self._run(self._turned(x, sizes), self.cells[1])[0]
        return np.concatenate([ahead, self._turned(behind, sizes)], axis=2) @ self.out + self.bias

    def gradients(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all blocks."""
        back = self._turned(x, sizes)
        (ahead, tape), (behind, back_tape) = self._run(x, self.cells[0]), self._run(back, self.cells[1])
        both = np.concatenate([ahead, self._turned(behind, sizes)], axis=2)
        real = np.arange(len(x))[:, None] < sizes
        error = (self._sigmoid(both @ self.out + self.bias) - labels) * real / real.sum()
        d_both = error[:, :, None] * self.out
        return [*self._back(x, self.cells[0], tape, d_both[:, :, :HIDDEN]),
                *self._back(back, self.cells[1], back_tape, self._turned(d_both[:, :, HIDDEN:], sizes)),
                np.einsum("tb,tbh->h", error, both), error.sum(keepdims=True)[0]]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((max(sizes.max(), 1), len(pages), pages[0].shape[1]), dtype=np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    return x, sizes


# Containers of article text and of everything else, as path words, with the tags of their blocks.
_ARTICLES = ["article", "main", "main article", "div content", "div article body", "div post", "div entry content", "section story", "div main text", "article post"]
_ARTICLE_TAGS = ["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"]
_BEFORE = ["nav ul li", "header", "header nav ul li", "div menu ul li", "div header", "div ad", "div advert banner", "div cookie notice p", "div notice", "aside p", "div sidebar ul li", "div breadcrumb", "div search form"]
_AMID = ["div ad", "div advert sponsored", "aside", "div promo p", "div share ul li", "form"]
_AFTER = ["footer", "footer p", "div footer", "aside ul li", "div sidebar p", "div related ul li", "div comments p", "section comments div comment p", "ul comments li comment p", "form comment",
          "div newsletter form p", "div ad", "div copyright", "nav ul li", "div cookie notice p"]


def made_layout(texts: list[str], random: np.random.Generator) -> tuple[list[tuple[frozenset[int], str]], np.ndarray]:
    """A page put together from given texts, and 1 for each block of its article."""
    blocks: list[tuple[frozenset[int], str]] = []
    labels: list[int] = []

    def add(path: str, label: int, whole: bool) -> None:
        words = texts[random.integers(len(texts))].split()
        size = len(words) if whole else int(random.integers(1, 25))
        blocks.append((_places(tuple(("html body " + path).split())), " ".join(words[:size]))), labels.append(label)

    def around(places: list[str], most: int) -> None:
        for path in random.choice(places, int(random.integers(0, most + 1))):
            for _ in range(int(random.integers(2, 9)) if path.endswith(" li") or "comment" in path else 1):
                add(str(path), 0, whole="comment" in path and random.random() < 0.5)

    article = str(random.choice(_ARTICLES))
    around(_BEFORE, 4)
    add(f"{article} h1", 1, whole=False)
    for _ in range(int(random.integers(1, 16))):
        add(f"{article} {random.choice(_ARTICLE_TAGS)}", 1, whole=random.random() < 0.8)
        if random.random() < 0.08:
            around([f"{article} {p}" for p in _AMID], 1)
    around(_AFTER, 4)
    return blocks, np.array(labels, dtype=np.float32)


def train_labeller(texts: list[str], seed: int = 5) -> BlockLabeller:
    """Trains on layouts made of the given texts, with Adam."""
    random = np.random.default_rng(seed)
    model = BlockLabeller.fresh(random)
    pages = [(block_vectors(blocks), labels) for blocks, labels in (made_layout(texts or ["text"], random) for _ in range(LAYOUTS))]
    pages.sort(key=lambda page: len(page[1]))
    batches = [pages[i:i + 20] for i in range(0, len(pages), 20)]
    means, squares, step = [np.zeros_like(p) for p in model.parameters()], [np.zeros_like(p) for p in model.parameters()], 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(batches)):
            x, sizes = _padded([page for page, _ in batches[k]])
            labels = _padded([label[:, None] for _, label in batches[k]])[0][:, :, 0]
            step += 1
            for p, g, m, s in zip(model.parameters(), model.gradients(x, sizes, labels), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """Takes ``html`` and any other columns; returns ``row`` (a struct of the others) and ``text``.

    Without a ``model``, one is trained on a sample of these pages.
    """
    if model is None:
        # Chosen by content, so that the order of pages and files does not matter. The choice is made from hashes
        # alone, as every task would otherwise send its own candidates whole.
        hashed = pages.where("html IS NOT NULL").select("html", F.xxhash64("html").alias("key"))
        chosen = [r.key for r in hashed.select("key").distinct().orderBy("key").limit(TRAINING_PAGES).collect()]
        sample = sorted(hashed.where(F.col("key").isin(chosen)).groupBy("key").agg(F.min("html").alias("html")).collect())
        model = train_labeller([text for page in sample for _, text in page_blocks(page.html)])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * PAGES_AT_ONCE):
                part = batch.slice(at, 4 * PAGES_AT_ONCE)
                blocks = [page_blocks(html.as_py()) for html in part.column("html")]
                texts = [""] * len(blocks)
                order = sorted((k for k in range(len(blocks)) if blocks[k]), key=lambda k: len(blocks[k]))
                for group in (order[i:i + PAGES_AT_ONCE] for i in range(0, len(order), PAGES_AT_ONCE)):
                    scores = model.scores(*_padded([block_vectors(blocks[k]) for k in group]))
                    for column, k in enumerate(group):
                        texts[k] = "\n".join(text for (_, text), score in zip(blocks[k], scores[:, column]) if score > 0)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(*[pages[c] for c in pages.columns if c != "html"]).alias("row"), "html")
    return rows.mapInArrow(extracted, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_texts(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
