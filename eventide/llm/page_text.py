"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks. A bidirectional LSTM reads for
each block a vector of its hashed tag path and one of its hashed words, and
labels it as article or not with the whole page as context. The network is
trained on blocks of a bounded sample of pages whose markup tells what they
are, dressed in many other layouts so that it also learns page parts that the
sample lacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

TRAINING_PAGES = 300
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 512, 32, 16
FEATURES = PATH_BUCKETS + WORD_BUCKETS + 2
TRAINING_LAYOUTS = 1500
EPOCHS, BATCH_PAGES, LEARNING_RATE = 6, 32, 0.02

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT = frozenset(("script", "style", "template", "noscript", "title", "head", "select", "textarea", "svg"))
IN_HEAD = frozenset("html head title meta link base style script noscript template".split())
CLOSES_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))

# Tags, classes and ids that page authors give the parts of a page.
ARTICLE_NAMES = ("article", "main", "div.content", "div#content", "div.post", "div.entry-content", "section.story",
                 "div.article-body", "div.post-text", "div#main", "div")
OTHER_PARTS = {
    "menu": ("nav ul li", "div.menu", "ul.nav li", "div#navigation", "div.breadcrumbs", "nav", "div.navbar ul li"),
    "header": ("header", "div.header", "div#header", "div.site-header", "div.masthead", "div.banner"),
    "footer": ("footer", "div.footer", "div#footer", "div.site-footer", "div.copyright"),
    "sidebar": ("aside", "div.sidebar", "div#sidebar", "div.related", "div.widget", "aside ul li"),
    "notice": ("div.cookie-notice", "div.notice", "div#cookie-banner", "div.alert", "div.consent", "div.popup"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad"),
    "form": ("form", "form label", "div.subscribe", "div.newsletter form", "div.login", "form.search", "form button"),
    "comments": ("div.comments", "section.comments", "div#comments", "div.comment", "ol.comment-list li",
                 "section.reader-comments", "div.replies", "div.discussion"),
}


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with its path of tags, classes and ids."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.found: list[tuple[tuple[str, ...], str]] = []

    def end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            path = tuple(word for _, words in self.open for word in words)
            self.found.append((path, text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:  # the head's end tag may be left out
            self.close_tag("head")
        if tag not in INLINE:
            self.end_block()
            if any(t == "p" for t, _ in self.open[-3:]):  # a paragraph ends where the next block begins
                self.close_tag("p")
        if tag in VOID:
            return
        if tag in CLOSES_ITSELF and any(t == tag for t, _ in self.open[-3:]):
            self.close_tag(tag)
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append((tag, () if tag in INLINE else (tag, *name_words(names))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_tag(tag)

    def close_tag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not any(tag in NOT_TEXT for tag, _ in self.open):
            self.text.append(data)


def name_words(names: str) -> list[str]:
    """Words of class names and ids, without a plural s."""
    parts = re.findall(r"[A-Z]?[a-z]+", names)
    return ["." + (p[:-1] if len(p) > 3 and p.endswith("s") else p) for p in map(str.lower, parts)]


def read_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(maxsize=1 << 14)
def path_buckets(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({crc32(word.encode()) % PATH_BUCKETS for word in path})


def block_features(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block: its path's buckets, shares of its words' buckets, and its length."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (path, text) in zip(out, blocks):
        row[list(path_buckets(path))] = 1
        words = text.split()
        counts = np.bincount([crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        row[PATH_BUCKETS:-2] = counts / len(words)
        row[-2:] = np.log1p(len(words)) / 5, 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        # For each direction: weights of the features and of the state before, for four gates.
        self.weights = [scale(FEATURES, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN),
                        scale(FEATURES, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), scale(2 * HIDDEN + 1)]

    def read(self, x: np.ndarray, there: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each block in one direction; padding leaves the state as it is."""
        inputs, back = x @ self.weights[2 * way], self.weights[2 * way + 1]
        state = np.zeros((len(x), HIDDEN), np.float32)
        cell, states, steps = state, np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1])[::-1 if way else 1]:
            gates = inputs[:, t] + state @ back
            i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, here = np.tanh(gates[:, 3 * HIDDEN:]), there[:, t, None]
            new = f * cell + i * g
            steps.append((t, i, f, o, g, cell, state, new))
            cell = np.where(here, new, cell)
            state = np.where(here, o * np.tanh(new), state)
            states[:, t] = state
        return states, steps

    def scores(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        ways = [self.read(x, there, way) for way in range(2)]
        both = np.concatenate([ways[0][0], ways[1][0], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return both @ self.weights[4], [both, *(steps for _, steps in ways)]

    def gradients(self, x: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over all blocks."""
        scores, (both, *ways) = self.scores(x, there)
        error = np.where(there, sigmoid(scores) - wanted, 0) / there.sum()
        out = [np.zeros_like(w) for w in self.weights]
        out[4] = np.einsum("bt,btk->k", error, both)
        for way, steps in enumerate(ways):
            above = error[:, :, None] * self.weights[4][way * HIDDEN:(way + 1) * HIDDEN]
            d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_state = d_cell = np.zeros((len(x), HIDDEN), np.float32)
            for t, i, f, o, g, cell, state, new in reversed(steps):
                here, total, squashed = there[:, t, None], d_state + above[:, t], np.tanh(new)
                through = d_cell + total * o * (1 - squashed ** 2)
                d = np.concatenate([through * g * i * (1 - i), through * cell * f * (1 - f),
                                    total * squashed * o * (1 - o), through * i * (1 - g ** 2)], axis=1) * here
                d_gates[:, t] = d
                out[2 * way + 1] += state.T @ d
                d_state = np.where(here, d @ self.weights[2 * way + 1].T, total)
                d_cell = np.where(here, through * f, d_cell)
            out[2 * way] = np.einsum("btd,btg->dg", x, d_gates, optimize=True)
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> BlockLabeller:
        """Adam over (features, labels) of pages."""
        rng, step = np.random.default_rng(2), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(pages)), -(-len(pages) // BATCH_PAGES)):
                x, there = padded([pages[i][0] for i in batch])
                wanted = np.zeros(there.shape, np.float32)
                for row, i in zip(wanted, batch):
                    row[:len(pages[i][1])] = pages[i][1]
                step += 1
                for k, d in enumerate(self.gradients(x, there, wanted)):
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.01 * (d * d - square[k])
                    rate = LEARNING_RATE * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    self.weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-7)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
        for first in range(0, len(order), BATCH_PAGES):  # pages of like length together, for little padding
            batch = order[first:first + BATCH_PAGES]
            scores, _ = self.scores(*padded([pages[i] for i in batch]))
            for i, row in zip(batch, scores):
                out[i] = row[:len(pages[i])] > 0
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), FEATURES), np.float32)
    there = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[i, :len(page)], there[i, :len(page)] = page, True
    return x, there


def path_of(names: str) -> tuple[str, ...]:
    """Path words of a short description such as `div.menu ul`."""
    out: list[str] = []
    for element in names.split():
        tag, *rest = re.split(r"[.#]", element)
        out += [tag, *name_words(" ".join(rest))]
    return tuple(out)


def other_layouts(pages: list[list], rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training pages: the articles of `pages` among other parts, under names drawn at random.

    The other parts hold short lines or whole paragraphs of other articles, so
    the wording alone does not give them away.
    """
    texts = [[text for path, text in page if "article" in path or "main" in path] for page in pages]
    texts = [t for t in texts if t]
    for number in range(TRAINING_LAYOUTS if texts else 0):
        own = texts[number % len(texts)]
        around = (*(("html", "body") if rng.random() < 0.8 else ()), *path_of(["", "div", "div.page", "div.wrapper", "div.container"][rng.integers(5)]))
        inside = around + path_of(ARTICLE_NAMES[rng.integers(len(ARTICLE_NAMES))])
        article = [((*inside, "h1" if i == 0 else "p"), text, 1) for i, text in enumerate(own)]
        before, after = [], []
        for part in rng.permutation(list(OTHER_PARTS))[:rng.integers(2, 8)]:
            names = path_of(OTHER_PARTS[part][rng.integers(len(OTHER_PARTS[part]))])
            within = part in ("comments", "advert", "form", "sidebar", "notice") and rng.random() < 0.6
            lines = []
            for _ in range(rng.integers(1, 7)):
                words = texts[rng.integers(len(texts))][-1].split()
                words = words[:rng.integers(1, 9)] if part in ("menu", "form") or rng.random() < 0.4 else words
                tail = ("p",) if rng.random() < 0.4 else ()
                lines.append(((*(inside if within else around), *names, *tail), " ".join(words), 0))
            if within and rng.random() < 0.8:
                at = len(article) if rng.random() < 0.5 else rng.integers(1, len(article) + 1)
                article[at:at] = lines
            elif part in ("menu", "header") or (part not in ("footer", "comments") and rng.random() < 0.5):
                before += lines
            else:
                after += lines
        blocks = before + article + after
        yield block_features([b[:2] for b in blocks]), np.array([b[2] for b in blocks], np.float32)


def train_labeller(pages: DataFrame, size: int = TRAINING_PAGES) -> BlockLabeller:
    """Labeller trained on at most `size` pages, the ones whose addresses have the smallest hashes."""
    marked = pages.where(F.col("html").contains("<article") | F.col("html").contains("<main")).withColumn("at", F.xxhash64("url"))
    # Addresses first, so that only the pages chosen are sent to the driver.
    last = marked.select("at").distinct().orderBy("at").limit(size).agg(F.max("at")).first()[0]
    sample = marked.where(F.col("at") <= F.lit(last)).orderBy("at", F.length("html")).select("html").limit(size).collect()
    layouts = list(other_layouts([read_blocks(r["html"]) for r in sample], np.random.default_rng(3)))
    return BlockLabeller().fit(layouts) if layouts else BlockLabeller()


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """`pages` with `text`: the blocks of `html` labelled as article, joined by spaces; empty if none or null."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller.weights)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = BlockLabeller()
        own.weights = shared.value
        for batch in batches:
            found = [read_blocks(html) for html in batch]
            chosen = own.label([block_features(blocks) for blocks in found])
            yield pd.Series([" ".join(text for (_, text), yes in zip(blocks, use) if yes)
                             for blocks, use in zip(found, chosen)], dtype=object)

    return pages.withColumn("text", main_text("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    out = extract_text(pages, train_labeller(pages))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
