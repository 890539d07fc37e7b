"""The main text of web pages, by a recurrent labeller of text blocks.

A bidirectional LSTM in NumPy reads a page's blocks in order, each as a vector
of the element names around it and of its hashed words, and tells for every
block whether it belongs to the article. So a block is judged by what stands
before and after it as well as by its own markup.

There are no labelled pages to learn from. The labeller is trained on a sample
of the pages themselves, labelled where their markup names its parts plainly,
and on the sample's texts laid out anew under many other common names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.html_blocks import Block, read_blocks
from riskloom.llm.labelled import adam, sigmoid
from riskloom.llm.words import Texts, pieces

#: Pages that the labeller is trained on at most, and their length at most.
SAMPLE_PAGES = 200
SAMPLE_CHARS = 50_000
#: Layouts made for each sampled text, and blocks of a training page at most.
LAYOUTS = 4
TRAINING_BLOCKS = 60
#: Dimensions of names, of words and of each direction's state.
NAMES, WORDS, STATE = 64, 32, 24

# Names of elements, classes and ids that usually hold the article, and of those that usually don't.
ARTICLE_NAMES = frozenset("article main content post story entry".split())
OTHER_NAMES = frozenset(
    """nav menu header footer aside sidebar ad ads advert banner promo sponsored notice cookie consent form search newsletter
    subscribe login signup button select comments comment related share social breadcrumb pagination widget title noscript template""".split()
)

# Openings of elements that layouts put around the article and around everything else.
ARTICLE_FRAMES = """<article>|<article class="post">|<main>|<main id="content">|<div class="content">|<div id="main-content">
<div class="post-body">|<div class="entry-content">|<section class="story">|<div role="main">|<div class="article-text">""".replace("\n", "|").split("|")
MENUS = '<nav>|<div class="menu">|<ul id="main-menu">|<div class="breadcrumb">|<div role="navigation">|<div class="navbar">'.split("|")
NOTES = """<header>|<div id="header">|<div class="cookie-notice">|<div class="notice">|<div class="consent">|<div class="ad">|<div class="ads">
<div class="advert">|<aside class="advertisement">|<div class="banner">|<div class="promo">|<div class="sponsored">|<aside>|<div class="sidebar">
<aside class="related">|<div class="share social">|<form>|<form class="newsletter">|<form id="search">|<div class="login">|<noscript>""".replace("\n", "|").split("|")
REMARKS = '<section class="comments">|<div id="comments">|<ol class="comment-list">|<div class="comment">|<div class="responses comments">'.split("|")
FOOTERS = '<footer>|<div id="footer">|<div class="footer copyright">|<footer class="site-footer">'.split("|")


@lru_cache(1 << 14)
def _code(name: str) -> np.ndarray:
    """A fixed vector of signs for a name."""
    bits = np.frombuffer(blake2b(name.encode(), digest_size=NAMES // 8).digest(), np.uint8)
    return np.unpackbits(bits).astype(np.float32) - 0.5


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A vector for each block: its names, its words, its length and its share of links."""
    out = np.zeros((len(blocks), NAMES + WORDS + 3), np.float32)
    places = {names: i for i, names in enumerate({b.names for b in blocks})}
    around = np.array([sum((_code(n) for n in sorted(names)), np.zeros(NAMES, np.float32)) for names in places]).reshape(-1, NAMES)
    out[:, :NAMES] = around[[places[b.names] for b in blocks]]
    texts = Texts(pa.array([b.text for b in blocks], pa.large_string()))
    n = np.maximum(texts.n_words, 1)[:, None]
    # A word's signs are the low bits of its hash; sums between texts' bounds add them up.
    step = max(1, (1 << 22) // WORDS)
    for first in range(0, len(texts.hashes), step):
        bits = np.unpackbits(texts.hashes[first : first + step].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1)
        owner = texts.text_of_word[first : first + step]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[starts], NAMES : NAMES + WORDS] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    words = out[:, NAMES : NAMES + WORDS]
    words[:] = (words - n / 2) / np.sqrt(n)
    # A word that repeats a lot would outweigh everything else.
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True) / 3, 1)
    out[:, -3] = np.log(n[:, 0]) / 3
    out[:, -2] = [b.linked for b in blocks]
    out[:, -1] = 1
    return out


def _forward(x: np.ndarray, into: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """States of an LSTM after each step; ``x`` is steps x pages x values."""
    h = c = np.zeros((x.shape[1], STATE), x.dtype)
    inputs, states, memory = x @ into, [], []
    for step in inputs:
        z = step + h @ again
        gates, new = sigmoid(z[:, : 3 * STATE]), np.tanh(z[:, 3 * STATE :])
        forget, add, show = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :]
        before, c = c, forget * c + add * new
        memory.append((gates, new, before, np.tanh(c), h))
        h = show * memory[-1][3]
        states.append(h)
    return np.stack(states), memory


def _backward(x: np.ndarray, again: np.ndarray, memory: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of both weight matrices from the error at each state."""
    into_grad, again_grad = np.zeros((x.shape[2], 4 * STATE)), np.zeros_like(again)
    dh = dc = np.zeros(error.shape[1:])
    for t in range(len(x) - 1, -1, -1):
        gates, new, before, shown, h = memory[t]
        forget, add, show = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :]
        dh = dh + error[t]
        dc = dc + dh * show * (1 - shown**2)
        dgates = np.hstack([dc * before, dc * new, dh * shown]) * gates * (1 - gates)
        dz = np.hstack([dgates, dc * add * (1 - new**2)])
        into_grad += x[t].T @ dz
        again_grad += h.T @ dz
        dh, dc = dz @ again.T, dc * forget
    return into_grad, again_grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths side by side, and for each step the mirrored one of its page."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), pages[0].dtype)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    steps = np.arange(len(x))[:, None]
    return x, np.where(steps < lengths, lengths - 1 - steps, steps)


def _mirror(x: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.take_along_axis(x, order[:, :, None], axis=0)


@dataclass
class BlockLabeller:
    """Weights of both directions and of the last layer."""

    weights: list[np.ndarray]

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of every block that it belongs to the article."""
        ahead, ahead_again, back, back_again, last = self.weights
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length go together, the longest first.
            n = max(1, 20_000 // len(pages[order[-1]]))
            group, order = order[-n:], order[:-n]
            x, mirrored = _padded([pages[i] for i in group])
            forwards, _ = _forward(x, ahead, ahead_again)
            backwards, _ = _forward(_mirror(x, mirrored), back, back_again)
            scores = sigmoid(np.concatenate([forwards, _mirror(backwards, mirrored)], axis=2) @ last[:-1] + last[-1])
            for column, i in enumerate(group):
                out[i] = scores[: len(pages[i]), column]
        return out


def fit_labeller(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 600, batch: int = 32) -> BlockLabeller:
    """Train on pages of block vectors with labels 1 (article), 0 (not) and -1 (unknown)."""
    rng = np.random.default_rng(6)
    width = pages[0].shape[1]
    shapes = [(width, 4 * STATE), (STATE, 4 * STATE)] * 2
    weights = [rng.normal(scale=s[0] ** -0.5, size=s) for s in shapes] + [np.zeros(2 * STATE + 1)]

    def gradient(_: int) -> list[np.ndarray]:
        ahead, ahead_again, back, back_again, last = weights
        chosen = rng.integers(0, len(pages), batch)
        x, mirrored = _padded([pages[i].astype(np.float64) for i in chosen])
        y = _padded([labels[i][:, None].astype(np.float64) for i in chosen])[0][:, :, 0]
        known = (np.arange(len(x))[:, None] < [len(pages[i]) for i in chosen]) & (y >= 0)
        turned = _mirror(x, mirrored)
        (forwards, ahead_memory), (backwards, back_memory) = _forward(x, ahead, ahead_again), _forward(turned, back, back_again)
        states = np.concatenate([forwards, _mirror(backwards, mirrored)], axis=2)
        error = (sigmoid(states @ last[:-1] + last[-1]) - y) * known / max(1, known.sum())
        spread = error[:, :, None] * last[:-1]
        own = np.append(np.einsum("tp,tps->s", error, states), error.sum())
        return [
            *_backward(x, ahead_again, ahead_memory, spread[:, :, :STATE]),
            *_backward(turned, back_again, back_memory, _mirror(spread[:, :, STATE:], mirrored)),
            own,
        ]

    for rate in (0.02, 0.004, 0.001):
        adam(weights, gradient, steps // 3, rate)
    return BlockLabeller([w.astype(np.float32) for w in weights])


def named_label(names: frozenset[str]) -> int:
    """1 for a block whose markup says that it is the article's, 0 for one of another part, -1 if it doesn't say."""
    return 0 if names & OTHER_NAMES else 1 if names & ARTICLE_NAMES else -1


def _lay_out(texts: list[str], rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page made from ``texts``, and the label of each of its blocks."""
    parts: list[str] = []
    labels: list[int] = []

    def words(n: int) -> str:
        own = texts[rng.integers(len(texts))].split()
        start = rng.integers(max(1, len(own) - n + 1))
        return " ".join(own[start : start + n]).replace("&", "&amp;").replace("<", "&lt;")

    def add(frames: list[str], tags: list[str], n: int, longest: int, label: int) -> None:
        frame = frames[rng.integers(len(frames))]
        parts.append(frame)
        for _ in range(n):
            tag = tags[rng.integers(len(tags))]
            text = words(int(rng.integers(1, longest + 1)))
            parts.append(f'<{tag}><a href="/">{text}</a></{tag}>' if tags is links else f"<{tag}>{text}</{tag}>")
            labels.append(label)
        parts.append(f"</{frame[1:].split('>')[0].split()[0]}>")

    links, prose = ["li", "div"], ["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "dd", "div"]
    wrapped = rng.random() < 0.5
    parts.append('<body><div class="page wrapper">' if wrapped else "<body>")
    for frames, chance in ((MENUS, 0.8), (NOTES, 0.7), (NOTES, 0.5)):
        if rng.random() < chance:
            add(frames, links if frames is MENUS else ["p", "div", "span"], 1 if frames is NOTES else int(rng.integers(2, 8)), 3 if frames is MENUS else 40, 0)
    frame = ARTICLE_FRAMES[rng.integers(len(ARTICLE_FRAMES))]
    parts.append(f"{frame}<h1>{words(8)}</h1>")
    labels.append(1)
    for _ in range(int(rng.integers(0, 4))):
        add(["<div>", "<section>", "<ul>", "<table>"], prose, int(rng.integers(1, 5)), 80, 1)
        if rng.random() < 0.3:
            add(NOTES, ["p", "div", "span", "h3"], 1, 40, 0)
    parts.append(f"</{frame[1:].split('>')[0].split()[0]}>")
    for frames, chance, longest in ((REMARKS, 0.5, 80), (NOTES, 0.5, 40), (MENUS, 0.3, 3), (FOOTERS, 0.8, 20)):
        if rng.random() < chance:
            add(frames, ["p", "li", "div"], int(rng.integers(1, 5)), longest, 0)
    return "".join(parts), labels


def train_labeller(sample: list[str]) -> BlockLabeller:
    """A labeller from a sample of pages; without any text it learns from layouts of one word."""
    rng = np.random.default_rng(5)
    real = [blocks[:TRAINING_BLOCKS] for html in sample if (blocks := read_blocks(html))]
    pages, labels = [block_vectors(b) for b in real], [np.array([named_label(x.names) for x in b]) for b in real]
    texts = [x.text for b in real for x in b] or ["text"]
    for _ in range(LAYOUTS * SAMPLE_PAGES):
        html, own = _lay_out(texts, rng)
        blocks = read_blocks(html)
        if len(blocks) == len(own):
            pages.append(block_vectors(blocks))
            labels.append(np.array(own))
    return fit_labeller(pages, labels)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the page's article with one line for each block.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null and empty pages and those without an article give an empty text.
    Pages of any length are read whole, and repeated rows give repeated results.
    """
    short = pages.where(F.length("html").between(1, SAMPLE_CHARS)).select("html", F.xxhash64("page_id", "html").alias("order"))
    labeller = train_labeller([row.html for row in short.orderBy("order").limit(SAMPLE_PAGES).collect()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in pieces(batches, "html", 1 << 21):
            blocks = [read_blocks(html) for html in part.column("html").to_pylist()]
            flat = block_vectors([b for page in blocks for b in page])
            cuts = np.cumsum([len(page) for page in blocks])[:-1]
            chosen = labeller.probabilities(np.split(flat, cuts))
            texts = ["\n".join(b.text for b, p in zip(page, own, strict=True) if p >= 0.5) for page, own in zip(blocks, chosen, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    types = {f.name: f.dataType.simpleString() for f in own.schema}
    return own.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string")
