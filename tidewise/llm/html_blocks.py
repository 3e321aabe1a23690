"""Extract the main text of web pages by labelling their text blocks.

A page is a sequence of blocks, each with the tags that it lies in. A bidirectional LSTM reads hashed
tags and words of all blocks of a page and says of each whether it belongs to the article. It learns
from a bounded sample of pages whose own semantic tags give labels, and from the same texts laid out
anew in other common page structures, so that no single tag decides.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import drawn, map_batches, slices
from .words import word_hashes

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>|"
                     r"<(script|style|template|noscript|title|svg|iframe)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Parts of names of elements that hold anything but the article.
_ASIDE = re.compile(r"^(?:nav|header|footer|aside|form|button|select|menu)$|(?:^|[-_.])(?:ads?|advert\w*|banner|cookie\w*|"
                    r"notice|consent|comments?|sidebar|menu|nav\w*|footer|header|related|share|social|promo|sponsor\w*|"
                    r"newsletter|breadcrumbs?|widget|popup|login|search)(?:$|[-_.])", re.I)
_MAIN = re.compile(r"^(?:article|main)$|(?:^|[-_.])(?:article|content|post|entry|story)(?:$|[-_.])", re.I)

TAGS, WORDS = 96, 24
FEATURES = TAGS + WORDS + 3


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page in order: names of the elements around them, text, characters in links.

    Inline tags don't end a block and a line break is white space. Tags that are never closed, or never
    opened, do no harm. A head may lack its end tag: all that it can hold is hidden by itself.
    """
    page = _HIDDEN.sub(" ", page)
    out, path, parts, linked, at, in_link = [], [], [], 0, 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((tuple(name for _, names in path for name in names), text, linked))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        parts.append(page[at:tag.start()])
        linked += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if not name or name in _INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        if tag[1]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
        elif name not in _EMPTY and name != "head" and not tag[3].endswith("/"):
            if path and path[-1][0] == "p":  # a paragraph ends where another block begins
                path.pop()
            named = [name]
            for values in _NAMED.findall(tag[3]):
                named += [f".{v.lower()}" for v in "".join(values).split()]
            path.append((name, named))
    parts.append(page[at:])
    close()
    return out


def _code(names: tuple[str, ...], known: dict) -> np.ndarray:
    """Hashed element names, whole and by the parts of class names."""
    if names not in known:
        if len(known) > 50_000:
            known.clear()
        parts = [p for n in names for p in ([n] if n[0] != "." else [n, *re.split(r"[-_.]+", n[1:])]) if p]
        row = np.zeros(TAGS, dtype=np.float32)
        if parts:
            row[word_hashes(pa.array([" ".join(parts)]))[0] % np.uint64(TAGS)] = 1
        known[names] = row
    return known[names]


def features(found: list[tuple[tuple[str, ...], str, int]], known: dict) -> np.ndarray:
    """One row per block: tags, words, length and share of links."""
    out = np.zeros((len(found), FEATURES), dtype=np.float32)
    if not found:
        return out
    hashes, offsets = word_hashes(pa.array([text for _, text, _ in found]), lower=True)
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(found)), counts)
    words = np.bincount(rows * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), minlength=len(found) * WORDS)
    out[:, TAGS:TAGS + WORDS] = words.reshape(-1, WORDS) / np.maximum(counts, 1)[:, None]
    for i, (names, text, linked) in enumerate(found):
        out[i, :TAGS] = _code(names, known)
        out[i, -3:] = np.log1p(len(text)) / 8, min(1.0, linked / len(text)), 1
    return out


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(hidden: int, seed: int) -> BlockLabeller:
        random = np.random.default_rng(seed)
        weights = {"out": random.normal(0, 0.1, 2 * hidden + 1)}
        for side in "ab":
            weights[f"in_{side}"] = random.normal(0, FEATURES**-0.5, (FEATURES, 4 * hidden))
            weights[f"own_{side}"] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        return BlockLabeller({k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, inputs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each block (time first), and what learning needs of each step."""
        own = self.weights[f"own_{side}"]
        hidden = len(own)
        given = inputs @ self.weights[f"in_{side}"]
        state, cell = np.zeros((2, inputs.shape[1], hidden), dtype=np.float32)
        states, steps = np.empty((*inputs.shape[:2], hidden), dtype=np.float32), []
        for t, step in enumerate(given):
            gates = step + state @ own
            gates[:, :3 * hidden] = 1 / (1 + np.exp(-gates[:, :3 * hidden]))
            gates[:, 3 * hidden:] = np.tanh(gates[:, 3 * hidden:])
            into, keep, show, new = np.split(gates, 4, axis=1)
            before, last = cell, state
            cell = keep * cell + into * new
            shown = np.tanh(cell)
            state = show * shown
            states[t] = state
            steps.append((gates, before, last, shown))
        return states, steps

    def _learn(self, inputs: np.ndarray, side: str, steps: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        own = self.weights[f"own_{side}"]
        hidden = len(own)
        by_gate, by_own = np.empty((*inputs.shape[:2], 4 * hidden), dtype=np.float32), np.zeros_like(own)
        state, cell = np.zeros((2, inputs.shape[1], hidden), dtype=np.float32)
        for t in range(len(steps) - 1, -1, -1):
            gates, before, last, shown = steps[t]
            into, keep, show, new = np.split(gates, 4, axis=1)
            state = state + errors[t]
            cell = cell + state * show * (1 - shown**2)
            by_gate[t] = np.concatenate([cell * new * into * (1 - into), cell * before * keep * (1 - keep),
                                         state * shown * show * (1 - show), cell * into * (1 - new**2)], axis=1)
            by_own += last.T @ by_gate[t]
            state, cell = by_gate[t] @ own.T, cell * keep
        flat = inputs.reshape(-1, FEATURES).T @ by_gate.reshape(-1, 4 * hidden)
        return {f"in_{side}": flat, f"own_{side}": by_own}

    def scores(self, pages: list[np.ndarray], labels: list[np.ndarray] | None = None):
        """Log-odds of each block of each page; with ``labels``, the gradients of the log loss instead."""
        sizes = np.array([len(p) for p in pages])
        longest, rows = int(sizes.max()), np.arange(len(pages))
        inputs = np.zeros((longest, len(pages), FEATURES), dtype=np.float32)
        for i, page in enumerate(pages):
            inputs[:len(page), i] = page
        time = np.arange(longest)[:, None]
        mirror = np.where(time < sizes, sizes - 1 - time, time)  # each page backwards, its padding left last
        ahead, steps_a = self._read(inputs, "a")
        back, steps_b = self._read(inputs[mirror, rows], "b")
        both = np.concatenate([ahead, back[mirror, rows]], axis=2)
        out = self.weights["out"]
        odds = both @ out[:-1] + out[-1]
        if labels is None:
            return [odds[:n, i] for i, n in enumerate(sizes)]
        errors = np.zeros_like(odds)
        for i, own in enumerate(labels):
            errors[:len(own), i] = 1 / (1 + np.exp(-odds[:len(own), i])) - own
        errors /= sizes.sum()
        hidden = ahead.shape[2]
        to_states = errors[:, :, None] * out[:-1]
        return {"out": np.append(np.einsum("tbh,tb->h", both, errors), errors.sum()),
                **self._learn(inputs, "a", steps_a, to_states[:, :, :hidden]),
                **self._learn(inputs[mirror, rows], "b", steps_b, to_states[mirror, rows][:, :, hidden:])}

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int, seed: int, rate: float = 0.01) -> None:
        """Adam on batches of pages."""
        random = np.random.default_rng(seed)
        moments = {k: np.zeros((2, *v.shape), dtype=np.float32) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            for chosen in np.array_split(random.permutation(len(pages)), max(1, len(pages) // 48)):
                step += 1
                for k, slope in self.scores([pages[i] for i in chosen], [labels[i] for i in chosen]).items():
                    m = moments[k]
                    m[0] += 0.1 * (slope - m[0])
                    m[1] += 0.001 * (slope**2 - m[1])
                    self.weights[k] -= (rate * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _own_labels(found: list) -> np.ndarray | None:
    """1 for blocks in an article, 0 for the others; None if the page marks no article."""
    labels = np.array([bool(any(_MAIN.search(n) for n in names) and not any(_ASIDE.search(n) for n in names))
                       for names, _, _ in found], dtype=np.float32)
    return labels if len(found) and labels.any() else None


def _laid_out(random: np.random.Generator, article: list[str], other: list[str]) -> tuple[list, np.ndarray]:
    """The texts of an article among page furniture, in a page structure drawn at random."""
    pick = lambda *names: names[random.integers(len(names))]
    found, labels = [], []

    def add(label: int, names: tuple[str, ...], texts: list[str], linked: float = 0) -> None:
        for text in texts:
            found.append((names, text, int(linked * len(text))))
            labels.append(label)

    def some(most: int, words: int) -> list[str]:
        texts = [other[random.integers(len(other))].split() for _ in range(random.integers(1, most + 1))]
        return [" ".join(t[:random.integers(1, words + 1)]) for t in texts]

    def furniture(around: tuple[str, ...], kinds: list[tuple[tuple[str, ...], int, int, float]]) -> None:
        for names, most, words, linked in kinds:
            if random.random() < 0.5:
                add(0, (*around, *names), some(most, words), linked)

    body = ("html", "body", *pick((), ("div", ".page"), ("div", ".container", "div", ".row"), ("div", ".wrapper")))
    furniture(body, [(pick(("header",), ("div", ".header"), ("div", ".site-header")), 3, 6, 0.3),
                     (pick(("nav", "ul", "li"), ("ul", ".menu", "li"), ("div", ".nav", "ul", "li"), ("div", ".breadcrumb")), 7, 2, 1),
                     (pick(("div", ".ad"), ("div", ".advert", "p"), ("section", ".sponsored"), ("div", ".banner")), 2, 25, 0),
                     (pick(("div", ".cookie-notice", "p"), ("div", ".consent"), ("div", ".notice")), 2, 25, 0)])
    main = (*body, *pick(("article",), ("main",), ("main", "article"), ("div", ".content"), ("div", ".post-content"),
                         ("section", ".entry-content"), ("div", ".article-body"), ("div", ".story")))
    inside = [(pick(("div", ".ad"), ("aside",), ("div", ".related", "ul", "li"), ("div", ".share"), ("form",)), 2, 20, 0.5)]
    for i, text in enumerate(article):
        add(1, (*main, "h1" if i == 0 else pick("p", "p", "p", "p", "h2", "blockquote", "li", "td", "pre")), [text])
        if random.random() < 0.1:
            furniture(main, inside)
    furniture(pick(main, body), [(pick(("section", ".comments", "div", ".comment", "p"), ("div", ".comments", "p"),
                                       ("ol", ".comment-list", "li", "p")), 5, 60, 0)])
    furniture(body, [(pick(("aside",), ("aside", "p"), ("div", ".sidebar", "p"), ("div", ".widget", "ul", "li")), 4, 40, 0.5),
                     (pick(("form",), ("form", ".newsletter", "p"), ("div", ".login", "form")), 3, 10, 0),
                     (pick(("footer",), ("footer", "p"), ("div", ".footer")), 3, 20, 0.2)])
    return found, np.array(labels, dtype=np.float32)


def fit_labeller(pages: DataFrame, sample_pages: int = 300, most_blocks: int = 60, hidden: int = 16,
                 rounds: int = 12, seed: int = 7) -> BlockLabeller:
    """Train on ``html`` of about ``sample_pages`` pages, drawn by a hash of ``page_id``.

    Of each, the first ``most_blocks`` blocks count, and once more its texts in other structures. Pages
    that mark no article only lend their texts. Without any page, the labeller is untrained.
    """
    sample = sorted(drawn(pages.select("page_id", "html"), "page_id", sample_pages).where("html is not null").collect(),
                    key=str)
    random, known = np.random.default_rng(seed), {}
    found = [f[:most_blocks] for row in sample if (f := blocks(row["html"]))]
    texts = [[text for _, text, _ in f] for f in found]
    examples = [(f, labels) for f in found if (labels := _own_labels(f)) is not None]
    for own in texts:
        for _ in range(2):
            other = texts[random.integers(len(texts))]
            examples.append(_laid_out(random, own[:random.integers(1, len(own) + 1)], other))
    labeller = BlockLabeller.new(hidden, seed)
    if examples:
        labeller.train([features(f, known) for f, _ in examples], [labels for _, labels in examples], rounds, seed)
    return labeller


def extract_articles(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The article of each page: page_id, url and text, its blocks joined by a space.

    One row per input row. A null or empty page, and one without article, gives an empty text. An empty
    table gives no row; columns other than page_id, url and html are ignored.
    """

    def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for start, part in slices(batch.column("html"), 4_000_000, 256):
            found = [blocks(page or "") for page in part.to_pylist()]
            texts = [""] * len(found)
            order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
            while order:  # pages of similar length together, and long ones alone
                size = max(1, min(64, 20_000 // len(found[order[-1]])))
                chosen, order = order[-size:], order[:-size]
                for i, odds in zip(chosen, labeller.scores([features(found[i], known) for i in chosen])):
                    texts[i] = " ".join(text for (_, text, _), x in zip(found[i], odds) if x > 0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(start, len(part)) for c in ("page_id", "url")),
                                              pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    source = pages.select("page_id", "url", "html")
    kind = source.schema["page_id"].dataType.simpleString()
    return map_batches(source, extract, f"page_id {kind}, url string, text string")
