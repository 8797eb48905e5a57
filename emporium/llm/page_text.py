"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks, the runs of text between block-level tags.  For each
block, hashed vectors of its tag path (tags, classes, ids and roles of all open
elements) and of its words go into a bidirectional LSTM, which reads the blocks in
page order and labels each one as main text or not, knowing everything before and
after it.

The labeller is trained on made-up pages with known labels: articles surrounded by
the menus, headers, footers, side columns, notices, adverts, forms and reader
comments that sites put there, in varying order and with varying names.

A null page is empty.  Text outside any element is a block like others.  Tags that
are never closed end with their parent.  Pages of any length are read whole.  As in
browsers, a head needs no end tag, drawings and formulas end at the first tag that
cannot stand in them, and a script or another raw element without its end tag hides
what follows.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATH_SLOTS = 96
WORD_SLOTS = 32
INPUTS = PATH_SLOTS + WORD_SLOTS + 3
HIDDEN = 16
STEPS = 300
BATCH_PAGES = 32

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = "script|style|template|noscript|iframe|textarea|select|title"
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _RAW.split("|")}
#: HTML tags that end a drawing or formula, unless they stand in one of the elements there that hold HTML.
_ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
_HOLDS_HTML = frozenset("foreignobject desc annotation-xml mi mo mn ms mtext".split())
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})(?=[\s/>])[^>]*(?:>|\Z)|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
_CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}


def blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, names on the tag path, share of the text in links) of every block with text, in page order."""
    found, pieces, links, stack, in_link = [], [], 0, [], False
    drawing: list[str] = []  # open elements from <svg> or <math> on

    def end_block() -> None:
        nonlocal links
        raw = "".join(pieces)
        text = " ".join(html.unescape(raw).split())
        if text:
            found.append((text, tuple(name for _, names in stack for name in names), links / len(raw)))
        pieces.clear()
        links = 0

    at = 0
    while token := _TOKEN.search(page, at):
        if token.start() > at and not drawing:
            pieces.append(page[at : token.start()])
            links += in_link * (token.start() - at)
        at = token.end()
        if token["raw"] and not (drawing and token[0].endswith("/>")):
            end = _RAW_END[token["raw"].lower()].search(page, at)
            at = end.end() if end else len(page)
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if drawing:
            holds_html = not _HOLDS_HTML.isdisjoint(drawing)
            if token["close"]:
                if tag in drawing:
                    while drawing.pop() != tag:
                        pass
                    continue
                ended = tag in _INLINE or any(tag == open_ for open_, _ in stack)
            else:
                ended = tag in _ENDS_DRAWING
            if holds_html or not ended:
                if not token["close"] and not token["attributes"].endswith("/") and tag not in _VOID:
                    drawing.append(tag)
                continue
            drawing.clear()
        if tag in ("svg", "math"):
            if not token["close"] and not token["attributes"].endswith("/"):
                drawing.append(tag)
            continue
        if tag in _INLINE:
            in_link = (not token["close"]) if tag == "a" else in_link
            continue
        end_block()
        if token["close"]:
            if any(tag == open_ for open_, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID and tag != "head":
            if stack and stack[-1][0] in (tag, _CLOSED_BY_NEXT.get(tag)) and tag in _CLOSED_BY_NEXT:
                stack.pop()
            named = " ".join("".join(m) for m in _NAMES.findall(token["attributes"])).lower()
            stack.append((tag, (tag, *_PART.findall(named))))
    if not drawing:
        pieces.append(page[at:])
    end_block()
    return found


def _slot(name: str, slots: int) -> tuple[int, float]:
    code = zlib.crc32(name.encode())
    return code % slots, 1.0 if code & 0x10000 else -1.0


def inputs(found: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """One vector for each block."""
    out = np.zeros((len(found), INPUTS), np.float32)
    for row, (text, path, links) in zip(out, found):
        for name in path:
            at, sign = _slot(name, PATH_SLOTS)
            row[at] += sign
        words = text.lower().split()
        for word in words:
            at, sign = _slot(word, WORD_SLOTS)
            row[PATH_SLOTS + at] += sign / len(words)
        row[-3:] = links, np.log1p(len(words)) / 4, text[-1] in ".!?…"
    return out


class Labeller:
    """A bidirectional LSTM with a logistic output, in numpy."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, random: np.random.Generator) -> Labeller:
        one = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        start = np.zeros(4 * HIDDEN, np.float32)
        start[HIDDEN : 2 * HIDDEN] = 1  # remember, to begin with
        return cls([one(INPUTS + HIDDEN, 4 * HIDDEN), start, one(INPUTS + HIDDEN, 4 * HIDDEN), start.copy(), one(2 * HIDDEN, 1), np.zeros(1, np.float32)])

    @staticmethod
    def _read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of (steps, pages, inputs); padding leaves a state as it was."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, memory = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            joint = np.concatenate([x[t], h], 1)
            gates = joint @ w + b
            i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, : 3 * HIDDEN], -30, 30))), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            m = mask[t][:, None]
            memory.append((joint, i, f, o, g, c, np.tanh(new), m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            out[t] = h
        return out, memory

    @staticmethod
    def _back(slope: np.ndarray, memory: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dw, db = np.zeros_like(w), np.zeros(w.shape[1], np.float32)
        dh = dc = np.zeros(slope.shape[1:], np.float32)
        for t in reversed(range(len(memory))):
            joint, i, f, o, g, c, tanh, m = memory[t]
            dh = dh + slope[t]
            own, new = dh * m, dc * m + dh * m * o * (1 - tanh**2)
            gates = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), own * tanh * o * (1 - o), new * i * (1 - g**2)], 1)
            dw += joint.T @ gates
            db += gates.sum(0)
            dh = np.where(m, (gates @ w.T)[:, INPUTS:], dh)
            dc = np.where(m, new * f, dc)
        return dw, db

    def _pass(self, pages: list[np.ndarray]):
        steps = max(map(len, pages))
        x, mask = np.zeros((steps, len(pages), INPUTS), np.float32), np.zeros((steps, len(pages)), bool)
        for n, page in enumerate(pages):
            x[: len(page), n], mask[: len(page), n] = page, True
        wf, bf, wb, bb, wo, bo = self.weights
        ahead, m1 = self._read(x, mask, wf, bf)
        back, m2 = self._read(x[::-1], mask[::-1], wb, bb)
        states = np.concatenate([ahead, back[::-1]], 2)
        return mask, m1, m2, states, 1 / (1 + np.exp(-np.clip((states @ wo)[..., 0] + bo, -30, 30)))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        chances = self._pass(pages)[-1]
        return [chances[: len(page), n] > 0.5 for n, page in enumerate(pages)]

    def slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        mask, m1, m2, states, chances = self._pass(pages)
        truth = np.zeros_like(chances)
        for n, label in enumerate(labels):
            truth[: len(label), n] = label
        error = ((chances - truth) * mask / mask.sum()).astype(np.float32)[..., None]
        into = error @ self.weights[4].T
        wf, bf = self._back(into[..., :HIDDEN], m1, self.weights[0])
        wb, bb = self._back(into[::-1, :, HIDDEN:], m2, self.weights[2])
        return [wf, bf, wb, bb, np.einsum("tnh,tno->ho", states, error), error.sum((0, 1))]


# What surrounds an article, as sites name it: (elements, names, whether the texts are links).
_AROUND = [
    ("nav ul div", "nav navbar menu main-menu navigation breadcrumb breadcrumbs topnav", True),
    ("header div", "header site-header masthead top banner logo", True),
    ("footer div", "footer site-footer bottom copyright legal", False),
    ("aside div section", "sidebar side widget related recommended popular trending", True),
    ("div section", "cookie cookie-notice consent notice gdpr alert message-bar", False),
    ("div aside ins", "ad ads advert advertisement sponsor sponsored promo banner-ad", False),
    ("form div", "form newsletter subscribe search login signup contact", False),
    ("div section ol", "comments comment-list comment responses discussion replies disqus", False),
    ("div ul", "share social tags pagination pager", True),
]
_MAIN = [("article", ""), ("article", "post entry story"), ("main", ""), ("main", "content"), ("div", "content main-content article article-body post-content entry-content story-body text")]


def made_up_words(random: np.random.Generator, count: int = 5000) -> list[str]:
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzéüßñ"))
    return ["".join(random.choice(letters, random.integers(1, 12))) for _ in range(count)]


def made_up_page(random: np.random.Generator, words: list[str]) -> list[tuple[str, tuple[str, ...], float, bool]]:
    """Blocks of one training page with their labels."""
    def text(least: int, most: int) -> str:
        chosen = random.integers(len(words), size=random.integers(least, most))
        return " ".join([words[i] for i in chosen]).capitalize() + ("." if random.random() < 0.7 else "")

    def around(outer: tuple[str, ...]) -> list[tuple[str, tuple[str, ...], float, bool]]:
        tags, names, links = _AROUND[random.integers(len(_AROUND))]
        tag = random.choice(tags.split())
        named = _PART.findall(random.choice(names.split())) if random.random() < 0.8 or tag in ("div", "section", "ul", "ol", "ins") else []
        inner = [(), ("ul", "li"), ("p",), ("div",), ("h3",), ("div", "p"), ("article",), ("article", "p")][random.integers(8 if "comment" in names else 6)]
        path = (*outer, tag, *named, *inner)
        share = float(links and random.random() < 0.9)
        return [(text(1, 6 if links else 40), path, share, False) for _ in range(random.integers(1, 8))]

    outer = ("html", "body") if random.random() < 0.7 else ("html", "body", "div", *random.choice(["page", "wrapper", "container", "site"]).split())
    tag, names = _MAIN[random.integers(len(_MAIN))]
    main = (*outer, tag, *(_PART.findall(random.choice(names.split())) if names else ()))
    page = [b for _ in range(random.integers(0, 4)) for b in around(outer)]
    page.append((text(2, 12), (*main, random.choice(["h1", "h1", "h2"])), 0.0, True))
    for _ in range(random.integers(1, 12)):
        kind = random.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre", "own"])
        inner = {"li": ("ul", "li"), "td": ("table", "tr", "td"), "own": ()}.get(kind, (kind,))
        page.append((text(1, 40), (*main, *inner), float(random.random() < 0.05), True))
        if random.random() < 0.12:
            page += around(main)
    return page + [b for _ in range(random.integers(0, 4)) for b in around(outer)]


def train(seed: int = 7, steps: int = STEPS) -> Labeller:
    random = np.random.default_rng(seed)
    model, words = Labeller.fresh(random), made_up_words(random)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        pages = [made_up_page(random, words) for _ in range(BATCH_PAGES)]
        slopes = model.slopes([inputs([b[:3] for b in page]) for page in pages], [np.array([b[3] for b in page]) for page in pages])
        for w, g, m, v in zip(model.weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """page_id, url and the main text of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model.weights)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Labeller(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [blocks(page.as_py() or "") for page in part["html"]]
                texts = [""] * len(found)
                order = sorted((n for n, page in enumerate(found) if page), key=lambda n: len(found[n]))
                for i in range(0, len(order), 64):
                    some = order[i : i + 64]
                    for n, chosen in zip(some, model.label([inputs(found[n]) for n in some])):
                        texts[n] = " ".join(block[0] for block, main in zip(found[n], chosen) if main)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) as page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")
