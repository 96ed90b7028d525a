"""Main text of web pages, by a recurrent network that labels every block.

A page becomes a sequence of blocks, each with the path of elements it stands
in and its words. A bidirectional LSTM reads the whole sequence, so a block is
judged by what surrounds it as well as by itself. The network is trained on
practice pages: texts of real pages set into layouts whose parts are known. On
half of these the containers' names say nothing, so that words, links, lengths
and neighbours must decide.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import escape, unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import Memory, about, with_results

#: Elements whose content is never text of the page, with the pattern of their end.
SKIPPED = {name: re.compile(rf"</{name}\s*>", re.I) for name in (
    "script", "style", "textarea", "iframe", "template", "noscript", "select", "svg", "object", "canvas")}
#: Those that hide the rest of a page if they are never closed; the others then count for nothing.
RAW = frozenset(("script", "style", "textarea", "iframe"))
#: The start of a comment or declaration, or a whole tag, in whose attributes quoted values may hold a ">".
MARKUP = re.compile(r"""<(?:(!--)|([!?])|(/?)([a-z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+>)?+)""", re.I)
#: The same where quotes count for nothing.
UNQUOTED = re.compile(r"<(?:(!--)|([!?])|(/?)([a-z][^\s/>]*)([^>]*>)?+)", re.I)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that stand within a line of text; every other element starts a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
SPACE = re.compile(r"\s+")

#: Places for the names on a block's path and for its own element, for its words, and for its other features.
NAMES, OWN, WORDS, OTHER = 112, 16, 64, 10
PATH = NAMES + OWN
SIZE = PATH + WORDS + OTHER
HIDDEN = 16
#: Blocks that the network reads at a time, unless a single page has more.
BATCH_BLOCKS = 1 << 15


class Block:
    """A run of text without a break, its path's features as bits, its innermost elements, and its characters in links."""

    __slots__ = ("inside", "linked", "path", "text")

    def __init__(self, text: str, path: int, inside: list[int], linked: int):
        self.text, self.path, self.inside, self.linked = text, path, inside, linked


def _place(name: str) -> int:
    return zlib.crc32(name.encode())


def _names(tag: str, attributes: str) -> int:
    """The features of an element as bits: its name and the words of its class, id and role."""
    hints = " ".join(HINTS.findall(attributes)).lower() if "=" in attributes else ""
    bits = 0
    for name in (tag, *re.findall(r"[a-z]{2,}", hints)):
        bits |= 1 << _place(name) % NAMES
    return bits


_known_names = lru_cache(4096)(_names)


def _element(tag: str, attributes: str) -> int:
    return (_known_names if len(attributes) < 200 else _names)(tag, attributes)


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of all markup that isn't text, whether it closes an element, the element's name, its attributes.

    Skipped elements come whole, and like comments without a name. Takes time in proportion to the page, however broken.
    """
    at, last, markup, unclosed = 0, html.rfind(">"), MARKUP, set()
    while m := markup.search(html, at):
        start, name, attributes = m.start(), (m[4] or "").lower(), m[5]
        if m[1]:
            end = html.find("-->", m.end())
            at = end + 3 if end >= 0 else len(html)
            yield start, at, False, "", ""
            continue
        if last < start:
            # No tag ends behind here; only a comment can still begin.
            start = html.find("<!--", start)
            if start >= 0:
                yield start, len(html), False, "", ""
            return
        at = m.end()
        if attributes is None:
            at = html.find(">", at) + 1
            attributes = html[m.end():at]
            if name:
                # A quoted value that never ends: from here on every tag ends at its first ">".
                markup = UNQUOTED
        if name in SKIPPED and not m[3] and name not in unclosed and not (name == "svg" and attributes.endswith("/>")):
            if close := SKIPPED[name].search(html, at):
                at, name = close.end(), ""
            elif name in RAW:
                at, name = len(html), ""
            else:
                unclosed.add(name)
        yield start, at, bool(m[3]), "" if name in SKIPPED else name, attributes


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space evened."""
    found: list[Block] = []
    # Each open element: name, features of it and all around it, number.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    in_link, linked, at, number = 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            tag, path, _ = stack[-1]
            found.append(Block(text, path | 1 << NAMES + _place(tag) % OWN, [n for _, _, n in stack[-3:]], linked))
        parts.clear()
        linked = 0

    html = html or ""
    for start, end, closes, tag, attributes in _tags(html):
        if start > at:
            parts.append(html[at:start])
            linked += in_link * (start - at)
        at = end
        if not tag:
            continue
        if tag in INLINE:
            in_link = 1 - closes if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if closes:
            while opened[tag]:
                name = stack.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
        elif tag not in EMPTY:
            if stack[-1][0] == tag and tag in ("p", "li", "option", "dt", "dd", "tr", "td"):
                stack.pop()
                opened[tag] -= 1
            number += 1
            stack.append((tag, stack[-1][1] | _element(tag, attributes), number))
            opened[tag] += 1
    parts.append(html[at:])
    flush()
    return found


class Features:
    """Input vectors of blocks: hashed path, hashed words, size, links and place, whether it stands beside the last one,
    and the share of the page's text in its elements."""

    def __init__(self):
        self.places = Memory(lambda word: _place(word) % WORDS, 300_000)

    def page(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), SIZE), np.float32)
        if not blocks:
            return out
        paths = b"".join(b.path.to_bytes(PATH // 8, "little") for b in blocks)
        out[:, :PATH] = np.unpackbits(np.frombuffer(paths, np.uint8).reshape(-1, PATH // 8), axis=1, bitorder="little")
        own: Counter[int] = Counter()
        for b in blocks:
            for element in b.inside:
                own[element] += max(len(b.text) - b.linked, 0)
        total = sum(max(len(b.text) - b.linked, 0) for b in blocks) or 1
        for i, b in enumerate(blocks):
            words = b.text.lower().split()
            counts = np.bincount(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)), minlength=WORDS)
            out[i, PATH:PATH + WORDS] = counts / np.sqrt((counts * counts).sum())
            shares = [own[element] / total for element in b.inside[::-1]]
            beside = i > 0 and b.inside[:-1][-1:] == blocks[i - 1].inside[:-1][-1:]
            out[i, PATH + WORDS:] = (1, beside, np.log1p(len(words)) / 4, min(b.linked / len(b.text), 1), i / len(blocks),
                                     b.text[-1] in ".!?", 1 / (1 + i), *shares, *[1] * (3 - len(shares)))
        return out


class Lstm:
    """One direction of the network."""

    def __init__(self, random: np.random.Generator):
        self.weights = [random.normal(0, 0.1, (SIZE, 4 * HIDDEN)).astype(np.float32),
                        random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
                        np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)]

    def read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block of a batch of pages, and what ``learn`` needs."""
        inner, recurrent, bias = self.weights
        given = x @ inner + bias
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            gates = given[:, t] + h @ recurrent
            opened = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            i, f, o = np.split(opened, 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            steps.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = states[:, t] = o * np.tanh(c)
        return states, steps

    def learn(self, x: np.ndarray, steps: list, wrong: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights from those of the states."""
        back = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        of_recurrent = np.zeros_like(self.weights[1])
        for t in range(x.shape[1] - 1, -1, -1):
            h, c, i, f, o, g = steps[t]
            dh = dh + wrong[:, t]
            flat = np.tanh(f * c + i * g)
            dc = dc + dh * o * (1 - flat * flat)
            back[:, t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                         dh * flat * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            of_recurrent += h.T @ back[:, t]
            dh, dc = back[:, t] @ self.weights[1].T, dc * f
        return [np.einsum("ntd,ntk->dk", x, back, optimize=True), of_recurrent, back.sum((0, 1))]


class BlockLabeller:
    """Both directions and a logistic output for every block."""

    def __init__(self, seed: int = 2):
        random = np.random.default_rng(seed)
        self.ahead, self.behind = Lstm(random), Lstm(random)
        self.out = np.zeros(2 * HIDDEN + SIZE, np.float32)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages as one array, and for each place the place read in its stead from the end."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((len(pages), lengths.max(), SIZE), np.float32)
        for row, page in zip(x, pages, strict=True):
            row[:len(page)] = page
        places = np.arange(lengths.max())[None, :]
        return x, np.where(places < lengths[:, None], lengths[:, None] - 1 - places, places)[:, :, None]

    def _run(self, pages: list[np.ndarray]):
        x, turned = self._padded(pages)
        y = np.take_along_axis(x, turned, 1)
        (first, steps), (last, steps_behind) = self.ahead.read(x), self.behind.read(y)
        seen = np.concatenate([first, np.take_along_axis(last, turned, 1), x], axis=2)
        return x, y, turned, steps, steps_behind, seen, 1 / (1 + np.exp(-np.clip(seen @ self.out, -30, 30)))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every page, the probability of each block to be main text."""
        found: list[np.ndarray] = [np.empty(0)] * len(pages)
        part: list[int] = []
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
        for i, following in zip(order, [*order[1:], None], strict=False):
            part.append(i)
            if following is None or len(part) == 64 or (len(part) + 1) * len(pages[following]) > BATCH_BLOCKS:
                for j, chances in zip(part, self._run([pages[j] for j in part])[-1], strict=True):
                    found[j] = chances[:len(pages[j])]
                part = []
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 6, rate: float = 0.01) -> None:
        """Trains on pages whose blocks are labelled 1 (main text) or 0."""
        random, step = np.random.default_rng(4), 0
        weights = [*self.ahead.weights, *self.behind.weights, self.out]
        mean, square = [0 * w for w in weights], [0 * w for w in weights]
        for _ in range(passes):
            for batch in np.array_split(random.permutation(len(pages)), max(1, len(pages) // 32)):
                x, y, turned, steps, steps_behind, seen, chances = self._run([pages[i] for i in batch])
                error = np.zeros(chances.shape, np.float32)
                for row, i in enumerate(batch):
                    n = len(pages[i])
                    error[row, :n] = (chances[row, :n] - labels[i]) / len(batch) / n
                wrong = error[:, :, None] * self.out[:2 * HIDDEN]
                gradients = [*self.ahead.learn(x, steps, wrong[:, :, :HIDDEN]),
                             *self.behind.learn(y, steps_behind, np.take_along_axis(wrong[:, :, HIDDEN:], turned, 1)),
                             np.einsum("nt,ntd->d", error, seen)]
                step += 1
                for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


#: Openings of a page's parts, as sites name them. Half of the practice pages use names that say nothing instead.
NAMED = {
    "main": ["<article>", "<main>", "<article class='post'>", "<div class='article-body'>", "<div id='content'>",
             "<div class='entry-content'>", "<section class='story'>", "<div role='main'>"],
    "menu": ["<nav>", "<header>", "<div id='menu'>", "<ul class='breadcrumbs'>", "<div class='navbar'>"],
    "notice": ["<div class='cookie-notice'>", "<div class='notice'>", "<div class='newsletter popup'>", "<div class='banner'>"],
    "advert": ["<div class='ad'>", "<div class='banner advert'>", "<div class='promo'>", "<aside class='sponsored'>"],
    "links": ["<aside>", "<div class='sidebar'>", "<div class='related links'>", "<div class='share'>"],
    "form": ["<form>", "<form class='search'>"],
    "comments": ["<section id='comments'>", "<div class='comments'>", "<section class='comments'>", "<aside class='comments'>"],
    "footer": ["<footer>", "<div id='footer'>", "<footer class='site-footer'>"],
}
#: Phrases that stand around articles on many sites.
PHRASES = {
    "menu": ["Home", "News", "About us", "Contact", "Sign in", "Log in", "Products", "Blog", "Help", "Search", "Menu"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies", "Subscribe to our newsletter",
               "Please enable JavaScript to view this site.", "By continuing you agree to our use of cookies."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%", "Free shipping on all orders"],
    "links": ["Related articles", "Most read", "Share on social media", "Follow us", "Tags", "Read more", "Next page"],
    "form": ["Email address", "Your name", "Send", "Search this site", "Password"],
    "comments": ["Reply", "Report", "2 hours ago", "3 comments", "Leave a comment", "posted on 5 May 2021 at 10:12"],
    "footer": ["© 2021 All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "© example.com"],
}
BEFORE, AFTER = ("menu", "menu", "notice", "advert", "links", "form"), ("comments", "links", "advert", "notice", "form", "footer")
#: Stands at the start of every block of a practice page's article.
MARK = "\ue000"


class PracticePages:
    """Pages set from given texts, in which a mark shows what belongs to the article."""

    def __init__(self, texts: list[str], seed: int = 8):
        self.texts, self.random = texts, np.random.default_rng(seed)
        self.named = True

    def pick(self, things):
        return things[int(self.random.integers(len(things)))]

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def text(self, most: int | None = None) -> str:
        """A text, or up to ``most`` words of one."""
        words = self.pick(self.texts).split()
        return escape(" ".join(words if most is None else words[:int(self.random.integers(1, most + 1))]))

    def within(self, kind: str, inner: str) -> str:
        """The content in a container of this kind."""
        if self.named:
            start = self.pick(NAMED[kind])
        else:
            name = "".join(self.pick("abcdefghijklmnopqrstuvwxyz0123456789-") for _ in range(int(self.random.integers(1, 9))))
            start = self.pick(["<div>", f"<div class='{name}'>", f"<div id='{name}'>", f"<section class='{name}'>",
                               "<table><tr><td>"])
        if start == "<table><tr><td>":
            return f"{start}{inner}</td></tr></table>"
        return f"{start}{inner}</{re.match(r'<([a-z]+)', start)[1]}>"

    def phrase(self, kind: str, most: int) -> str:
        return escape(self.pick(PHRASES[kind])) if self.chance(0.4) else self.text(most)

    def around(self, kind: str) -> str:
        """A part that doesn't belong to the article."""
        count = int(self.random.integers(1, 8))
        if kind in ("menu", "links"):
            most = 3 if kind == "menu" else 10
            links = [f"<a href='/x'>{self.phrase(kind, most)}</a>" for _ in range(count)]
            inner = self.pick([lambda: "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", lambda: " | ".join(links),
                               lambda: "".join(f"<div>{x}</div>" for x in links)])()
            return self.within(kind, (f"<h3>{self.phrase(kind, 3)}</h3>" if kind == "links" and self.chance(0.5) else "") + inner)
        if kind == "comments":
            inner = "".join(self.pick(["<div>{}</div>", "<li>{}</li>", "<div class='comment'>{}</div>" if self.named else "<div>{}</div>"])
                            .format((f"<b>{self.text(2)}</b> <div>{self.phrase(kind, 2)}</div>" if not self.named or self.chance(0.5) else "")
                                    + f"<p>{self.text(None if self.chance(0.5) else 20)}</p>"
                                    + ("<a href='#'>Reply</a>" if not self.named or self.chance(0.5) else ""))
                            for _ in range(count))
            return self.within(kind, inner if self.chance(0.7) else f"<p>{self.text()}</p>" if self.named else inner)
        if kind == "form":
            return self.within(kind, "".join(f"<label>{self.phrase(kind, 3)}</label><input>" for _ in range(count)))
        lines = [self.phrase(kind, 20) for _ in range(1 + count // 4)]
        if kind == "footer" and self.chance(0.6):
            lines[-1] = f"&copy; {self.text(15)}"
        return self.within(kind, lines[0] if len(lines) == 1 else "".join(f"<p>{x}</p>" for x in lines))

    def article(self, title: str) -> str:
        shapes = ["<p>{}</p>"] * 6 + ["<p>{}", "<p><em>{}</em></p>", "<ul><li>{}</li></ul>", "<h2>{}</h2>",
                                      "<blockquote>{}</blockquote>", "<div>{}</div>", "<p>{} <a href='/x'>more</a></p>"]
        parts = [self.pick(shapes).format(MARK + self.text(8 if self.chance(0.1) else None))
                 for _ in range(int(self.random.integers(1, 12)))]
        if self.named and self.chance(0.15):
            parts.insert(int(self.random.integers(len(parts) + 1)), self.around("advert"))
        return self.within("main", (f"<h1>{MARK}{title}</h1>" if self.chance(0.9) else "") + "".join(parts))

    def page(self) -> str:
        self.named = self.chance(0.5)
        title = self.text(10)
        before, after = ("".join(self.around(self.pick(kinds)) for _ in range(int(self.random.integers(0, 4))))
                         for kinds in (BEFORE, AFTER))
        # Most pages start with a menu and end with a footer.
        before = (self.around("menu") if self.chance(0.6) else "") + before
        after += self.around("footer") if self.chance(0.6) else ""
        body = before + self.article(title) + after
        if self.chance(0.4):
            body = f"<div class='{self.pick(['wrapper', 'page', 'container', 'x1', 'layout'])}'>{body}</div>"
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def trained_labeller(pages: DataFrame, sample: int, longest: int, practice: int = 2000) -> BlockLabeller:
    """A network trained on practice pages made of the texts of about ``sample`` pages of at most ``longest`` characters."""
    rows = about(pages.where(F.char_length("html") <= longest), sample, "id").select("html").collect()
    texts = [b.text for r in rows for b in blocks_of(r["html"])] or ["text"]
    features, vectors, labels, writer = Features(), [], [], PracticePages(texts)
    for _ in range(practice):
        blocks = blocks_of(writer.page())
        labels.append(np.array([MARK in b.text for b in blocks], np.float32))
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        vectors.append(features.page(blocks))
    labeller = BlockLabeller()
    labeller.fit(vectors, labels)
    return labeller


def extract_text(pages: DataFrame, html: str = "html", page_id: str = "page_id", sample: int = 300,
                 longest: int = 100_000) -> DataFrame:
    """The other columns of ``pages`` with ``text``, the main text, and ``n_chars``, its code points.

    Blocks of the main text are joined by line breaks. A page without any, and
    a null page, has an empty text. Repeated rows come out alike, an empty table
    gives an empty one, and the results replace columns of their name. The
    network learns from about ``sample`` pages of at most ``longest``
    characters; it reads all pages, and reads them whole.
    """
    lessons = pages.select(F.col(page_id).alias("id"), F.col(html).alias("html"))
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller(lessons, sample, longest))

    @pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 256):
                part = [blocks_of(h) for h in batch[start:start + 256]]
                chances = labeller.value.label([features.page(b) for b in part])
                texts += ["\n".join(b.text for b, c in zip(blocks, found, strict=True) if c >= 0.5)
                          for blocks, found in zip(part, chances, strict=True)]
            yield pd.Series(texts, dtype=object)

    others = F.struct(*[c for c in pages.columns if c.lower() != html.lower()])
    return with_results(pages.select(others.alias("row"), main_text(html).alias("t")), "row",
                        text=F.col("t"), n_chars=F.char_length("t").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
