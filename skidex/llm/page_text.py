"""Main text of web pages.

Every block element of a page is a node with features: text and link density of its subtree, depth,
its place and share among its siblings, and the tokens of tag names, classes and ids on its path.
Gradient-boosted trees estimate how likely a node holds main text if its parent does.  The decoding goes
down the page's tree and multiplies these chances, so a node never is likelier main text than its parent.

The trees are trained on labelled pages, which are put together from paragraphs of the given pages
and common page furniture.  Articles hold lists, tables, code and captions too, and a share of all
elements bear names without meaning, so the model doesn't hang on one site's layout.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.boosting import fit_trees, predict
from skidex.llm.tables import load

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|title|textarea|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[a-z]{2,}")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes open elements of these names (up to the nearest container).
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# What page furniture says about itself, whatever its element is called.
CUES = re.compile(r"©|\b(?:copyright|all rights reserved|alle rechte vorbehalten|tous droits réservés|imprint|impressum|cookies?|"
                  r"privacy|datenschutz|newsletter|subscribe|sign up|log ?in|advertisement|sponsored|anzeige|repl(?:y|ies)|antworten|"
                  r"comments?|kommentare?|says|wrote|schrieb)\b", re.I)
NUMBERS = 14
MOST_TOKENS = 160


class Page:
    """Block elements of one page in document order, and their own pieces of text."""

    def __init__(self, source: str):
        self.parent, self.depth, self.tokens, self.marked = [-1], [0], [frozenset()], [False]
        self.blocks: list[tuple[int, str]] = []
        self.links = [0]
        stack: list[tuple[str, int]] = [("", 0)]
        held: list[str] = []
        in_link, at = False, 0

        def flush() -> None:
            if held:
                text = " ".join(html.unescape("".join(held)).split())
                held.clear()
                if text:
                    self.blocks.append((stack[-1][1], text))

        for tag in TAG.finditer(source):
            if tag.start() > at:
                held.append(source[at:tag.start()])
                if in_link:
                    self.links[stack[-1][1]] += tag.start() - at
            at = tag.end()
            name = (tag[3] or "").lower()
            if name in INLINE:
                if name == "a":
                    in_link = not tag[2]
                elif name in ("br", "input"):
                    held.append(" ")
                continue
            if not name:
                continue
            flush()
            if tag[2]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                continue
            closes = CLOSES.get(name, {"p"})
            while stack[-1][0] in closes:
                stack.pop()
            if name in VOID:
                continue
            words = " ".join(["".join(found) for found in ATTRIBUTE.findall(tag[4])]).lower() if tag[4] else ""
            parent = stack[-1][1]
            own = frozenset([f"<{name}>", *TOKEN.findall(words)])
            self.parent.append(parent)
            self.depth.append(self.depth[parent] + 1)
            # what stands on the path to a node describes it too
            self.tokens.append(own | self.tokens[parent] if name not in ("html", "body") else frozenset())
            self.marked.append("data-main" in tag[4])
            self.links.append(0)
            stack.append((name, len(self.parent) - 1))
        held.append(source[at:])
        flush()

    def features(self, vocabulary: dict[str, int]) -> np.ndarray:
        n = len(self.parent)
        text, links, size, blocks = [0.0] * n, [float(x) for x in self.links], [1.0] * n, [0.0] * n
        cues, longest, before, read = [0.0] * n, [0.0] * n, [-1.0] * n, 0
        for node, words in self.blocks:
            text[node] += len(words)
            blocks[node] += 1
            cues[node] += len(CUES.findall(words))
            longest[node] = max(longest[node], len(words))
            if before[node] < 0:
                before[node] = read
            read += len(words)
        own = text.copy()
        children = [0] * n
        place = [0] * n
        for i in range(1, n):
            place[i] = children[self.parent[i]]
            children[self.parent[i]] += 1
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            text[up], links[up], size[up], blocks[up] = text[up] + text[i], links[up] + links[i], size[up] + size[i], blocks[up] + blocks[i]
            cues[up], longest[up] = cues[up] + cues[i], max(longest[up], longest[i])
            if before[i] >= 0:
                before[up] = min(before[i], before[up]) if before[up] >= 0 else before[i]
        table = np.zeros((n, NUMBERS + len(vocabulary)), dtype=np.float32)
        up = np.maximum(self.parent, 0)
        text, links, size, blocks, children, cues, longest, before = (
            np.array(v, dtype=np.float64) for v in (text, links, size, blocks, children, cues, longest, before))
        table[:, :NUMBERS] = np.stack([
            np.log1p(text), np.log1p(own), np.log1p(text / size), links / (text + 1), links[up] / (text[up] + 1), self.depth,
            text / (text[up] + 1), text / (text[0] + 1), place / np.maximum(children[up], 1), np.log1p(blocks),
            100 * cues / (text + 1), 100 * cues[up] / (text[up] + 1), np.log1p(longest[up]), before / (read + 1)], axis=1)
        for i, tokens in enumerate(self.tokens):
            for token in tokens:
                if token in vocabulary:
                    table[i, NUMBERS + vocabulary[token]] = 1
        return table

    def main_text(self, odds: np.ndarray) -> str:
        """Blocks of the nodes that hold main text likelier than not, and text outside all elements."""
        chance = (1 / (1 + np.exp(-odds))).tolist()
        chance[0] = 1.0
        for i in range(1, len(chance)):
            chance[i] *= chance[self.parent[i]]
        return "\n\n".join([text for node, text in self.blocks if chance[node] > 0.5])


# Page furniture, by the names it goes under, and the ways to name the main text's element.
FURNITURE = {
    "menu": ["nav", "ul class='nav'", "div class='menu'", "div id='navigation'", "div class='breadcrumbs'", "div role='navigation'"],
    "top": ["header", "div class='header'", "div id='masthead'", "div class='top-bar'", "div role='banner'"],
    "bottom": ["footer", "div class='footer'", "div id='copyright'", "div class='legal'", "div class='impressum'"],
    "side": ["aside", "div class='sidebar'", "div class='related'", "div class='widget'", "section class='recommended'", "div class='share'"],
    "notice": ["div class='cookie-notice'", "div class='notice'", "div class='consent'", "div class='alert'", "div id='gdpr'", "div class='popup'"],
    "advert": ["div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'", "div class='sponsored'", "div class='promo'",
               "div class='banner'", "div class='werbung'", "div class='anzeige'"],
    "form": ["form", "form class='search'", "form id='newsletter'", "div class='subscribe'", "form class='login'"],
    "comments": ["div class='comments'", "section id='comments'", "ol class='comment-list'", "div class='comment'", "div id='disqus'",
                 "div class='replies'", "div class='kommentare'", "div class='leserbriefe'", "div class='commentaires'", "div class='comentarios'"],
}
# What furniture says, besides the words of the given pages.
PHRASES = {
    "bottom": ["© 2024", "Copyright 2024", "All rights reserved.", "Imprint", "Privacy", "Impressum"],
    "notice": ["We use cookies.", "This site uses cookies", "Privacy settings"],
    "advert": ["Advertisement", "Sponsored", "Anzeige"],
    "form": ["Subscribe to our newsletter", "Sign up", "Log in"],
    "comments": ["Comments", "Reply", "3 replies", "Kommentare", "A reader wrote:", "says:"],
}
MAIN = ["article", "main", "div class='post'", "div class='entry-content'", "div id='content'", "section class='story'",
        "div class='article-body'", "div role='main'", "div", "section", "div class='text'"]


def labelled_page(rng: np.random.Generator, paragraphs: list[str]) -> str:
    """A page put together from given paragraphs; elements with main text carry ``data-main``."""
    nameless = rng.random() < 0.3

    def some(least: int, most: int) -> list[str]:
        return [paragraphs[i] for i in rng.integers(len(paragraphs), size=rng.integers(least, most + 1))]

    def element(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def named(openings: list[str]) -> str:
        """One of the openings, or a box whose name says nothing."""
        return f"div class='{rng.choice(['c', 'x', 'css-', 'b_'])}{rng.integers(100)}'" if nameless else str(rng.choice(openings))

    def furniture(kind: str) -> str:
        opening = named(FURNITURE[kind])
        # without a telling name, furniture must say what it is
        phrase = str(rng.choice(PHRASES[kind])) + " " if kind in PHRASES and (nameless or rng.random() < 0.4) else ""
        if phrase and rng.random() < 0.4:
            phrase = element(str(rng.choice(["h2", "h3", "h4", "p"])), phrase)
        if kind == "comments":
            inner = phrase + "".join([f"<div><p>{text}</p></div>" if rng.random() < 0.5 else f"<p>{text}</p>" for text in some(1, 6)])
        elif kind == "menu" or (kind in ("side", "bottom", "top") and rng.random() < 0.5) or (nameless and not phrase):
            inner = phrase + "<ul>" + "".join([f"<li><a href='/'>{text[:15]}</a></li>" for text in some(1, 8)]) + "</ul>"
        else:
            cut = int(rng.integers(5 if phrase else 20, 60 if nameless else 200))
            inner = phrase + " ".join([text[:cut] if rng.random() < 0.5 else f"<p>{text[:cut]}</p>" for text in some(1, 2)])
        return element(opening, inner + ("<label>Mail</label><input><button>Go</button>" if kind == "form" else ""))

    def rows(outer: str, inner: str, least: int, most: int) -> str:
        """A list or table of the article; few of its entries are links."""
        entries = [text[:rng.integers(4, 120)] for text in some(least, most)]
        return element(f"{outer} data-main", "".join([
            element(f"{inner} data-main", f"<a href='/'>{text}</a>" if rng.random() < 0.1 else text) for text in entries]))

    def part(text: str) -> str:
        kind = rng.random()
        if kind < 0.03:
            return element("p data-main", str(rng.choice(sum(PHRASES.values(), []))))
        if kind < 0.78:
            return f"<{rng.choice(['p', 'p', 'p', 'p', 'h2', 'blockquote'])} data-main>{text}" + ("<br>" if rng.random() < 0.1 else "")
        if kind < 0.88:
            return rows(str(rng.choice(["ul", "ol"])), "li", 1, 8)
        if kind < 0.92:
            return element("table data-main", "".join([rows("tr", str(rng.choice(["td", "td", "th"])), 2, 4) for _ in range(rng.integers(1, 6))]))
        if kind < 0.94:
            return element("dl data-main", rows("dt", "dd", 1, 1))
        if kind < 0.97:
            return element("pre data-main", text[:200])
        return element("figure data-main", "<img src='a.png'>" + element("figcaption data-main", text[:80]))

    parts = [f"<{rng.choice(['h1', 'h1', 'h2'])} data-main>{some(1, 1)[0][:80]}</h1>"] if rng.random() < 0.8 else []
    short = rng.random() < 0.25
    for text in [one[:rng.integers(15, 90)] for one in some(1, 2)] if short else some(1, 12):
        parts.append(part(text))
        if rng.random() < 0.06:
            parts.append(furniture(str(rng.choice(["advert", "side", "form", "notice"]))))
    if rng.random() < 0.15:
        parts.append(furniture("comments"))
    body = element(named(MAIN) + " data-main", "".join(parts))
    before = [furniture(k) for k in ("notice", "top", "menu", "advert") if rng.random() < 0.5]
    after = [furniture(k) for k in ("comments", "side", "form", "advert", "bottom") if rng.random() < 0.5]
    inner = "".join(before) + body + "".join(after)
    return f"<html><body>{element('div', inner) if rng.random() < 0.4 else inner}</body></html>"


def train(pages: DataFrame, rows: int = 300, made: int = 2500) -> tuple[dict[str, int], list]:
    """Token vocabulary and trees, from paragraphs of at most ``rows`` pages (texts cut to 1,000
    characters each), whatever the size of the table."""
    # pages are chosen by id and URL alone, so only their paragraphs travel; copies of a page count once
    keyed = pages.withColumn("_key", F.xxhash64("page_id", "url"))
    chosen = [row["_key"] for row in keyed.select("_key").distinct().orderBy("_key").limit(rows).collect()]
    texts = F.slice(F.regexp_extract_all("html", F.lit(r"(?s)<p>([^<]{3,1000})"), F.lit(1)), 1, 20)
    sample = (keyed.where(F.col("_key").isin(chosen) & F.col("html").isNotNull()).select("_key", texts.alias("texts"))
              .groupBy("_key").agg(F.min("texts").alias("texts")).orderBy("_key").collect())
    return fit([text for row in sample for text in row["texts"]], made)


def fit(paragraphs: list[str], made: int) -> tuple[dict[str, int], list]:
    """Token vocabulary and trees, from ``made`` labelled pages of the given paragraphs."""
    paragraphs = paragraphs or ["Some words of a page.", "More words, and a few others, follow here."]
    rng = np.random.default_rng(5)
    parsed = [Page(labelled_page(rng, paragraphs)) for _ in range(made)]
    common = Counter(token for page in parsed for tokens in page.tokens for token in tokens)
    vocabulary = {token: i for i, (token, _) in enumerate(common.most_common(MOST_TOKENS))}
    tables, labels = [], []
    for page in parsed:
        holds = page.marked.copy()
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] |= holds[i]
        asked = [i for i in range(1, len(holds)) if holds[page.parent[i]]]
        tables.append(page.features(vocabulary)[asked])
        labels += [holds[i] for i in asked]
    return vocabulary, fit_trees(np.concatenate(tables), np.array(labels, dtype=float), rounds=120, depth=5, share=0.3)


def with_main_text(pages: DataFrame, vocabulary: dict[str, int], trees: list) -> DataFrame:
    """(page_id, url, text): blocks of main text, joined by an empty line; empty for null or no text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for i in range(0, batch.num_rows, 200):
                parsed = [Page(source or "") for source in batch.column("html").slice(i, 200).to_pylist()]
                tables = [page.features(vocabulary) for page in parsed]
                ends = np.cumsum([len(table) for table in tables])
                odds = np.split(predict(trees, np.concatenate(tables)), ends[:-1])
                texts += [page.main_text(own) for page, own in zip(parsed, odds)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = load(spark, folder, "pages")
    return with_main_text(pages, *train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
