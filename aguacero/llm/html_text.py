"""Main text of web pages: boosted trees over the nodes of a page, decoded from the top down.

Block elements form a tree. Each node is described by its tag, the words of its
class and id, its depth, how dense text and links are below it, and how it
compares with its siblings. Boosted trees give the probability that a node
belongs to the article. The final choice is the likeliest one in which no part of
a rejected node is accepted and no part of an accepted node is rejected; nodes
that hold both are left open.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.boosting import BoostedTrees
from aguacero.sources.tables import read_table

# A quote opens an attribute's value only after its equals sign; a stray one ends with the tag.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object|textarea|select|title)(?![\w:-])[^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?/][^>]*>", re.S | re.I)
# Elements left out with all they hold. Without a closing tag, the first three reach to the end of the page; of others only the tag goes.
_TO_END = ("script", "style", "textarea")
_CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in (*_TO_END, "template", "noscript", "svg", "iframe", "object", "select", "title")}
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TOKEN = re.compile(r"[a-z]+")
# Elements that stay inside a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base col embed hr link meta param source track".split())
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_TAGS = {"article": 1, "main": 1, "p": 2, "h1": 3, "h2": 4, "h3": 4, "h4": 4, "h5": 4, "h6": 4, "blockquote": 5, "pre": 5, "figure": 5, "figcaption": 5, "ul": 6, "ol": 6, "dl": 6, "li": 7,
         "table": 8, "tr": 8, "td": 8, "section": 9, "div": 10, "header": 11, "footer": 12, "nav": 13, "menu": 13, "aside": 14, "form": 15, "fieldset": 15, "button": 15, "dialog": 15}
# Words in class, id and role that speak for an article, and against one.
_FOR = frozenset("article body content entry main post story text".split())
_AGAINST = frozenset("ad ads advert advertisement alert author banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form header login menu meta modal nav navbar navigation "
                     "newsletter notice notification pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())


# Filling for the pages that the model learns from.
_SENTENCES = """The river was low that summer, and the old bridge stood clear of the water.
Nobody had expected the letter to arrive so soon.
After two hours of walking, they found the path again, then lost it near the mill.
Prices rose by a third in a single year, which surprised even the traders.
She opened the window, listened for a while, and went back to her desk.
Most of the seeds need light, some warmth, and very little water.
The first train leaves before dawn; the last one returns after midnight.
It rained.
Three of the five bells were cast in the same workshop, as their marks show.
What remained of the wall was carried off, stone by stone, to build the new barns.
He answered every question calmly, although he had not slept.
Our results differ from earlier ones, mainly because more places were counted.""".splitlines()


class _Page:
    """The block elements of a page as parallel lists, and its blocks of text in order."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.good, self.bad = ["body"], [-1], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters in links
        path, pieces, linked, in_link, last = [0], [], 0, False, 0
        unclosed: set[str] = set()  # elements without a closing tag in the rest of the page

        def flush() -> None:
            nonlocal pieces, linked
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                self.blocks.append((path[-1], text, min(linked, len(text))))
            pieces, linked = [], 0

        while found := _MARKUP.search(source, last):
            if found.start() > last:
                pieces.append(source[last:found.start()])
                linked += (found.start() - last) * in_link
            last = found.end()
            if found[1]:
                left_out = found[1].lower()
                if left_out in unclosed or left_out == "svg" and found[0].endswith("/>"):
                    continue
                if closing := _CLOSING[left_out].search(source, last):
                    last = closing.end()
                elif left_out in _TO_END:
                    last = len(source)
                else:
                    unclosed.add(left_out)
                continue
            tag = (found[3] or "").lower()
            if not tag:
                continue
            if tag in _INLINE:
                if tag == "a":
                    in_link = not found[2]
                elif tag == "br":
                    pieces.append(" ")
                continue
            flush()
            if found[2]:
                if tag in (self.tag[node] for node in path[1:]):
                    while self.tag[path.pop()] != tag:
                        pass
            elif tag not in _EMPTY and tag not in ("html", "head", "body"):
                while len(path) > 1 and self.tag[path[-1]] in _CLOSES.get(tag, {"p"}):
                    path.pop()
                names = {word for a in _ATTRIBUTE.finditer(found[4] or "") for word in _TOKEN.findall((a[1] or a[2] or a[3] or "").lower())}
                self.tag.append(tag)
                self.parent.append(path[-1])
                self.good.append(len(names & _FOR))
                self.bad.append(len(names & _AGAINST))
                path.append(len(self.tag) - 1)
        pieces.append(source[last:])
        flush()

    def features(self) -> np.ndarray:
        n = len(self.tag)
        kind = np.array([_TAGS.get(t, 0) for t in self.tag])
        own, links, marks, blocks = np.zeros((4, n))
        for node, text, linked in self.blocks:
            own[node] += len(text)
            links[node] += linked
            marks[node] += text.count(".") + text.count(",")
            blocks[node] += 1
        text, link, mark, below, nodes = own.copy(), links.copy(), marks.copy(), blocks.copy(), np.ones(n)
        for i in range(n - 1, 0, -1):
            for sums in (text, link, mark, below, nodes):
                sums[self.parent[i]] += sums[i]
        depth, inside, outside, place, siblings = np.zeros((5, n))
        seen: dict[int, int] = {}
        for i in range(n):
            up = self.parent[i]
            bad, good = self.bad[i] > 0 or kind[i] >= 11, self.good[i] > 0 or kind[i] == 1
            if up < 0:
                continue
            depth[i] = depth[up] + 1
            inside[i] = inside[up] + (good and not self.bad[i])
            outside[i] = outside[up] + bad
            place[i] = seen[up] = seen.get(up, 0) + 1
        up = np.maximum(self.parent, 0)
        siblings = np.array([seen.get(int(u), 1) for u in up])
        return np.column_stack([kind, self.good, self.bad, depth, inside, outside, np.log1p(text), link / np.maximum(text, 1), mark / np.maximum(text, 1) * 100,
                                text / nodes, below, place / siblings, siblings, text / np.maximum(text[up], 1), text / max(text[0], 1)])

    def chosen(self, logits: np.ndarray, mixed: float = -1.5) -> list[str]:
        """Blocks of the likeliest consistent choice of nodes; ``mixed`` is the price of leaving a node open."""
        yes, no = -np.logaddexp(0, -logits), -np.logaddexp(0, logits)
        all_in, all_out, split = yes.copy(), no.copy(), np.full(len(yes), mixed)
        split[0] = 0
        for i in range(len(yes) - 1, 0, -1):
            up = self.parent[i]
            all_in[up] += all_in[i]
            all_out[up] += all_out[i]
            split[up] += max(all_in[i], all_out[i], split[i])
        state = np.zeros(len(yes), np.int64)  # 1: all in, -1: all out, 0: open
        for i in range(len(yes)):
            above = state[self.parent[i]] if i else 0
            state[i] = above or (0 if split[i] > max(all_in[i], all_out[i]) else 1 if all_in[i] >= all_out[i] else -1)
        return [text for node, text, _ in self.blocks if (state[node] or logits[node]) > 0]


def _layouts(pages: int, sentences: list[str] = _SENTENCES, seed: int = 17) -> Iterator[tuple[str, set[str]]]:
    """Pages composed of the given sentences in many layouts, each with the blocks that are its article.

    The class names of every fifth element say nothing about it.
    """
    rng = np.random.default_rng(seed)
    number = 0

    def words(few: int, many: int) -> str:
        nonlocal number
        number += 1
        count = int(rng.integers(few, many + 1))
        text = " ".join(sentences[int(i)] for i in rng.integers(0, len(sentences), count // 8 + 1)).split()[:count]
        return html.escape(f"{' '.join(text)} {number}")

    def links(tag: str = "ul") -> str:
        return f"<{tag}>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.integers(2, 8))) + f"</{tag}>"

    def named(names: frozenset[str]) -> str:
        return f"c{rng.integers(1000)}" if rng.random() < 0.2 else rng.choice(sorted(names))

    def aside() -> str:
        name = named(_AGAINST)
        inner = [f"<p>{words(3, 40)}</p>", words(3, 30), links(), f"<h3>{words(1, 4)}</h3>{links()}", f"<div><p>{words(5, 60)}</p></div>"][rng.integers(5)]
        return [f'<div class="{name}">{inner}</div>', f'<section id="{name}">{inner}</section>', f"<aside>{inner}</aside>", f"<nav>{links()}</nav>",
                f"<form>{inner}<button>{words(1, 2)}</button></form>", f'<ul class="{name}"><li>{words(2, 9)}</li></ul>'][rng.integers(6)]

    for _ in range(pages):
        article, inner = [], []
        for k in range(int(rng.integers(1, 12))):
            text = words(1, 12) if k == 0 or rng.random() < 0.15 else words(1, 120)
            tag = "h1" if k == 0 else rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre"])
            article.append(" ".join(html.unescape(text).split()))
            inner.append(f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}" + f"</{tag}>" * (tag != "p" or rng.random() < 0.7))
            if rng.random() < 0.08:
                inner.append(aside())
        name = named(_FOR)
        opened, closed = [("<article>", "</article>"), ("<main>", "</main>"), (f'<div class="{name}">', "</div>"), (f'<div id="{name}"><article>', "</article></div>"), ("<div>", "</div>")][rng.choice(5, p=[0.4, 0.15, 0.2, 0.15, 0.1])]
        before = [f"<header>{words(1, 6)}</header>", f"<nav>{links()}</nav>", aside(), aside()]
        after = [aside(), f"<footer>{words(2, 20)}</footer>"]
        pick = lambda parts: "".join(p for p in parts if rng.random() < 0.7)
        yield f"<html><body>{pick(before)}{opened}{''.join(inner)}{closed}{pick(after)}</body></html>", set(article)


def fit_node_model(pages: int = 600) -> BoostedTrees:
    """Trees learned from composed pages, on the nodes that lie wholly inside or outside the article."""
    rows, labels = [], []
    for source, article in _layouts(pages):
        page = _Page(source)
        inside, outside = np.zeros((2, len(page.tag)), bool)
        for node, text, _ in page.blocks:
            (inside if text in article else outside)[node] = True
        for i in range(len(page.tag) - 1, 0, -1):
            inside[page.parent[i]] |= inside[i]
            outside[page.parent[i]] |= outside[i]
        pure = inside != outside
        rows.append(page.features()[pure])
        labels.append(inside[pure])
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html") -> DataFrame:
    """``pages`` without the markup column, with ``text`` (main text, blocks parted by an empty line) and ``n_chars``.

    The whole source is read. Character references are decoded and white space
    in a block becomes one space. Null and empty sources, and pages without an
    article, give an empty text. Columns named ``text`` or ``n_chars`` are
    replaced; every row is treated by itself, so repeated rows agree.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    names = [f"c{i}" for i in range(len(others))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 128):
                batch = whole.slice(at, 128)
                parsed = [_Page(source or "") for source in batch.column("html").to_pylist()]
                logits = np.split(model.logits(np.concatenate([page.features() for page in parsed])), np.cumsum([len(page.tag) for page in parsed])[:-1])
                texts = ["\n\n".join(page.chosen(own)) for page, own in zip(parsed, logits, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.column("rest").flatten(), pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join([*[f"{n} {pages.schema[c].dataType.simpleString()}" for n, c in zip(names, others, strict=True)], "text string"])
    source = pages.select(F.col(html_col).alias("html"), F.struct(*[F.col(f"`{c}`").alias(n) for n, c in zip(names, others, strict=True)]).alias("rest"))
    return source.mapInArrow(run, schema).select(*[F.col(n).alias(c) for n, c in zip(names, others, strict=True)], "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_node_model())
