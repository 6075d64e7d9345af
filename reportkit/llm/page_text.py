"""Main text of web pages, by a graphical model over the page's tree.

Every block element is main text, beside it (menus, notices, comments), or a frame that
holds both. Each pair of parent and child has a potential: the chance of the child's kind
given its parent's, and of what the child shows where its kind begins or goes on: its tag,
the words of its class, id and role, and the length of its own text with the share that is
links. They are counted on labelled pages. Messages passed up the
tree and down again give each element's exact marginals, so a short paragraph follows its
article and a long one in a comment section follows that. Text inside a block keeps its
links and emphasis.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reportkit.llm.labelled_pages import labelled_pages
from reportkit.llm.storage import table

# A quote begins a value only after an equals sign, so an apostrophe elsewhere doesn't hide the tag's end.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+|(?=>|\Z))|[^>=]++)*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|([^\s>]+))""")
NAMING = frozenset(["class", "id", "role"])
WORD = re.compile(r"\w")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
UNREAD = frozenset("button head iframe noscript object script select style svg template textarea title".split())
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
RAW = frozenset("iframe noscript script style textarea title".split())
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_OWN = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

FRAME, BESIDE, MAIN = range(3)
SIZE_STEPS, SIZES = (60, 150), ("short", "long", "passage")
UNSEEN = 0.05  # how often a sign counts that a kind of element never showed
LABELS = {"no": BESIDE, "yes": MAIN}
LABELLED_PAGES = tuple(labelled_pages())


@dataclass
class Page:
    """Block elements in page order, and the runs of text that lie directly in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    seen: list[tuple[str, str]] = field(default_factory=lambda: [("body", "")])
    letters: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)


def parse(text: str) -> Page:
    page, at, unread, links = Page(), 0, 0, 0
    stack: list[tuple[str, int]] = [("", 0)]  # open elements with their nearest block
    opened: Counter[str] = Counter()  # spares the search for an element that isn't open
    fresh = True

    def close(depth: int) -> None:
        nonlocal unread, links, fresh
        for tag, _ in stack[depth:]:
            opened[tag] -= 1
            unread -= tag in UNREAD
            links -= tag == "a"
            fresh |= tag not in INLINE
        del stack[depth:]

    def add(piece: str) -> None:
        nonlocal fresh
        if stack[-1][0] == "head" and piece.strip():
            close(len(stack) - 1)
        if not unread and piece:
            node = stack[-1][1]
            size = len(piece.strip()) if WORD.search(piece) else 0
            page.letters[node] += size
            page.linked[node] += size if links else 0
            if fresh or not page.runs:
                page.runs.append((node, []))
                fresh = False
            page.runs[-1][1].append(piece)

    while found := MARKUP.search(text, at):
        add(text[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:  # its end tag may be left out
            close(len(stack) - 1)
        if tag == "br":
            add(" ")
        if tag in EMPTY:
            fresh |= tag == "hr"
            continue
        if tag not in INLINE:
            ends = CLOSED_BY_BLOCK.union(CLOSED_BY_OWN.get(tag, "").split())
            for k in range(len(stack) - 1, 0, -1) if any(opened[e] > 0 for e in ends) else ():
                if stack[k][0] in ends:
                    close(k)
                    break
                if stack[k][0] not in INLINE:
                    break
            page.parents.append(stack[-1][1])
            page.seen.append((tag, found[3]))
            page.letters.append(0)
            page.linked.append(0)
            fresh = True
        stack.append((tag, stack[-1][1] if tag in INLINE else len(page.parents) - 1))
        opened[tag] += 1
        unread += tag in UNREAD
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}", re.IGNORECASE).search(text, at)
            at = end.start() if end else len(text)
    add(text[at:])
    return page


def attributes(written: str) -> dict[str, str]:
    """An element's attributes by lower-case name; of repeated ones the first holds."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(written):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def signs(seen: tuple[str, str], letters: int, linked: int, known: Container[str] | None = None) -> list[str]:
    """What an element shows: tag, names or, for a ``div``, their lack, and size and links of its own text.

    Names whose sign isn't ``known`` are passed over.
    """
    given = attributes(seen[1]) if "=" in seen[1] else {}
    names = {f".{n.lower()}" for a in NAMING & given.keys() for n in re.split(r"[\W_]+", given[a]) if n}
    told = sorted(n for n in names if known is None or n in known)
    size = "no text" if not letters else "links" if linked > letters / 2 else SIZES[bisect(SIZE_STEPS, letters)]
    return [f"<{seen[0]}>", size, *(told or ["unnamed"] * (seen[0] == "div"))]


@dataclass
class PageModel:
    """Log chances of signs by kind of element, where that kind goes on and where it begins, and of the kinds of children."""

    chances: dict[str, tuple[float, ...]]
    below: list[list[float]]
    _cache: dict[tuple, list[list[float]]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: Iterable[str]) -> PageModel:
        """Count on pages whose elements carry ``data-main``; those without it follow their parent."""
        counts: list[Counter[str]] = [Counter() for _ in range(6)]
        children, totals = [[0.1] * 3 for _ in range(3)], [0] * 6
        for text in pages:
            page, kinds = parse(text), [FRAME]
            for k in range(1, len(page.parents)):
                above = kinds[page.parents[k]]
                kind = LABELS.get(attributes(page.seen[k][1]).get("data-main", ""), above)
                kinds.append(kind)
                children[above][kind] += 1
                place = kind if kind == above else kind + 3
                totals[place] += 1
                counts[place].update(signs(page.seen[k], page.letters[k], page.linked[k]))
        chances = {s: tuple(math.log((own[s] + UNSEEN) / (n + 1)) for own, n in zip(counts, totals, strict=True))
                   for s in set().union(*counts)}
        return cls(chances, [[n / sum(row) for n in row] for row in children])

    def potentials(self, page: Page, k: int) -> list[list[float]]:
        """By kind of the parent and of element ``k``, up to a common factor; unknown signs tell nothing."""
        letters = page.letters[k]
        key = (page.seen[k], letters > 0, bisect(SIZE_STEPS, letters), page.linked[k] > letters / 2)
        if key in self._cache:
            return self._cache[key]
        own = signs(page.seen[k], letters, page.linked[k], self.chances)
        known = [self.chances[s] for s in own if s in self.chances]
        logs = [sum(kind) for kind in zip(*known, strict=True)] or [0.0] * 6
        shown = [max(math.exp(x - max(logs)), 1e-30) for x in logs]
        found = [[chance * shown[kind if kind == above else kind + 3] for kind, chance in enumerate(row)]
                 for above, row in enumerate(self.below)]
        if len(page.seen[k][1]) < 200:
            if len(self._cache) > 50_000:
                self._cache.clear()
            self._cache[key] = found
        return found

    def marginals(self, page: Page) -> list[list[float]]:
        """The chances of each element's kinds, by sum-product over the tree; the root counts as a frame's child."""
        size = len(page.parents)
        edges = [self.potentials(page, k) for k in range(size)]
        belief, message = [[1.0] * 3 for _ in range(size)], [[1.0] * 3 for _ in range(size)]
        for k in range(size - 1, 0, -1):  # children come after their parents
            a, b, c = belief[k]
            up = [row[0] * a + row[1] * b + row[2] * c for row in edges[k]]
            most = max(up)
            x, y, z = message[k] = [max(m / most, 1e-30) for m in up]
            above = belief[page.parents[k]]
            most = max(above[0] * x, above[1] * y, above[2] * z)
            above[0], above[1], above[2] = above[0] * x / most, above[1] * y / most, above[2] * z / most
        chance: list[list[float]] = []
        for k, (own, edge) in enumerate(zip(belief, edges, strict=True)):
            a, b, c = [p / m for p, m in zip(chance[page.parents[k]], message[k], strict=True)] if k else (1.0, 0.0, 0.0)
            both = [own[j] * (a * edge[0][j] + b * edge[1][j] + c * edge[2][j]) for j in range(3)]
            chance.append([x / sum(both) for x in both])
        return chance

    def main_text(self, text: str | None) -> str:
        page = parse(text or "")
        chance = self.marginals(page)
        blocks = (" ".join(html.unescape("".join(run)).split()) for node, run in page.runs if chance[node][MAIN] >= 0.5)
        return "\n\n".join(b for b in blocks if b)


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Per row: ``page_id``, ``url``, the main ``text`` and its length ``n_chars``.

    Blocks are separated by an empty line. Null html, and pages without main text, give an empty one.
    Repeated rows each give their own; further columns are left out.
    """
    model = model or PageModel.fit(LABELLED_PAGES)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [model.main_text(h.as_py()) for h in rows.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(table(spark, folder, "pages"))
