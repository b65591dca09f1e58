"""The main text of web pages, by deducing the template that the pages of a site share.

Markup is read as a sequence of tokens: tags with the path that leads to them, and whole
pieces of text. The first, second, third occurrence of a token on a page are told apart.
Tokens that occur on the same pages of a host form an equivalence class. Classes whose tokens
keep their order and which nest in each other are the host's template, and what varies between
them are its slots. The article is what stands in the slots of the page's main part; slots for
menus, adverts, forms and the like are left out, and so is text that belongs to the template
itself.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.llm.words import map_blocks

# A class is part of the template if it is on this share of a host's pages, and on three. It
# has two tokens at least, which keep their order and lie in one place of the page on this share of its pages.
LEAST_SHARE, LEAST_PAGES, LEAST_TOKENS = 0.8, 3, 2

# The roles of the start and the end of every page.
PAGE_START, PAGE_END = 0, 2

SKIPPED = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "select", "textarea", "button"}
MARGINS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "br", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Names, in class, id or role, of parts that are not the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|notification|pagination|popup|promo\w*|related|"
    r"replies|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Names that only tell how a page is laid out, such as has-sidebar.
_LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.I)
# Names of the part of an article that holds its headline.
_HEADLINE = re.compile(r"(?<!\S)\S*header\S*", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")


def _tokens(page: str) -> Iterator[tuple[str, str, int, bool]]:
    """(path, text, aside, main) of the opening tags and text blocks of a page, in order.

    A tag has an empty text; only tags that begin a block are given. ``path`` leads to the block's element. ``main`` tells whether it lies in an article or main
    element, and ``aside`` whether in a menu, form or the like: 2 if that is inside of such an
    element, 1 if around it or elsewhere. Tags left open end with the element around them.
    """
    stack: list[tuple[str, int, bool, str]] = [("", 0, False, "")]
    pieces: list[str] = []
    where, at, skip = stack[0], 0, ""

    def text() -> str:
        return _SPACE.sub(" ", html.unescape("".join(pieces))).strip()

    for token in _TOKEN.finditer(page):
        closing, name = token[1], (token[2] or "").lower()
        if skip:
            if not (closing and name == skip):
                continue
            skip, at = "", token.end()
            continue
        if token.start() > at:
            if not pieces:
                where = stack[-1]
            pieces.append(page[at : token.start()])
        at = token.end()
        if not name:
            continue
        if name in BLOCKS and pieces:
            if found := text():
                yield where[3], found, where[1], where[2]
            pieces = []
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in SKIPPED and not token[0].endswith("/>"):
            skip = name
        elif name not in VOID and not token[0].endswith("/>"):
            if name in BLOCKS and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or name == stack[-1][0] == "li":
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[3]))
            _, aside, main, path = stack[-1]
            label = f"{path}/{name}" + (f".{names}" if names else "")
            roles = _LAYOUT.sub("", names)
            if main:
                roles = _HEADLINE.sub("", roles)
            margin = name in MARGINS and not (main and name == "header") or name not in ("html", "body") and bool(ASIDE_NAMES.search(roles))
            stack.append((name, max(aside, margin * (2 if main else 1)), main or name in MAIN, label))
            if name in BLOCKS:
                yield label, "", stack[-1][1], stack[-1][2]
    if not skip and at < len(page):
        if not pieces:
            where = stack[-1]
        pieces.append(page[at:].split("<", 1)[0])
    if found := text():
        yield where[3], found, where[1], where[2]


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def _site(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def _roles(page: str) -> Iterator[tuple[int, str, str, int, bool]]:
    """The tokens of a page, each with its role: a hash of the token and of how often it came before.

    Roles of texts are odd, those of tags even.
    """
    seen: dict[int, int] = {}
    for path, text, aside, main in _tokens(page):
        token = hash_text(f"{path}\n{text}")
        seen[token] = seen.get(token, 0) + 1
        role = hash_text(f"{token} {seen[token]}")
        yield (role | 1 if text else role & ~1), path, text, aside, main


def _moved(places: list[int]) -> set[int]:
    """The members of ``places`` outside its longest increasing subsequence."""
    ends: list[int] = []
    before: dict[int, int | None] = {}
    for place in places:
        at = bisect_left(ends, place)
        before[place] = ends[at - 1] if at else None
        ends[at : at + 1] = [place]
    place = ends[-1] if ends else None
    kept = set()
    while place is not None:
        kept.add(place)
        place = before[place]
    return set(places) - kept


def _out_of_order(roles: list[int], classes: list[list[int]]) -> list[int]:
    """The roles of a page that do not keep to the order of their class."""
    position = {role: at for at, role in enumerate(roles)}
    found = []
    for members in classes:
        there = sorted((position[role], place) for place, role in enumerate(members) if role in position)
        found += [members[place] for place in _moved([place for _, place in there])]
    return found


def _gaps(roles: list[int], classes: list[list[int]]) -> list[tuple[int, int]]:
    """(first role, gap) of each class of a page that nests in those before it.

    ``gap`` is the number of tokens of the first class, the site's frame, that come before it.
    """
    position = {role: at for at, role in enumerate(roles)}
    found, outer = [], []
    for members in classes:
        places = sorted(position[role] for role in members if role in position)
        if places and all(bisect_left(o, places[0]) == bisect_left(o, places[-1]) for o in outer):
            found.append((members[0], bisect_left(outer[0], places[0]) if outer else 0))
        if places and (not outer or found[-1][0] == members[0]):
            outer.append(places)
    return found


def _class_lists(tokens: DataFrame) -> DataFrame:
    """(host, classes): the roles of each class in order, classes on the most pages first."""
    lists = tokens.groupBy("host", "vector").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "role"))).alias("members")
    )
    ranked = F.array_sort(F.collect_list(F.struct(-F.col("n"), -F.size("members"), "vector", F.col("members.role").alias("roles"))))
    return lists.where(F.size("members") >= LEAST_TOKENS).groupBy("host").agg(ranked["roles"].alias("classes"))


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the roles of the texts that belong to each host's template.

    ``pages`` has host and html. Pages that read alike count once. The pages a role is on are
    never gathered: they are summed up as a fingerprint, which is equal for equal sets. Roles
    that change places with others of their class leave it. Classes that do not nest in larger
    ones, or lie now here and now there, are no part of the template.
    """

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = [[PAGE_START, *(role for role, *_ in _roles(page or "")), PAGE_END] for page in batch.column("html").to_pylist()]
        keys = [hash_text(" ".join(map(str, roles))) for roles in lists]
        return pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(keys, pa.int64()), pa.array(lists, pa.list_(pa.int64()))], ["host", "key", "roles"]
        )

    found = map_blocks(pages.select("host", "html"), read, "host string, key long, roles array<long>", column="html")
    found = cut_lineage(found.dropDuplicates(["host", "key"]), "page_roles")
    often = lambda n, pages: (F.col(n) >= LEAST_PAGES) & (F.col(n) >= LEAST_SHARE * F.col(pages))
    sizes = found.groupBy("host").agg(F.count("*").alias("pages"))
    tokens = (
        found.select("host", "key", F.posexplode("roles").alias("at", "role"))
        .groupBy("host", "role")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("vector"), F.avg("at").alias("place"))
        .join(sizes, "host")
        .where(often("n", "pages"))
    )
    tokens = cut_lineage(tokens, "page_classes")

    out_of_order = F.udf(_out_of_order, "array<long>", useArrow=True)
    moved = found.join(_class_lists(tokens), "host").select("host", F.explode(out_of_order("roles", "classes")).alias("role"))
    moved = moved.groupBy("host", "role").agg(F.count("*").alias("moved"))
    kept = tokens.join(moved, ["host", "role"], "left").where(often("n", "n") & (F.coalesce("moved", F.lit(0)) <= (1 - LEAST_SHARE) * F.col("n")))
    kept = cut_lineage(kept, "page_classes")

    gaps = F.udf(_gaps, "array<struct<role: long, gap: long>>", useArrow=True)
    nested = found.join(_class_lists(kept), "host").select("host", F.inline(gaps("roles", "classes")))
    nested = nested.groupBy("host", "role", "gap").agg(F.count("*").alias("there"))
    valid = kept.join(nested, ["host", "role"]).where(often("there", "n")).select("host", "vector")
    texts = kept.where("role % 2 = 1").join(valid, ["host", "vector"], "left_semi")
    return texts.groupBy("host").agg(F.collect_list("role").alias("template"))


def _slot(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _article(blocks: list[tuple[str, str, bool]]) -> list[str]:
    """The texts of a main part, given as (path, text, whether the template has it), that are the article's.

    Where texts vary, the template has a slot, and all that stands in it is the article's, also
    a line that most articles share; so is the headline. If the template would take more than
    half of the text, the site's pages hold copies of one article, which is kept whole.
    """
    slots = {_slot(path) for path, _, framed in blocks if not framed} | {"h1"}
    kept = [text for path, text, framed in blocks if not framed or _slot(path) in slots]
    everything = [text for _, text, _ in blocks]
    return kept if 2 * sum(map(len, kept)) >= sum(map(len, everything)) else everything


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """page_id, url and text of every page: its article, blocks parted by an empty line.

    If a page marks its main part, the text is what stands there in the slots of the host's
    template, outside menus, forms and the like. Otherwise it is what is left of the page,
    without the text of the template. If nothing is left, the main part counts although what surrounds it is named like
    a menu or the like. A null page has an empty text. A page without a host belongs to none.
    """
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), _site(url_column).alias("host")
    )
    templates = site_templates(rows.where("host != ''"))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template")):
            frame = set(template.as_py() or ())
            blocks = [(path, text, aside, main, role in frame) for role, path, text, aside, main in _roles(page or "") if text]
            kept = _article([(path, text, framed) for path, text, aside, main, framed in blocks if main and not aside])
            if not kept:
                kept = [text for _, text, aside, _, framed in blocks if not aside and not framed]
            if not kept:
                kept = [text for _, text, aside, main, _ in blocks if main and aside < 2]
            texts.append("\n\n".join(kept))
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    joined = rows.join(templates, "host", "left")
    return map_blocks(joined, read, f"page_id {id_type}, url string, text string", column="html")
