"""Main text of web pages, by paths that the pages of a host agree on.

Every page names the container that holds its article, as a path of tags and
classes with numbers made alike. The pages of a host vote, and all of them
are extracted again from the winning path; a page without it, or with much
text or a heading outside of it, keeps its own.
Menus, adverts, forms, comments and the like are cut wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroflux.llm.storage import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|iframe|svg|select|object)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|<[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements that never hold the article.
CUT_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "header", "label"))
# Some frameworks put the whole page in one of these.
WRAPPERS = frozenset(("form", "header"))
# Names that mark such parts, alone or at either end of a longer name.
_CUT_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|newsletter|subscribe"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|pagination|pager|search"
    r"|comments?|respond|replies|disqus|share|sharing|social|related|recommended|complementary|contentinfo)"
)
# Readers may well write more than the author did.
_COMMENTS = re.compile(r"(?:.*[-_])?(?:comments?|respond|replies|disqus)(?:[-_].*)?", re.I)
_CUT_NAME = re.compile(
    rf"{_CUT_WORDS}(?:[-_]\w+)*|(?!(?:has|with|no|without|hide)[-_])(?:\w+[-_])+{_CUT_WORDS}|(?:site|page|top)[-_]header", re.I
)
_ARTICLE = re.compile(r">(?:article|main)\b")
# Elements that can hold an article; all other block elements only part its text.
CONTAINERS = frozenset(("body", "main", "article", "section", "div", "td", "center"))
BLOCKS = frozenset(
    (
        *("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "hr", "table"),
        *("thead", "tbody", "tfoot", "tr", "caption", "figure", "figcaption", "address", "details", "summary", "fieldset"),
    )
)
# Elements whose text belongs to the article wherever it stands; other text does if it ends like a sentence.
PROSE = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "dd", "figcaption"))
_SENTENCE = re.compile(r"[.!?:…。！？।؟][\"'”’»)\]]*\Z")
_SPACED = frozenset(("br", "td", "th", "option"))


def _labels(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's step in a path, whether its names or state have it cut, and whether that is beyond doubt."""
    found = [(kind.lower(), value.strip("\"'").split()) for kind, value in _NAMES.findall(attributes)]
    names = [name for _, own in found for name in own]
    sure = bool(_HIDDEN.search(attributes)) or any(_COMMENTS.fullmatch(name) for name in names)
    cut = sure or any(_CUT_NAME.fullmatch(name) for name in names)
    classes = sorted({re.sub(r"\d+", "0", name) for kind, own in found if kind == "class" for name in own})
    return ".".join([tag, *classes]), cut, sure and cut


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """The page's text outside of cut parts, in order: the paths of all containers around a block, its text, and whether it is prose.

    A part that only its name or a wrapping tag speaks against isn't cut if it
    holds most of the text and no article lies outside of it: it is layout.
    """
    blocks: list[tuple[tuple[str, ...], str, bool]] = []
    # For each block, the cut elements around it; those that are cut for sure have the number 0.
    cuts_around: list[tuple[int, ...]] = []
    element = ""
    pieces: list[str] = []
    # Open elements: tag, the numbers of the cut ones up to it, and the paths of the containers up to it.
    stack: list[tuple[str, tuple[int, ...], tuple[str, ...]]] = [("", (), ("",))]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1][2], text, element in PROSE or bool(_SENTENCE.search(text))))
            cuts_around.append(stack[-1][1])

    at = 0
    for number, token in enumerate(_TOKEN.finditer(page), 1):
        pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in CONTAINERS or tag in CUT_TAGS or tag in BLOCKS:
            end_block()
            element = "" if token[2] else tag
        elif tag in _SPACED:
            pieces.append(" ")
        if tag not in CONTAINERS and tag not in CUT_TAGS:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif not token[4].endswith("/"):
            step, cut, sure = _labels(tag, token[4])
            paths = stack[-1][2]
            if tag in ("body", "main"):
                # The page's main part is never inside a menu that was left open.
                stack = [s for s in stack if not s[1]]
                cut = False
            inside = any(path.rsplit(">", 1)[-1].split(".")[0] in ("article", "main") for path in paths)
            if tag in CUT_TAGS and not (tag == "header" and inside):
                cut, sure = True, sure or tag not in WRAPPERS
            if tag in CONTAINERS:
                paths = (*paths, f"{paths[-1]}>{step}")
            stack.append((tag, (*stack[-1][1], 0 if sure else number) if cut else stack[-1][1], paths))
    pieces.append(page[at:])
    end_block()

    # Text in each part that may be cut, and how much of it is within an article; at 0, that of the page.
    held: dict[int, int] = {}
    in_article: dict[int, int] = {}
    for (paths, text, _), cuts in zip(blocks, cuts_around, strict=True):
        if 0 not in cuts:
            own = len(text) if _ARTICLE.search(paths[-1]) else 0
            for part in (0, *cuts):
                held[part] = held.get(part, 0) + len(text)
                in_article[part] = in_article.get(part, 0) + own
    layout = {cut for cut, n in held.items() if cut and 2 * n > held[0] and in_article[cut] == in_article[0]}
    return [block for block, cuts in zip(blocks, cuts_around, strict=True) if layout.issuperset(cuts)]


def article_paths(blocks: list[tuple[tuple[str, ...], str, bool]]) -> dict[str, float]:
    """The containers that may be the article's, likeliest first, and the share of the page's text in each.

    They are the article and main elements with half of the text or more. A
    page without one has the containers with nine tenths of it and all prose,
    so that a heading or lead beside the body is not lost; the innermost is first.
    """
    held: dict[str, int] = {}
    prose: dict[str, int] = {}
    for paths, text, is_prose in blocks:
        for path in set(paths):
            held[path] = held.get(path, 0) + len(text)
            prose[path] = prose.get(path, 0) + is_prose
    total = max(1, held.get("", 0))
    found = [p for p, n in held.items() if re.search(r">(article|main)[^>]*$", p) and 2 * n >= total]
    if found:
        found.sort(key=lambda p: (p.rsplit(">", 1)[1].startswith("article"), -p.count(">"), p), reverse=True)
    else:
        found = [p for p, n in held.items() if 10 * n >= 9 * total and prose[p] == prose[""]]
        found.sort(key=lambda p: p.count(">"), reverse=True)
    return {p: held[p] / total for p in found} or {"": 0.0}


def extract_main_text(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` plus ``text``, the article's blocks parted by blank lines.

    Character references are decoded and white space within a block becomes
    one blank. A null or empty page has an empty text; pages without a host
    are extracted by their own path. A column named text is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [next(iter(article_paths(page_blocks(page or "")).items())) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes]), pa.array([v[1] for v in votes], pa.float64())],
                ["host", "path", "share"],
            )

    votes = pages.select(host.alias("host"), html_col).where("host != ''").mapInArrow(vote, "host string, path string, share double")
    ranked = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = (
        votes.groupBy("host", "path")
        .agg(F.sum("share").alias("votes"))
        .where("votes > 0")
        .withColumn("place", F.row_number().over(ranked))
        .where("place = 1")
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    )

    @F.arrow_udf("string")
    def extract(page: pa.Array, path: pa.Array) -> pa.Array:
        out = []
        for source, agreed in zip(page.to_pylist(), path.to_pylist(), strict=True):
            blocks = page_blocks(source or "")
            own = article_paths(blocks)
            if agreed not in own:
                agreed = next(iter(own))
            out.append("\n\n".join(text for paths, text, _ in blocks if agreed in paths))
        return pa.array(out, pa.string())

    joined = pages.withColumn("_host", host).join(stored(winners, "host-paths"), "_host", "left")
    others = [c for c in pages.columns if c != "text"]
    return joined.select(*others, extract(html_col, "_path").alias("text"))
