"""Main text of web pages, with the help of a style tree per site.

The pages of one host are merged by element path. A path whose texts recur from page to page
has a high entropy over the pages, so a low importance: it is the site's frame, not an article.
Each page is then read again without its host's unimportant branches and without the elements
that by name are no article text (menus, adverts, forms, comments and so on).
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import broadcast_if_small, map_columns, read_corpus_table, stored

# Elements whose content is never article text.
NOISE_TAGS = frozenset("head nav footer aside noscript template iframe object svg canvas button select menu dialog".split())
# Elements whose content isn't markup.
RAW_TAGS = "script|style|textarea|title|xmp"
# Words of a class, id or role that mark such content, as does a form, unless it holds the page's article.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "share sharing sidebar sponsor sponsored subscribe toolbar widget".split())
# Words that mark readers' comments, which can be article elements themselves.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output picture q rp "
    "rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
VOID_TAGS = frozenset("area base col embed hr link meta param".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_TAGS})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^a-z0-9]+")


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Text blocks in page order, each with the path of its block elements; noise is left out.

    Inline elements belong to the block around them; a line break is white space. Missing end
    tags are supplied as browsers do for paragraphs, list items and table cells. A main element
    is read also in a form or an element with a noise name; so are articles in the one that
    holds the page's first article or most of its article text.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    # Tag, its name in the path, whether it is read, and the form or named element around it: its
    # place in the page, 0 without one, or one of the two below.
    stack: list[tuple[str, str, bool, int]] = []
    never, comments = -1, -2
    first = None  # what is around the first article
    parts: list[str] = []
    page = page or ""

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text and (not stack or stack[-1][2]):
                blocks.append((tuple(s[1] for s in stack), text, stack[-1][3] if stack else 0))

    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE_TAGS:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if match[2]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "td", "th", "tr", "option", "dt", "dd")):
            stack.pop()
        if tag in VOID_TAGS or match[4].endswith("/") and tag != "p":
            continue
        names = {} if not match[4] else {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(match[4])}
        words = set(_WORD.split(" ".join(names.values()))) if names else set()
        inside = any(s[0] in ("article", "main") for s in stack)
        read, around = stack[-1][2:] if stack else (True, 0)
        if around == never or tag in NOISE_TAGS or tag == "header" and not inside:
            read, around = False, never
        elif tag == "main":
            read, around = True, 0
        elif around == comments or tag not in ("html", "body") and not words.isdisjoint(COMMENT_NAMES) and (
                tag != "article" or first is not None):
            read, around = False, comments
        elif tag == "article":
            read, first = True, around if first is None else first
        elif tag == "form" or tag not in ("html", "body") and not words.isdisjoint(NOISE_NAMES):
            read, around = False, at
        stack.append((tag, f"{tag}.{names['class']}" if names.get("class") else tag, read, around))
    if at < len(page):
        parts.append(page[at:])
    flush()
    sizes = Counter({0: 0})
    for path, text, around in blocks:
        if around or _in_article(path):
            sizes[around] += len(text)
    kept = {0, first, max(sizes, key=sizes.__getitem__)}
    return [(path, text) for path, text, around in blocks if around in kept]


def _in_article(path: tuple[str, ...]) -> bool:
    return any(name.split(".")[0] in ("article", "main") for name in path)


def _key(path: tuple[str, ...]) -> int:
    return xxhash.xxh64_intdigest("/".join(path).encode("utf-8", "surrogatepass")) - (1 << 63)


def _article_texts(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], list[str]]:
    """Texts by path, of the paths in an article or main element, or of all if there is none."""
    texts: dict[tuple[str, ...], list[str]] = {}
    for path, text in blocks:
        texts.setdefault(path, []).append(text)
    return {path: some for path, some in texts.items() if _in_article(path)} or texts


def _page_nodes(page: str | None) -> list[tuple[int, int, bool, int]]:
    """``page, branch, style, value`` for the style tree: the texts and block counts of each path.

    A text's ``page`` is the company it keeps: the longest text of the fullest other path of the
    article. So an article's own texts count once however often it is copied, also if the
    copies differ in places, while frame stands beside another article each time.
    """
    blocks = page_blocks(page)
    article = _article_texts(blocks)
    fullest = sorted(article, key=lambda path: -sum(map(len, article[path])))[:2]
    beside = {path: _key((max(article[path], key=len),)) for path in fullest}
    company = lambda path: next((beside[other] for other in fullest if other != path), 0)
    same = _key(tuple(text for some in article.values() for text in some))
    found = [(company(path), _key(path), False, _key((text,))) for path, text in set(blocks)]
    return found + [(same, _key(path), True, n) for path, n in Counter(path for path, _ in blocks).items()]


def host_of(url: Column) -> Column:
    """Lower-case host of ``url``; null without one."""
    host = F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://([^/?#]+)", 1)
    return F.when(host != "", host)


def unimportant_branches(pages: DataFrame, threshold: float = 0.3, least_pages: int = 5, share: float = 0.2) -> DataFrame:
    """``host, low``: the branches of each host's style tree that are frame rather than article.

    A branch is an element path with text. A text beside c different articles of a host's m has
    entropy log c / log m over them; the content importance is one minus the mean of that. The
    presentation importance is the entropy of how many blocks the branch has on a page, and
    counts for a tenth. An inner branch is frame when all below it is, so only paths with text
    are judged. Judged are hosts with ``least_pages`` different articles, and branches with one
    text beside a ``share`` of them, which also bounds how many branches a host can list.
    Pages with the same article count once.
    """
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("branch", pa.int64()), ("style", pa.bool_()), ("value", pa.int64())])

    def nodes(batches):
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                rows += [(host, *node) for node in _page_nodes(page)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    hosted = pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null")
    seen, _ = stored(hosted.mapInArrow(nodes, "host string, page bigint, branch bigint, style boolean, value bigint").distinct(),
                     "style-tree")
    total, path = stored(seen.where("style").groupBy("host").agg(F.approx_count_distinct("page", 0.02).alias("pages")).where(
        F.col("pages") >= least_pages), "site-sizes")
    values = seen.groupBy("host", "branch", "style", "value").agg(F.count("*").alias("c")).withColumn("weight", F.col("c") * F.log("c"))
    content = lambda column: F.sum(F.when(~F.col("style"), F.col(column)))
    styles = lambda column: F.sum(F.when(F.col("style"), F.col(column)))
    judged = values.groupBy("host", "branch").agg(
        (content("weight") / content("c")).alias("content"), (F.log(styles("c")) - styles("weight") / styles("c")).alias("styles"),
        F.max(F.when(~F.col("style"), F.col("c"))).alias("most")).join(broadcast_if_small(total, path), "host")
    importance = 0.9 * (1 - F.least(F.lit(1.0), F.col("content") / F.log("pages"))) + 0.1 * F.col("styles") / F.log("pages")
    low = judged.where((importance < threshold) & (F.col("most") >= share * F.col("pages")))
    return low.groupBy("host").agg(F.collect_list("branch").alias("low"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``text``, the article's blocks parted by a line feed.

    Input columns named ``text``, ``host`` or ``low`` are replaced or dropped. A null page has
    an empty text; a page without a host is read without a style tree.
    """
    low, path = stored(unimportant_branches(pages), "site-frames")
    marked = pages.drop("text", "host", "low").withColumn("host", host_of(F.col("url"))).join(
        broadcast_if_small(low, path), "host", "left")

    def read(batch):
        texts = []
        for page, low in zip(batch["html"].to_pylist(), batch["low"].to_pylist(), strict=True):
            frame = set(low or ())
            texts.append("\n".join(text for way, text in page_blocks(page) if not frame or _key(way) not in frame))
        return [texts]

    return map_columns(marked, read, "text string", drop=("host", "low"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
