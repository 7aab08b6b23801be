"""Main text of web pages by consensus among the pages of a host.

Each page names the container that holds most of its running text, as a path of tags and classes with
digits left out.  Spark counts these votes per host.  Then every page is read again with its host's
winning paths: the most voted one that the page has is its article.  A page that has none of them keeps
its own choice.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import frames, stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "head", "textarea", "select", "svg", "iframe", "object", "math", "canvas", "button"}
#: Elements that can hold an article or a part of the page around it.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "dl", "li",
              "blockquote", "figure", "details", "center", "nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Other elements that begin and end a block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "dt", "dd", "address", "figcaption", "caption", "summary",
          "fieldset", "legend", "thead", "tfoot", "title"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "menu", "alert"}
NAMES = re.compile(
    r"(?<!\S)(?!(?:has|with|no|without)[-_])(?:\S*[-_])?(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|respond|cookies?|consent|"
    r"disqus|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|modal|promo\w*|related|"
    r"shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:[-_](?:area|bar|block|box|container|inner|list|"
    r"section|thread|wrap|wrapper|\d+))*(?!\S)", re.I)


class Block(NamedTuple):
    path: str
    text: str
    linked: int


def _around(tag: str, attributes: dict[str, str], open_tags: list[str]) -> bool:
    """Whether an element belongs to what surrounds an article."""
    if tag in AROUND or (tag == "header" and not {"article", "main"} & set(open_tags)):
        return True
    if tag in ("html", "body", "main"):
        return False
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(
        r"display\s*:\s*none", attributes.get("style", ""))
    return bool(hidden or attributes.get("role", "").lower() in ROLES
                or NAMES.search(attributes.get("class", "")) or NAMES.search(attributes.get("id", "")))


def blocks_of(page: str | None) -> list[Block]:
    """Blocks of text in page order, each with its container's path, without what surrounds articles."""
    page, out, stack = page or "", [], []  # stack: (tag, path, belongs to the surroundings)
    parts: list[str] = []
    at = links = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(stack[-1][1] if stack else "", text, linked))
        parts.clear()
        linked = 0

    while (found := MARKUP.search(page, at)) is not None:
        if not (stack and stack[-1][2]):
            parts.append(page[at:found.start()])
            linked += links and len(parts[-1])
        at = found.end()
        closing, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        tag = (tag or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in SKIPPED:
            if not closing and not rest.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag != "head" else at
            parts.append(" ")
        elif tag in CONTAINERS:
            end_block()
            if closing:
                if (depth := next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)) is not None:
                    del stack[depth:]
            else:
                attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)} if rest else {}
                if tag == "li" and stack and stack[-1][0] == "li":
                    stack.pop()
                above = stack[-1] if stack else ("", "", False)
                label = ".".join([tag, *re.sub(r"\d+", "", attributes.get("class", "")).split()])
                stack.append((tag, f"{above[1]}>{label}", above[2] or _around(tag, attributes, [s[0] for s in stack])))
        elif tag in BLOCKS:
            end_block()
    if not (stack and stack[-1][2]):
        parts.append(page[at:])
    end_block()
    return out


def own_choice(blocks: list[Block]) -> str | None:
    """Path of the article around the container with most unlinked text, where a block counts half for the
    container one level up.  Without an article element it is the smallest container that also holds all
    other unlinked text, such as a title or lead beside the longest part."""
    score: dict[str, float] = {}
    for path, text, linked in blocks:
        worth = max(0, len(text) - 2 * linked)
        above = path.rpartition(">")[0]
        score[path] = score.get(path, 0) + worth
        score[above] = score.get(above, 0) + worth / 2
    if not score:
        return None
    best = max(sorted(score), key=score.__getitem__)
    article = re.match(r".*?>(?:article|main)(?:\.[^>]*)?(?=>|$)", best)
    if article:
        return article[0]
    above = best
    while above := above.rpartition(">")[0]:
        if any(len(b.text) > 2 * b.linked and _under(b, above) and not _under(b, best) for b in blocks):
            best = above
    return best


def _under(block: Block, path: str) -> bool:
    return block.path == path or block.path.startswith(path + ">")


def text_under(blocks: list[Block], path: str | None) -> str:
    return "\n\n".join(b.text for b in blocks if path is not None and _under(b, path))


def extract(pages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Main text of every page: blocks in page order, joined by an empty line.

    A host's winning paths are those that ``least_share`` of its pages vote for, so a host has at most
    ``1 / least_share``.  Pages without a host vote together.  A null or empty page gives an empty text;
    each row of ``pages`` gives one row.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [own_choice(blocks_of(h)) for h in batch["html"]]})

    votes = rows.select("host", "html").mapInPandas(vote, "host string, path string").where("path is not null")
    votes = votes.groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    winners = votes.withColumn("share", share).where(F.col("share") >= least_share).groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path"))),
                    lambda x: x["path"]).alias("paths"))

    def read(batch: pd.DataFrame) -> pd.DataFrame:
        texts = []
        for page, paths in zip(batch["html"], batch["paths"]):
            blocks = blocks_of(page)
            held = next((t for p in (paths if paths is not None else ()) if (t := text_under(blocks, p))), None)
            texts.append(text_under(blocks, own_choice(blocks)) if held is None else held)
        return pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    # Stored first, so that Spark knows the size of the winners and broadcasts them only when they are few.
    known = rows.join(stored(winners, "host-paths"), "host", "left").select("page_id", "url", "html", "paths")
    return known.mapInPandas(lambda batches: frames(batches, read), "page_id long, url string, text string, n_chars long")
