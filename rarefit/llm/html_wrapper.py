"""Main text of web pages by wrappers: union-free regular expressions over tags,
inferred from the pages of each host."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written

#: As in browsers, a quote begins a value only after an equals sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
#: A new element of the first kind ends an open one of the second.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements, and words in class, id or role, that stand for something other than the article.
BESIDE_TAGS = frozenset("nav header footer aside button select menu dialog object canvas head".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus discussion footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))
#: Beside these, a name tells how the page is laid out ('has-sidebar', 'no-comments').
LAYOUT = frozenset("has no with without".split())
#: The id of one of these is an anchor in the text ('discussion'), unless it says that readers' comments follow.
ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6 p li dt dd figure table".split())
COMMENTS = frozenset("comment comments disqus replies".split())
#: Elements nested deeper than this are dissolved into the one around them; those beside the article only past twice this depth.
DEPTH = 100


def _names(tag: str, attributes: str) -> list[str]:
    """The words in an element's class, id and role."""
    names: set[str] = set()
    for attribute, *values in NAMES.findall(attributes):
        words = set(re.findall(r"[a-z]+", "".join(values).lower()))
        names |= words & COMMENTS if tag in ANCHORED and attribute.lower() == "id" else words
    return sorted(names)


class Element:
    """An element of a page: ``kids`` holds elements and texts in page order."""

    __slots__ = ("tag", "sign", "beside", "named", "kids")

    def __init__(self, tag: str, attributes: str = ""):
        names = _names(tag, attributes) if "=" in attributes else []
        self.tag, self.kids = tag, []
        self.sign = ".".join([tag, *names])
        hidden = tag not in ("html", "body", "article", "main") and bool(attributes and HIDDEN.search(attributes))
        self.beside = tag in BESIDE_TAGS or hidden
        self.named = not self.beside and _named(tag, names)


def _named(tag: str, names: list[str]) -> bool:
    """Whether an element is a form or has a name that says that it stands beside the article.  Both may mislead: some sites put a form around each page."""
    return tag == "form" or tag not in ("html", "body", "article", "main") and not BESIDE_NAMES.isdisjoint(names) and LAYOUT.isdisjoint(names)


def parse(page: str | None) -> Element:
    """The tree of a page, no deeper than twice ``DEPTH``.  Scripts, styles and
    comments are left out; missing and stray end tags are put up with."""
    root = Element("html")
    stack, levels, at = [root], [0], 0  # dissolved elements stay on the level of the one around them

    def close(depth: int) -> None:
        if levels[-1] >= DEPTH and any(e.tag not in INLINE for e in stack[depth:]):
            stack[-1].kids.append(" ")  # a dissolved block still ends here
        del stack[depth:], levels[depth:]

    for m in TOKEN.finditer(page or ""):
        if m.start() > at:
            stack[-1].kids.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "html":
            continue
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        ended = ("p",) if tag in ENDS_PARAGRAPH else ENDS_SAME.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended:
                close(depth)
                break
            if stack[depth].tag not in INLINE and stack[depth].tag not in ("td", "th"):
                break
        new, around, level = Element(tag, m[4] or ""), stack[-1].kids, levels[-1]
        if level < DEPTH or (new.beside or new.named) and level < 2 * DEPTH:
            around.append(new)
            level += 1
        else:
            new.kids = around
            if tag not in INLINE:
                around.append(" ")
        if tag not in VOID:
            stack.append(new)
            levels.append(level)
    if page and at < len(page):
        rest = page[at:]
        stack[-1].kids.append(rest[: rest.rfind("<")] if re.search(r"<[a-zA-Z/!][^>]*$", rest) else rest)
    return root


# A wrapper is a nested list [sign, repeated, optional, pages, text, link text, fixed text, parts]:
# an expression for one element.  Text slots are summed into text (characters
# outside links) and link text; fixed text is a hash of what all pages have in the
# slot, or null once two pages differ.  Pages has up to three different pages, by hash.
SIGN, REPEATED, OPTIONAL, PAGES, TEXT, LINKED, FIXED, PARTS = range(8)


def wrapper_of(element: Element, page: str = "") -> list:
    """The expression that matches just this element of a page."""
    return _wrapper(element, xxhash.xxh64_intdigest(page.encode("utf-8", "replace")))


def _wrapper(element: Element, page: int) -> list:
    text, linked, parts, own = 0, 0, [], []

    def inline(node: Element, in_link: bool) -> None:
        nonlocal text, linked
        for kid in node.kids:
            if isinstance(kid, str):
                size = len(kid.strip())
                own.append(kid)
                if in_link:
                    linked += size
                else:
                    text += size
            elif kid.tag in INLINE and not kid.beside and not kid.named:
                inline(kid, in_link or kid.tag == "a")
            elif kid.tag not in VOID:
                parts.append(_wrapper(kid, page))

    inline(element, element.tag == "a")
    whole = " ".join("".join(own).split())
    fixed = xxhash.xxh64_hexdigest(whole.encode("utf-8", "replace")) if whole else ""
    return [element.sign, False, False, [page], text, linked, fixed, fold(parts)]


def fold(parts: list) -> list:
    """Turn neighbours that repeat, alone or in groups of up to three, into repeated parts."""
    for width in (1, 2, 3):
        out, i = [], 0
        while i < len(parts):
            group, k = parts[i : i + width], i + width
            while k + width <= len(parts) and len(group) == width and all(a[SIGN] == b[SIGN] for a, b in zip(group, parts[k : k + width])):
                group = [join(a, b) for a, b in zip(group, parts[k : k + width])]
                k += width
            if k > i + width:
                out += [[*g[:REPEATED], True, *g[REPEATED + 1 :]] for g in group]
                i = k
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def join(a: list, b: list) -> list:
    """The least general expression for two elements of the same sign."""
    fixed = a[FIXED] if a[FIXED] == b[FIXED] else None
    pages = a[PAGES] if a[PAGES] == b[PAGES] else sorted({*a[PAGES], *b[PAGES]})[:3]
    head = [a[SIGN], a[REPEATED] or b[REPEATED], a[OPTIONAL] or b[OPTIONAL], pages, a[TEXT] + b[TEXT], a[LINKED] + b[LINKED], fixed]
    return [*head, align(a[PARTS], b[PARTS])]


def align(a: list, b: list) -> list:
    """Align two sequences of parts: equal signs are joined, a mismatch becomes an optional part."""
    if [x[SIGN] for x in a] == [x[SIGN] for x in b]:
        return [join(x, y) for x, y in zip(a, b)]
    length = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            length[i][j] = length[i + 1][j + 1] + 1 if a[i][SIGN] == b[j][SIGN] else max(length[i + 1][j], length[i][j + 1])
    out, i, j = [], 0, 0
    optional = lambda x: [*x[:OPTIONAL], True, *x[OPTIONAL + 1 :]]
    while i < len(a) and j < len(b):
        if a[i][SIGN] == b[j][SIGN]:
            out.append(join(a[i], b[j]))
            i, j = i + 1, j + 1
        elif length[i + 1][j] >= length[i][j + 1]:
            out.append(optional(a[i]))
            i += 1
        else:
            out.append(optional(b[j]))
            j += 1
    out += [*map(optional, a[i:]), *map(optional, b[j:])]
    return fold(out) if len(out) > 40 else out


def _beside(part: list, opened: frozenset | set = frozenset()) -> bool:
    """Whether a part stands beside the article, by its tag or by a name that is not in ``opened``."""
    tag, *names = part[SIGN].split(".")
    return tag in BESIDE_TAGS or part[SIGN] not in opened and _named(tag, names)


def _mass(part: list, opened: frozenset | set = frozenset()) -> tuple[int, int]:
    """Characters outside and inside links in all of a part that may belong to an article."""
    text, linked = part[TEXT], part[LINKED]
    for p in part[PARTS]:
        if not _beside(p, opened):
            t, k = _mass(p, opened)
            text, linked = text + t, linked + k
    return text, linked


def _opened(wrapper: list) -> set[str]:
    """Signs whose names mislead: of elements around the only articles, and of
    those that hold most of the text while little is left without them."""
    around: set[str] = set()
    opened: set[str] = set()
    free = False

    def walk(part: list, named: tuple[str, ...]) -> None:
        nonlocal free
        for p in part[PARTS]:
            tag, *names = p[SIGN].split(".")
            if tag in BESIDE_TAGS:
                continue
            inside = (*named, p[SIGN]) if _named(tag, names) else named
            if tag in ARTICLE and sum(_mass(p)):
                free = free or not inside
                around.update(inside)
            walk(p, inside)

    walk(wrapper, ())
    if not free:
        opened |= around

    def largest(part: list) -> None:
        for p in part[PARTS]:
            tag, *names = p[SIGN].split(".")
            if tag not in BESIDE_TAGS:
                if _named(tag, names) and p[SIGN] not in opened and _mass(p, opened)[0] > 4 * _mass(wrapper, opened)[0]:
                    opened.add(p[SIGN])
                largest(p)

    largest(wrapper)
    return opened


def _template(part: list, opened: set[str]) -> bool:
    """Mostly links, or a text that stays the same on three different pages."""
    text, linked = _mass(part, opened)
    return linked > text or (len(part[PAGES]) >= 3 and not part[REPEATED] and bool(part[FIXED]) and not part[PARTS])


def content_rules(wrapper: list) -> dict[str, list[str]]:
    """Where the article lies in pages of this wrapper: ``keep`` has the paths of
    its elements, ``drop`` those of the template's own parts inside them, and
    ``open`` the signs that count although their names speak against it.

    An article or main element is taken whole.  Without one, all text is,
    without lists of links and texts that stay the same on every page; these are
    looked for from the body down as long as one part holds most of the text.
    """
    keep: list[str] = []
    opened = _opened(wrapper)

    def articles(part: list, path: str) -> None:
        for p in part[PARTS]:
            if not _beside(p, opened):
                here = f"{path}/{p[SIGN]}"
                if p[SIGN].split(".")[0] in ARTICLE and sum(_mass(p, opened)):
                    keep.append(here)
                else:
                    articles(p, here)

    articles(wrapper, wrapper[SIGN])
    if keep:
        return {"keep": sorted(set(keep)), "drop": [], "open": sorted(opened)}
    part, path, drop = wrapper, wrapper[SIGN], set()
    while part is not None:
        parts = [p for p in part[PARTS] if not _beside(p, opened)]
        whole, best = _mass(part, opened)[0], max(parts, key=lambda p: _mass(p, opened)[0], default=None)
        if best is None or best[REPEATED] or best[SIGN].split(".")[0] in ("p", "pre", "td", "li") or _mass(best, opened)[0] <= 0.6 * whole:
            best = None
        own = {p[SIGN] for p in parts if p is best or sum(_mass(p, opened)) and not _template(p, opened)}
        drop |= {f"{path}/{p[SIGN]}" for p in parts if p[SIGN] not in own}
        part, path = best, f"{path}/{best[SIGN]}" if best else path
    return {"keep": [wrapper[SIGN]], "drop": sorted(drop), "open": sorted(opened)}


def extract(root: Element, rules: dict[str, list[str]]) -> str | None:
    """The text that the rules keep, blocks joined by one space; None if the page lacks the rules' elements."""
    keep, drop, opened, out, found = set(rules["keep"]), set(rules["drop"]), set(rules["open"]), [], False

    def walk(node: Element, path: str, inside: bool) -> None:
        nonlocal found
        if path in keep:
            inside = found = True
        for kid in node.kids:
            if isinstance(kid, str):
                if inside:
                    out.append(html.unescape(kid))
            elif not kid.beside and (not kid.named or kid.sign in opened):
                flat = kid.tag in INLINE and not kid.named
                here = path if flat else f"{path}/{kid.sign}"
                if here in drop and not flat:
                    continue
                if not flat:
                    out.append(" ")
                walk(kid, here, inside)
                if not flat:
                    out.append(" ")

    walk(root, root.sign, False)
    return " ".join("".join(out).split()) if found else None


def _dump(wrappers: dict[str, list]) -> pd.DataFrame:
    return pd.DataFrame({"host": pd.Series(list(wrappers), dtype=object), "wrapper": pd.Series([json.dumps(w) for w in wrappers.values()], dtype=object)})


def infer_wrappers(pages: DataFrame, hosts_at_once: int = 2_000) -> DataFrame:
    """(host, rules) from all pages (host, html) of every host.

    A task joins the pages it reads into one wrapper a host; these are joined
    in two more steps, so a host with very many pages is spread over the
    tasks and only wrappers, whose size depends on the template, are shuffled.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        for b in batches:
            for host, page in zip(b["host"], b["html"]):
                new = wrapper_of(parse(page), page)
                wrappers[host] = join(wrappers[host], new) if host in wrappers else new
            if len(wrappers) > hosts_at_once:
                yield _dump(wrappers)
                wrappers = {}
        yield _dump(wrappers)

    def joined(rows: pd.DataFrame) -> list:
        whole = None
        for text in rows["wrapper"]:
            new = json.loads(text)
            whole = join(whole, new) if whole else new
        return whole

    def some(rows: pd.DataFrame) -> pd.DataFrame:
        return _dump({rows["host"].iloc[0]: joined(rows)})

    def last(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "rules": [json.dumps(content_rules(joined(rows)))]})

    parts = pages.select("host", "html").mapInPandas(per_task, "host string, wrapper string")
    spread = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    return spread.groupBy("host", "part").applyInPandas(some, "host string, wrapper string").groupBy("host").applyInPandas(last, "host string, rules string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page.

    Returns one row per row of ``pages`` (page_id, url, html): page_id, url,
    text and n_chars.  Character references are decoded, white space
    becomes single spaces and blocks are joined by one.  A null or empty page has an empty
    text.  Pages without a host in their url share one wrapper.  A page that
    lacks what its host's wrapper keeps is read by a wrapper of its own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    rules = keep_written(infer_wrappers(rows.where("html is not null")), "page-wrappers")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        for b in batches:
            texts = []
            for page, rule in zip(b["html"], b["rules"]):
                if not page:
                    texts.append("")
                    continue
                root = parse(page)
                if rule and rule not in known:
                    known = known if len(known) < 10_000 else {}
                    known[rule] = json.loads(rule)
                text = extract(root, known[rule]) if rule else None
                texts.append(text if text is not None else extract(root, content_rules(wrapper_of(root))) or "")
            out = b[["page_id", "url"]].copy()
            out["text"] = pd.Series(texts, dtype=object, index=b.index)
            out["n_chars"] = [len(t) for t in texts]
            yield out

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(rules, "host", "left").select("page_id", "url", "html", "rules").mapInPandas(read, f"page_id {kind}, url string, text string, n_chars long")
