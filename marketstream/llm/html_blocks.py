"""Cut web pages into text blocks, and lay out labelled pages to learn from."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Parts of formulas, which run on inside a line of text.
FORMULA = {"annotation", "annotation-xml", "maction", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts",
           "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle",
           "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"} | FORMULA
#: Elements whose text is never shown as text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "title",
          "annotation", "annotation-xml", "mphantom"}
#: Start tags that may stand in a head; any other begins the body.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: A start tag of the key ends an open element of these kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_HOLDERS = {"ul", "ol", "dl", "table", "article", "section", "main", "aside", "nav", "div", "body", "html", "form", "footer", "header"}
_NAMES = re.compile(r"[a-z]+")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.S)


@dataclass
class Block:
    """Text of one block, the tags and names around it, and how many of its characters are links."""
    text: str
    path: tuple[str, ...]
    linked: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0
        self.displayed = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for tag, names in self.open if tag not in INLINE for name in (f"<{tag}>", *names))
            self.blocks.append(Block(text, path, self.linked))
        self.parts, self.linked = [], 0

    def pop_to(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[k:]

    def end_head(self) -> None:
        """Begin the body: its tag, and the end tag of the head before it, may be left out."""
        while self.open and self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def in_annotation(self, tag: str) -> bool:
        """Whether a tag belongs to the hidden second form of a formula, which has elements of its own."""
        return bool(self.hidden and self.open and self.open[-1][0] == "annotation-xml"
                    and tag not in ("annotation-xml", "semantics", "math"))

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of a comment; one without an end hides the rest of the page."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else len(self.rawdata)

    def parse_bogus_comment(self, i: int, report: bool = True) -> int:
        """The end of a declaration or end tag of no known kind, which counts as a comment."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_marked_section = parse_bogus_comment

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.in_annotation(tag):
            return
        if self.hidden and tag not in _IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            closes = _CLOSES.get(tag, set()) | {"p"}
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in closes:
                    self.pop_to(k)
                    break
                if self.open[k][0] in _HOLDERS:
                    break
        if tag == "math":
            self.displayed = ("display", "block") in attrs
        if tag in ("br", "mtd") or tag == "math" and self.displayed:
            self.parts.append(" ")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.open.append((tag, tuple(_NAMES.findall(names))))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.in_annotation(tag):
            return
        if tag == "math" and self.displayed:
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.pop_to(k)
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def read_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, in page order; broken markup gives what a browser would show, roughly."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


#: Names that sites give to their parts.
_ARTICLE = ("article", "post", "entry", "story", "content", "text body", "main content", "article body", "post content", "prose")
_OTHER = {
    "nav": ("nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "toc", "pagination", "skip links"),
    "header": ("header", "masthead", "site header", "top bar", "branding", "logo"),
    "footer": ("footer", "site footer", "bottom", "copyright", "legal", "colophon"),
    "aside": ("sidebar", "widget", "related", "recommended", "trending", "popular posts", "aside", "author bio", "tags"),
    "notice": ("cookie", "notice", "consent", "gdpr", "banner", "alert", "popup", "modal", "paywall", "subscribe"),
    "ad": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad"),
    "form": ("form", "search", "login", "newsletter", "signup", "contact form"),
    "comments": ("comments", "comment list", "comment", "discussion", "responses", "replies", "disqus thread"),
    "share": ("share", "social", "share buttons", "follow us"),
}
_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}


def made_page(random: np.random.Generator) -> str:
    """A page of invented words in a random layout; its article's letters are upper case, all others lower case."""
    letters = random.integers(0, 10, (200, 8))
    lexicon = ["".join("aeioulnrst"[c] for c in row[:2 + k % 7]) for k, row in enumerate(letters)]

    def words(low: int, high: int, article: bool) -> str:
        text = " ".join(lexicon[k] for k in random.integers(0, len(lexicon), random.integers(low, high)))
        return (text.upper() if article else text) + random.choice([".", "", ",", "!"], p=[0.7, 0.2, 0.05, 0.05])

    def wrap(tag: str, names: str, inner: str) -> str:
        named = f' {random.choice(["class", "id"])}="{names.replace(" ", random.choice(["-", " ", "_"]))}"' if names else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def other(kind: str) -> str:
        # Without a name, readers' words in a plain section would look just like an article.
        named = kind == "comments" or random.random() < 0.85
        tag = _TAGS.get(kind, "div") if not named or random.random() < 0.5 else "div"
        if kind in ("nav", "share") or kind in ("aside", "footer") and random.random() < 0.5:
            inner = "<ul>" + "".join(f"<li><a href='#'>{words(1, 5, False)}</a></li>" for _ in range(random.integers(2, 9))) + "</ul>"
        elif kind == "comments":
            item = random.choice(["li", "div", "article"])
            inner = "<h3>" + words(1, 4, False) + "</h3>" + "".join(
                wrap(item, "comment" if item == "article" or random.random() < 0.6 else "", f"<b>{words(1, 3, False)}</b><p>{words(4, 60, False)}</p>")
                for _ in range(random.integers(1, 6)))
        elif kind == "form":
            inner = f"<label>{words(1, 5, False)}</label><input><button>{words(1, 3, False)}</button>"
        else:
            inner = random.choice(["{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>"]).replace("{}", words(2, 40, False))
        return wrap(tag, random.choice(_OTHER[kind]) if named or tag == "div" else "", inner)

    def some(kinds: str, chance: float) -> str:
        return "".join(other(k) for k in kinds.split() if random.random() < chance)

    body = f"<h1>{words(3, 12, True)}</h1>"
    if random.random() < 0.2:
        body = f"<header>{body}</header>"
    for _ in range(random.integers(1, 12)):
        kind = random.random()
        if kind < 0.7:
            body += f"<p>{words(1, random.choice([4, 40, 120]), True)}" + random.choice(["</p>", "", f" <a href='#'>{words(1, 4, True)}</a></p>"], p=[0.7, 0.1, 0.2])
        elif kind < 0.8:
            body += f"<h2>{words(2, 8, True)}</h2>"
        elif kind < 0.88:
            body += "<ul>" + "".join(f"<li>{words(2, 20, True)}</li>" for _ in range(random.integers(2, 6))) + "</ul>"
        elif kind < 0.93:
            body += random.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]).replace("{}", words(3, 40, True))
        else:
            body += some("ad aside form notice share", 0.4)
    if random.random() < 0.15:
        body += other("comments")
    tag = random.choice(["article", "div", "section", "main"], p=[0.5, 0.3, 0.1, 0.1])
    page = wrap(tag, random.choice(_ARTICLE) if tag != "article" or random.random() < 0.3 else "", body)
    page += some("share comments aside", 0.3)
    if random.random() < 0.5:
        page = wrap(random.choice(["main", "div"]), random.choice(["", "container", "wrapper", "content", "page"]), page)
    return f"<html><body>{some('notice header nav ad form', 0.5)}{page}{some('comments aside ad form footer notice', 0.5)}</body></html>"
