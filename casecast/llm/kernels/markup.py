"""Extract lines of text from HTML, with blank lines marking layout boundaries."""

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

# Unclosed comments, tags and raw elements run to the end of the page, as they do in a browser.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
      (?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section table td".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# ARIA roles and class/id tokens that commonly mark the boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class that starts with one of these describes the content or the layout, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())
_MAX_LINK_DENSITY = 0.5


@dataclass(slots=True)
class _Element:
    tag: str = ""
    furniture: bool = False
    link: bool = False
    in_main: bool = False
    in_article: bool = False


def extract_text_lines(page: str) -> list[str]:
    """Return one line per text block, with HTML entities decoded and whitespace collapsed.

    Blank lines represent container boundaries, link lists, and elements whose tag, role, class
    or id marks them as boilerplate. If the page has a non-empty article or main element, all
    other lines are blanked and no blank lines are inserted within that element.
    """
    parser = _HtmlTextParser()
    for token in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text:
            parser.add_text(text)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_line()
    max_priority = max((priority for line, priority in parser.lines if line), default=0)
    return [line if priority == max_priority else "" for line, priority in parser.lines]


class _HtmlTextParser:
    """Track the stack of open elements and collect text lines with their content priority."""

    def __init__(self):
        self.lines: list[tuple[str, int]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._parts.append(text)
            self._linked += element.link * len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = self._border(tag)
        if is_block and tag != "br" and self._open_tags["p"]:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        values = {
            name.lower(): "".join(rest)
            for name, *rest in _ATTRIBUTE.findall(attributes)
        }
        is_main = tag == "main" or values.get("role") == "main"
        if is_main or tag == "h1":
            self._pardon_wrappers(everything=is_main or self._open[-1].in_article)
        parent = self._open[-1]
        is_boilerplate = parent.furniture or (
            not is_main and _is_boilerplate(tag, values, parent)
        )
        in_link = parent.link or (tag == "a" and "href" in values)
        in_article = parent.in_article or tag == "article"
        self._open.append(
            _Element(
                tag, is_boilerplate, in_link, parent.in_main or is_main, in_article
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._border(tag)
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def end_line(self) -> None:
        if line := " ".join("".join(self._parts).split()):
            priority = self._standing()
            is_link_list = not priority and self._linked > _MAX_LINK_DENSITY * len(line)
            self.lines.append(("" if is_link_list else line, priority))
        self._parts, self._linked = [], 0

    def _standing(self) -> int:
        return 2 * self._open[-1].in_article + self._open[-1].in_main

    def _border(self, tag: str) -> bool:
        if tag not in _LINE_BREAK_TAGS and tag not in _CONTAINER_TAGS:
            return False
        if self._parts:
            self.end_line()
        if tag in _CONTAINER_TAGS and not self._standing():
            self.lines.append(("", 0))
        return True

    def _pardon_wrappers(self, everything: bool) -> None:
        """Clear the boilerplate flag on ancestors of the main element or the article's title.

        Also clear it on a form enclosing any title, as some sites wrap the whole page in a form.
        """
        start = len(self._open)
        while self._open[start - 1].furniture and (
            everything or self._open_tags["form"]
        ):
            start -= 1
        if start < len(self._open) and (everything or self._open[start].tag == "form"):
            self._open[start:] = [
                replace(element, furniture=False) for element in self._open[start:]
            ]


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    if tag in ("html", "body"):
        return False
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    tokens = {"header"} if tag == "header" else set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        name_tokens = [part.lower() for part in _NAME_PART.findall(name)]
        if name_tokens and name_tokens[0] not in _QUALIFIERS:
            tokens.update(name_tokens)
    return (
        not tokens.isdisjoint(_BOILERPLATE_NAMES)
        or ("header" in tokens and not parent.in_article)
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
