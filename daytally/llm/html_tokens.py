"""Tokenize an HTML page into the tags and text runs that main text extraction scores."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

WORD = "word"
LINK_WORD = "link word"
FURNITURE = "furniture"

# Block-level elements. They also implicitly close an open paragraph.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
# Elements with no end tag, and elements implicitly closed by the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Tags, and keywords in a class, id or role attribute, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav noscript select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar" or "tag-social" do not mean that the element itself is boilerplate.
_LAYOUT_NAMES = frozenset("category has layout no tag with without".split())
_ARTICLE_TAGS = ("article", "main")
_MAX_CLASS_LENGTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag, an entire boilerplate element, or the text run between two tags.

    Attributes:
        feature: A tag such as ``<p>``, ``FURNITURE`` (boilerplate), ``LINK_WORD``, or ``WORD``
            followed by the nearest enclosing block's class, which helps identify site templates.
        count: Number of words in a text run; 1 for other tokens.
        text: Unescaped content of a text run.
        block: ID shared by the tokens of one paragraph, heading, cell or line.
        is_marked: Whether the token is inside an ``article`` or ``main`` element.
    """

    feature: str
    count: int
    text: str
    block: int
    is_marked: bool


def tokens(page: str) -> Iterator[Token]:
    """Tokenize a page in one pass, tolerating unmatched tags and skipping scripts and styles."""
    stack = _OpenElementStack()
    block_id = position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        yield from stack.words(page[position : match.start()], block_id)
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        was_in_boilerplate = stack.in_furniture
        was_in_article = stack.in_article
        if is_end_tag:
            stack.close(tag)
        else:
            stack.open(tag, attributes)
        if was_in_boilerplate and stack.in_furniture:
            continue
        block_id += tag in _BLOCK_TAGS or tag == "br"
        if not (was_in_boilerplate and is_end_tag and tag not in _ARTICLE_TAGS):
            feature = FURNITURE if stack.in_furniture else f"<{tag}>"
            yield Token(feature, 1, "", block_id, was_in_article and stack.in_article)
    yield from stack.words(page[position:], block_id)


class _OpenElementStack:
    def __init__(self):
        self._names: list[str] = []
        self._word_features = [WORD]
        self._counts: Counter[str] = Counter()
        self._furniture_depth: int | None = None

    @property
    def in_furniture(self) -> bool:
        return self._furniture_depth is not None

    @property
    def in_article(self) -> bool:
        return any(map(self._counts.get, _ARTICLE_TAGS))

    def words(self, raw_text: str, block_id: int) -> Iterator[Token]:
        if raw_text and not self.in_furniture:
            text = html.unescape(raw_text)
            feature = LINK_WORD if self._counts["a"] else self._word_features[-1]
            yield Token(feature, len(text.split()), text, block_id, self.in_article)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._names[-1:] == [tag]):
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        # An unclosed menu or a page-wide form must not cause the article to be treated as boilerplate.
        if tag in _ARTICLE_TAGS and self.in_furniture:
            if tag == "main" or self._names[self._furniture_depth] in (
                "form",
                "header",
                "nav",
            ):
                self._furniture_depth = None
        parsed_attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if not self.in_furniture and self._is_furniture(tag, parsed_attrs):
            self._furniture_depth = len(self._names)
        block_class = (
            tag in _BLOCK_TAGS and parsed_attrs.get("class", "")[:_MAX_CLASS_LENGTH]
        )
        self._word_features.append(
            f"{WORD} {block_class}" if block_class else self._word_features[-1]
        )
        self._names.append(tag)
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        open_count = self._counts[tag]
        while open_count and self._counts[tag] == open_count:
            self._counts[self._names.pop()] -= 1
            self._word_features.pop()
        if self.in_furniture and len(self._names) <= self._furniture_depth:
            self._furniture_depth = None

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return True
        indicators = {tag} & _BOILERPLATE_TAGS
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
            if not parts & _LAYOUT_NAMES:
                indicators |= parts & _BOILERPLATE_NAMES
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(indicators - {"header"} if self._counts["article"] else indicators)
