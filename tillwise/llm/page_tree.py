"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag categories, based on the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "search",
}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user |leave a |add a )?"
    r"(comments?|reply|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A block element or a text node (tag "#text"). Counts initially exclude descendants.

    `is_furniture` marks the node as boilerplate. `is_doubtful` is set when the only evidence is a
    modifier class, which may just describe the element's state: class="post comments-open".
    """

    tag: str
    parent: "Node | None" = None
    style: str = ""
    is_furniture: bool = False
    is_doubtful: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Return a page's nodes in document order (pre-order), starting with the body."""
    parser = _Parser()
    # HTMLParser fails on unknown marked sections and on overlong numeric entities.
    html = _OVERLONG_ENTITY.sub("\ufffd", html.replace("<![", "<! ["))
    # The <br> flushes trailing text. Unterminated tags and comments are dropped, as in browsers.
    parser.feed(html + "<br>")
    parser.end_run()
    return parser.nodes


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.block = Node("body")
        self.nodes = [self.block]
        self.open: list[tuple[str, Node, bool]] = []
        self.depths = Counter()
        self.is_muted = False
        self.pieces = []
        self.link_chars = 0
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr") and not self.is_muted:
            self.end_run()
            self.block.tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not any(
            self.depths[name] for name in _SKIPPED_TAGS if self.is_muted
        ):
            while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self.block.tag)
        elif tag == "a":
            self.handle_endtag("a")

        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self.open.append((tag, self.block, self.is_muted))
        self.depths[tag] += 1
        if self.is_muted:
            return
        self.is_muted = is_hidden or tag in _SKIPPED_TAGS
        if tag in _BLOCK_TAGS:
            self.end_run()
            self.block = self._add(
                Node(tag, self.block, attributes.get("class", ""), is_boilerplate)
            )
            self.block.is_doubtful = is_boilerplate and not _is_boilerplate(
                tag, _strip_modifier_classes(attributes)
            )
        elif is_boilerplate and not (self.depths["pre"] or self.depths["code"]):
            self.is_muted = True
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.depths[tag] and closed_tag != tag:
            closed_tag, block, is_muted = self.open[-1]
            if block is not self.block:
                if tag not in _BLOCK_TAGS:
                    return
                self.end_run()
            self.open.pop()
            self.depths[closed_tag] -= 1
            self.block, self.is_muted = block, is_muted

    def handle_data(self, data: str) -> None:
        if not self.is_muted:
            self.pieces.append(data)
            if self.depths["a"]:
                self.link_chars += len(data.strip())

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self.pieces).split()):
            text_node = self._add(Node("#text", self.block, text=text, chars=len(text)))
            text_node.link_chars = min(self.link_chars, len(text))
            text_node.links = text_node.tags = max(self.links, self.link_chars > 0)
            if _is_comments_heading(self.block, text):
                self.block.parent.is_furniture, self.block.parent.is_doubtful = (
                    True,
                    False,
                )
        self.pieces, self.link_chars, self.links = [], 0, 0

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("aria-hidden") == "true":
        return True
    if not attributes:
        return False
    # Ignore heading ids: they are anchors derived from the text and do not indicate a role.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = _STATE_CLASS.sub("", " ".join(attributes.get(key, "") for key in keys))
    return any(word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD.findall(names))


def _strip_modifier_classes(attributes: dict[str, str]) -> dict[str, str]:
    """Return the attributes with any hyphenated classes after the first class removed."""
    classes = attributes.get("class", "").split()
    unhyphenated = [name for name in classes[1:] if "-" not in name]
    return attributes | {"class": " ".join(classes[:1] + unhyphenated)}


def _is_comments_heading(block: Node, text: str) -> bool:
    """Return whether the block is the opening heading of a comment section."""
    if (
        block.tag not in HEADING_TAGS
        or block.tag == "h1"
        or block.parent.tag not in ("div", "section")
    ):
        return False
    return block.parent.children[0] is block and bool(_COMMENTS_HEADING.fullmatch(text))
