"""Parse HTML pages into text blocks (DOM leaves) and build a feature vector from each block's tag path and words."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import offsets_to_group_ids
from millrace.llm.words import ALPHANUMERIC, Words

# Page region roles, mapped to the keywords that identify them in a tag name, class, id or ARIA role.
ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending",
    "notice": "dialog alertdialog notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle promo promotion sponsor sponsored",
    "form": "form button select newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion disqus feedback",
    "sharing": "share sharing social tags",
    "article": "article post entry story",
    "main": "main content",
}
CONTENT_ROLES = ("article", "main")

# Elements that start a new block, void elements, and elements skipped because they contain no readable text.
_BLOCK_TAGS = tuple(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = "audio canvas iframe noscript object script style svg template textarea title video".split()
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "option": ("option",)}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MODIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric character references that could exceed Python's integer string conversion limit.
# Eight significant digits already exceed the maximum code point.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")
_SPACE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")

_NAME_BUCKETS = 16
_WORD_BUCKETS = 32
_N_MEASURES = 11
_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ROLE_BIT = {role: 1 << index for index, role in enumerate(ROLE_WORDS)}
_TAG_BIT = {tag: 1 << index for index, tag in enumerate(_BLOCK_TAGS, len(_ROLE_BIT))}
_FLAG_BYTES = (len(_ROLE_BIT) + len(_TAG_BIT) + _NAME_BUCKETS + 7) // 8
_BOILERPLATE_MASK = sum(
    bit for role, bit in _ROLE_BIT.items() if role not in CONTENT_ROLES
)

N_FEATURES = 3 * 8 * _FLAG_BYTES + _WORD_BUCKETS + _N_MEASURES


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that contains text blocks.

    ``marks`` is a bitmask of its tag and its class, id and role words. ``path`` also includes its ancestors' bits.
    ``roles`` holds its role bits, or those of the nearest ancestor with a role if it has none.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    marks: int = 0
    path: int = 0
    roles: int = 0
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A text block. ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one."""

    text: str
    element: Element
    link_share: float
    shared_depth: int

    def lies_in(self, role: str) -> bool:
        return bool(self.element.path & _ROLE_BIT[role])


def parse(markup: str | None) -> list[Block]:
    """Return visible blocks in document order, decoding entities and collapsing whitespace. Tolerates malformed HTML."""
    parser, position = _PageParser(), 0
    markup = markup or ""
    while match := _MARKUP.search(markup, position):
        parser.add(markup[position : match.start()])
        position, (is_end, tag, attributes) = match.end(), match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end:
            parser.close(tag)
        elif tag not in _END_TAG_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(markup, position).end()
    parser.add(markup[position:])
    parser.end_block()
    return parser.blocks


def features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block: path, element and nearest-role flags, hashed words, and numeric features."""
    blocks = [block for page in pages for block in page]
    flags = (
        bits
        for block in blocks
        for bits in (block.element.path, block.element.marks, block.element.roles)
    )
    packed = np.frombuffer(
        b"".join(bits.to_bytes(_FLAG_BYTES) for bits in flags), np.uint8
    )
    words = Words.of(
        pa.array([block.text for block in blocks], pa.large_string()),
        ALPHANUMERIC,
        lower=True,
    )
    bucket_ids = offsets_to_group_ids(words.bounds) * _WORD_BUCKETS + (
        words.hashes() % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    counts = np.bincount(bucket_ids, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    numeric = np.array(
        [row for page in pages for row in _compute_numeric_features(page)]
    ).reshape(-1, _N_MEASURES - 1)
    parts = [
        np.unpackbits(packed).reshape(-1, 24 * _FLAG_BYTES),
        counts / (words.counts[:, None] + 8),
        numeric,
    ]
    return np.column_stack(
        [
            part.astype(np.float32)
            for part in (*parts, np.log1p(words.counts).clip(0, 5) / 2)
        ]
    )


def _compute_numeric_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    non_link_chars = Counter()
    for block in page:
        non_link_chars[block.element.parent] += len(block.text) * (1 - block.link_share)
    total_chars = sum(non_link_chars.values()) or 1
    max_chars = max(non_link_chars.values(), default=0) or 1
    return [
        (
            block.link_share,
            block.text[-1] in ".!?。",
            bool(block.element.path & _BOILERPLATE_MASK),
            bool(block.element.roles & _BOILERPLATE_MASK),
            non_link_chars[block.element.parent] / total_chars,
            non_link_chars[block.element.parent] / max_chars,
            min(block.element.depth - block.shared_depth, 4) / 2,
            min(previous.element.depth - block.shared_depth, 4) / 2,
            block.element.parent is previous.element.parent,
            index / len(page),
        )
        for index, (previous, block) in enumerate(zip([*page[:1], *page], page))
    ]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return the bitmask for an element's tag and its class, id and role words, and whether the element is hidden."""
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }
    # Ignore names on <html> and <body>, as their classes describe the whole page (e.g. "sidebar-left").
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    flags = _TAG_BIT.get(tag, 0) | _ROLE_BIT.get(_ROLE_BY_WORD.get(tag), 0)
    for word in map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names))):
        bucket = (
            len(_ROLE_BIT) + len(_TAG_BIT) + zlib.crc32(word.encode()) % _NAME_BUCKETS
        )
        flags |= _ROLE_BIT.get(_ROLE_BY_WORD.get(word), 1 << bucket)
    return flags, "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))


class _PageParser:
    """Builds text blocks while tracking a stack of open tags, each paired with its enclosing ``Element``."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", Element(""))]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._shared_depth = 0

    def add(self, text: str) -> None:
        if text and not self._open[-1][1].hidden:
            text = html.unescape(
                _LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text
            )
            self._parts.append(text)
            self._link_chars += len(text) if self._n_open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_BIT:
            self.end_block()
            while (
                (inner_tag := self._open[-1][1].tag) == "p"
                and tag != "button"
                or inner_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(inner_tag)
        if tag in _VOID_TAGS:
            self.add(" " if tag == "br" else "")
            return
        element, (flags, hidden) = self._open[-1][1], _classify_element(tag, attributes)
        # Inside <pre> or <code>, classes such as "comment" indicate syntax highlighting rather than boilerplate.
        if (
            tag in _TAG_BIT
            or hidden
            or (
                flags & _BOILERPLATE_MASK
                and not self._n_open["pre"] + self._n_open["code"]
            )
        ):
            self.end_block()
            roles = flags & ((1 << len(_ROLE_BIT)) - 1) or element.roles
            hidden = hidden or element.hidden
            element = Element(
                tag,
                element,
                element.depth + 1,
                flags,
                element.path | flags,
                roles,
                hidden,
            )
        self._open.append((tag, element))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _TAG_BIT:
            self.end_block()
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining, 0):
            inner_tag, element = self._open[-1]
            if element is not self._open[-2][1]:
                # An inline end tag doesn't close a block-level element opened inside it, except for <p>.
                if tag not in _TAG_BIT and inner_tag in _TAG_BIT and inner_tag != "p":
                    return
                self.end_block()
                self._shared_depth = min(self._shared_depth, element.depth - 1)
            self._open.pop()
            self._n_open[inner_tag] -= 1

    def end_block(self) -> None:
        if not self._parts:
            return
        raw = "".join(self._parts)
        element = self._open[-1][1]
        if raw and not raw.isspace():
            text = _SPACE.sub(" ", raw) if "  " in raw or not raw.isprintable() else raw
            self.blocks.append(
                Block(
                    text.strip(" "),
                    element,
                    self._link_chars / len(raw),
                    self._shared_depth,
                )
            )
            self._shared_depth = element.depth
        self._parts, self._link_chars = [], 0
