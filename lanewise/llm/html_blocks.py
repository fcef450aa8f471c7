"""Parse web pages into sequences of leaf text blocks and compute their feature vectors."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm.arrays import counts_to_segment_ids
from lanewise.llm.text import Texts

# HTML elements that delimit a text block.
BLOCK_TAGS = """
    address article aside blockquote body button caption dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header html iframe li main menu nav
    noscript ol option p pre section select summary table td template th tr ul
""".split()
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_WORDS = """
    ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot
    footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply search share side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget
""".split()
ARTICLE_WORDS = "article content entry main post story".split()

# A tag path is encoded as a bitmask of these features.
_PATH_FEATURES = (
    *BLOCK_TAGS,
    "a",
    "svg",
    "hidden",
    "furniture word",
    "article word",
    "page header",
)
PATH_BITS = {name: 1 << index for index, name in enumerate(_PATH_FEATURES)}
ARTICLE_MASK = PATH_BITS["article"] | PATH_BITS["main"] | PATH_BITS["article word"]
WORD_BUCKETS = 32

_TAG_INDEX = {name: index for index, name in enumerate(BLOCK_TAGS)}
_WORD_BITS = {
    **dict.fromkeys(BOILERPLATE_WORDS, PATH_BITS["furniture word"]),
    **dict.fromkeys(ARTICLE_WORDS, PATH_BITS["article word"]),
}
# Every alternative can also terminate at end of input, so malformed HTML never causes backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" describe the surrounding layout rather than the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block tags and its position in the DOM tree.

    ``up`` and ``down`` count the block elements closed and opened since the previous block.
    """

    text: str
    path: int
    tag: int
    up: int
    down: int
    link_share: float


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Parse a page into blocks in document order, decoding entities and collapsing whitespace.

    Comments, scripts, styles, the title and text areas are skipped.
    """
    parser = _BlockParser()
    tokens = _MARKUP.split(html or "")
    parser.text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6))
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return _ignore_wrapper_form(parser.blocks)


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: tag path, tag, hashed bag of words and layout features."""
    strings, paths, tags, ups, downs, link_densities = zip(*blocks)
    texts = Texts.of(pa.array(strings, pa.large_string()))
    words = texts.words()
    buckets = (texts.hashes(words.starts, words.ends) % np.uint64(WORD_BUCKETS)).view(
        np.int64
    )
    flat_indices = counts_to_segment_ids(words.counts) * WORD_BUCKETS + buckets
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    depth_thresholds = np.arange(1, 4)
    features = [
        (np.array(paths)[:, None] >> np.arange(len(PATH_BITS)) & 1).astype(bool),
        np.array(tags)[:, None] == np.arange(len(BLOCK_TAGS)),
        bag_of_words / (words.counts[:, None] + WORD_BUCKETS / 4),
        np.array(ups)[:, None] > depth_thresholds,
        np.array(downs)[:, None] > depth_thresholds,
        np.minimum(np.log(words.counts), 5) / 2 - 1,
        np.array(link_densities),
        np.ones(len(blocks)),
    ]
    return np.column_stack([feature.astype(np.float32) for feature in features])


class _BlockParser:
    """Tracks a page's open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._parts: list[tuple[str, int]] = []
        self._path = 0
        # Stacks of open elements, as (tag, parent path) pairs, and of open block tags.
        self._elements: list[tuple[str, int]] = []
        self._open_blocks = ["html"]
        self._open = Counter()
        self._last_depth = self._lowest_depth = 1

    def text(self, text: str) -> None:
        self._parts.append((text, self._path))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TAG_INDEX:
            self.end_block()
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open_blocks.append(tag)
        elif tag in _VOID_TAGS or tag != "a" and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self.text(" ")
            return
        self._elements.append((tag, self._path))
        self._open[tag] += 1
        self._path |= PATH_BITS.get(tag, 0)
        if attributes and tag not in ("html", "body"):
            self._path |= _attribute_bits(attributes)
        if tag == "header" and not self._open["article"]:
            self._path |= PATH_BITS["page header"]
        elif tag == "main":
            self._path &= ~(PATH_BITS["form"] | PATH_BITS["furniture word"])

    def end(self, tag: str) -> None:
        is_block = tag in _TAG_INDEX
        open_count = self._open[tag]
        if is_block:
            self.end_block()
        while open_count and self._open[tag] == open_count:
            if not is_block and self._elements[-1][0] in _TAG_INDEX:
                break
            self._close()

    def end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        text = " ".join("".join([_decode_entities(part) for part, _ in parts]).split())
        if not text:
            return
        common_path, total_chars, link_chars = -1, 0, 0
        for part, path in parts:
            if part and not part.isspace():
                common_path &= path
                total_chars += len(part)
                link_chars += len(part) if path & PATH_BITS["a"] else 0
        depth = len(self._open_blocks)
        tag = _TAG_INDEX[self._open_blocks[-1]]
        up = self._last_depth - self._lowest_depth
        down = depth - self._lowest_depth
        self.blocks.append(
            Block(text, common_path, tag, up, down, link_chars / total_chars)
        )
        self._last_depth = self._lowest_depth = depth

    def _close(self) -> None:
        tag, self._path = self._elements.pop()
        self._open[tag] -= 1
        if tag in _TAG_INDEX:
            self._open_blocks.pop()
            self._lowest_depth = min(self._lowest_depth, len(self._open_blocks))


def _ignore_wrapper_form(blocks: list[Block]) -> list[Block]:
    """Clear the form bit if a form wraps an entire article page.

    Some frameworks generate such a wrapper, and it does not indicate boilerplate.
    """
    is_wrapped = all(block.path & PATH_BITS["form"] for block in blocks)
    if is_wrapped and any(
        block.path & (ARTICLE_MASK | PATH_BITS["h1"]) for block in blocks
    ):
        return [
            block._replace(path=block.path & ~PATH_BITS["form"]) for block in blocks
        ]
    return blocks


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which is already outside the Unicode range,
    # because Python refuses to parse integers with thousands of digits.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _attribute_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", value)):
                bits |= _WORD_BITS.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            bits |= PATH_BITS["hidden"]
    return bits
