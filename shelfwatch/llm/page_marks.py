"""Detect likely boilerplate from an HTML element's tag, role, classes and id."""

import re
from enum import Enum, auto
from functools import lru_cache


class BoilerplateHint(Enum):
    """The reason an element may be boilerplate. A hint only affects the weight of paths through the element."""

    LANDMARK = auto()
    """HTML semantics identify the element as non-article content, such as ``nav`` or ``footer``."""
    MASTHEAD = auto()
    """A header, treated as the site header unless it turns out to belong to the article."""
    NAMED = auto()
    """A class or id contains a boilerplate keyword."""
    DOUBTFUL = auto()
    """An ambiguous element that could wrap the whole article, such as a form or a "content-sidebar-wrap"."""


# Tags and class, id or role keywords that indicate non-article content.
_LANDMARK_TAGS = frozenset("nav aside footer dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager footer contentinfo copyright
    sidebar aside complementary related recommended share sharing social ad ads advert adverts advertisement
    advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal dialog newsletter
    subscribe signup login search comment comments reply replies discussion""".split()
)
_MASTHEAD_WORDS = frozenset("header masthead topbar".split())
# Keywords for articles, possible article wrappers and generic layout elements.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_WRAPPER_WORDS = _ARTICLE_WORDS | {"content", "layout"}
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box container form inner left links list main page panel posts primary right
    secondary section site slot thread top widget wrap wrapper""".split()
)
# Classes such as "has-sidebar" and "tag-social" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_CAMEL_CASE = re.compile(r"(?<![A-Za-z])[A-Za-z][a-z]++(?:[A-Z][a-z]++)++(?![A-Z])")
# Headings that start a comments section, in English, French, German and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|commentaires?|kommentare|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ responses?|leave a (?:comment|reply)",
    re.I,
)


@lru_cache(maxsize=4096)
def label_words(labels: str) -> frozenset[str]:
    """Tokenize class names or an id into lowercase words, ignoring descriptive classes."""
    hyphenated = _CAMEL_CASE.sub(
        lambda match: re.sub("(?<=[a-z])(?=[A-Z])", "-", match[0]), labels
    ).lower()
    return frozenset(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", hyphenated)))


@lru_cache(maxsize=4096)
def mark_of(tag: str, role: str, labels: str) -> BoilerplateHint | None:
    """Return the boilerplate hint for an element's tag, declared role and labels, or None if none applies."""
    words = label_words(labels)
    if tag in _LANDMARK_TAGS or role in _BOILERPLATE_WORDS:
        return BoilerplateHint.LANDMARK
    if words & _BOILERPLATE_WORDS:
        return (
            BoilerplateHint.DOUBTFUL
            if words & _WRAPPER_WORDS
            else BoilerplateHint.NAMED
        )
    if (tag == "header" or words & _MASTHEAD_WORDS) and not words & _ARTICLE_WORDS:
        return BoilerplateHint.MASTHEAD
    return BoilerplateHint.DOUBTFUL if "form" in (tag, role) else None


def is_topic_id(element_id: str) -> bool:
    """Return whether an id has a word unrelated to page layout: true for "binary-search", false for "search-box"."""
    return bool(
        label_words(element_id)
        - _BOILERPLATE_WORDS
        - _MASTHEAD_WORDS
        - _WRAPPER_WORDS
        - _LAYOUT_WORDS
    )
