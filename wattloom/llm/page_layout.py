"""Tokenize a page for template detection and select the template slot containing its article."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import xxhash

from wattloom.llm.markup import Element, parse_page

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog foot footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies search share
    sharing side sidebar social sponsor sponsored subscribe topbar widget""".split()
)
# Words for the shape, position or parts of boilerplate, as in "ad-slot". Others may name a topic.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box btn button buttons col column container content count
    form global icon icons inline inner item items label left link links list main mobile outer page
    panel post posts primary right secondary section signup site slot sticky stories text title
    tools top unit wrap wrapper""".split()
)
# These elements are treated as menus, regardless of name, above this link density.
_LIST_TAGS = frozenset("div ol section table ul".split())
_MENU_LINK_SHARE = 0.8
# A container of links plus a single label line of at most this length is also a menu.
_BOX_TAGS = frozenset({"div", "section"})
_LABEL_CHARS = 50
# Elements that occur within body text and so never contain a whole article.
_FLOW_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split())
_HEADINGS = frozenset("h1 h2 h3".split())
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(?: (?:(?:\d+|no|reader(?:s['’]?)?|user|your)\s)? comments
          | (?:\d+\s)? (?:(?:leser)?kommentare|commentaires|comentarios)
          | (?:\d+|one|leave\sa) \s (?:comment|reply|replies|responses?)
        ) (?:\s?\(\d+\))? :?""",
    re.VERBOSE | re.IGNORECASE,
)
# Modifier classes, which describe an element's contents or category rather than its purpose.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+")

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Per-character weights for scoring a slot, based on where the text appears.
_TEMPLATE_TEXT_WEIGHT = 0.01
_RECORD_WEIGHT = 0.1
_HEADLINE_WEIGHT = 3.0
_MAIN_WEIGHT = 100.0
_ARTICLE_WEIGHT = 1e7
# Weight of the host average, relative to the current page, in a slot's score.
_HOST_WEIGHT = 0.75
# Descend into a child with at least the dominant share of its parent's weight, unless the parent's
# own paragraphs reach the paragraph share.
_DOMINANT_SHARE, _PARAGRAPH_SHARE = 0.6, 0.1
# Among repeated siblings (e.g. layout table rows), descend into one with a story and this share.
_SINGLE_ARTICLE_SHARE = 0.98
# With fewer pages than this, articles may share a line by chance.
_MIN_EVIDENCE_PAGES = 5
# Text found on less than this share of the pages with its element is duplicated article content.
_TEMPLATE_TEXT_SHARE = 0.4


class TokenStats(NamedTuple):
    """A template token's page count and, for element tokens, the mean prose length."""

    pages: int
    mean_prose: float


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", text))]


def _attribute_words(attributes: Mapping[str, str], *names: str) -> list[str]:
    if not attributes:
        return []
    return _split_words(" ".join(attributes.get(name, "") for name in names))


def _boilerplate_names(attributes: Mapping[str, str]) -> list[set[str]]:
    """Return the non-layout words of each class, id and role containing a boilerplate keyword."""
    if not attributes:
        return []
    text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    word_sets = [set(_split_words(name)) - _LAYOUT_WORDS for name in text.split()]
    return [words for words in word_sets if words & _BOILERPLATE_WORDS]


def _is_marked_boilerplate(attributes: Mapping[str, str]) -> bool:
    """Return whether an element is hidden or has an unambiguous boilerplate class, id or role."""
    if attributes.keys().isdisjoint(("class", "id", "role", "style", "hidden")):
        return False
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    return bool(is_hidden) or any(
        map(_BOILERPLATE_WORDS.issuperset, _boilerplate_names(attributes))
    )


def _is_article(element: Element) -> bool:
    attributes = element.attributes
    is_body = attributes.get("itemprop") == "articleBody"
    return is_body or "article" in (element.tag, attributes.get("role"))


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _hash_token(value: str, parent_token: int) -> int:
    return xxhash.xxh3_64_intdigest(value, parent_token) >> 1


def _is_template_text(
    token: int, container: int, template: Mapping[int, TokenStats]
) -> bool:
    """Return whether a token is template text, based on its share of pages with the container."""
    if token not in template:
        return False
    return (
        container not in template
        or template[token].pages >= _TEMPLATE_TEXT_SHARE * template[container].pages
    )


class PageLayout:
    """A page tokenized into element starts, element ends and text blocks.

    Each token includes its DOM path, so the same tag or text at another path is a different token.
    "Prose" is the number of characters outside links, boilerplate and suspected boilerplate. An
    element is a suspect if a boilerplate keyword is only part of its name, which is ambiguous:
    compare "ad-acme" and "side-effects".
    """

    def __init__(self, html: str):
        page = parse_page(html, _is_marked_boilerplate)
        self._elements = page.elements
        self._blocks = page.blocks
        self._roles = self._element_tokens()
        self._texts = [
            _hash_token(f">{b.text}", self._roles[b.element]) for b in page.blocks
        ]
        title = page.title or ""
        tags = [page.elements[block.element].tag for block in page.blocks]
        self._is_title = [
            tag in _HEADINGS
            and 3 * len(block.text) > len(title)
            and block.text in title
            for tag, block in zip(tags, page.blocks)
        ]
        self._is_headline = [
            tag == "h1" or is_title for tag, is_title in zip(tags, self._is_title)
        ]
        self._emphasis, self._suspects = self._weights_and_suspects(title)
        in_suspect = self._within(self._suspects)
        self._prose = [
            (
                len(block.text) - block.link_chars
                if self._emphasis[block.element] and not in_suspect[block.element]
                else 0
            )
            for block in page.blocks
        ]

    def _element_tokens(self) -> list[int]:
        """Compute each element's token, ignoring digits in names as they often vary across pages.

        Unnamed sibling containers are disambiguated by position, as are siblings whose first
        classes differ only in digits, such as ``col1`` and ``col2``.
        """
        tokens = [0]
        unnamed_counts = Counter()
        class_variants = defaultdict(dict)
        for tag, attributes, parent in self._elements[1:]:
            if names := _attribute_words(attributes, "class")[:3]:
                variants = class_variants[parent, tag, *names]
                names.append(
                    variants.setdefault(attributes["class"].split()[0], len(variants))
                )
            names = names or _attribute_words(attributes, "id")
            if not names and tag in ("div", "td"):
                unnamed_counts[parent] += 1
                names = [unnamed_counts[parent]]
            tokens.append(_hash_token(f"{tag}{names}", tokens[parent]))
        return tokens

    def _subtotals(self, block_values: list[float]) -> list[float]:
        """Sum per-block values over each element's subtree."""
        totals = [0] * len(self._elements)
        for block, value in zip(self._blocks, block_values):
            totals[block.element] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _within(self, roots: set[int]) -> list[bool]:
        """Return a per-element mask selecting ``roots`` and their descendants."""
        mask = [0 in roots]
        for index, element in enumerate(self._elements[1:], 1):
            mask.append(index in roots or mask[element.parent])
        return mask

    def _named_after_topics(self, candidates: set[int]) -> set[int]:
        """Return candidates that are article sections or whose name appears in their heading."""
        if not candidates:
            return set()
        articles = {
            index
            for index, element in enumerate(self._elements)
            if _is_article(element)
        }
        heading_words = defaultdict(set)
        for block, is_headline in zip(self._blocks, self._is_headline):
            tag, _, parent = self._elements[block.element]
            if is_headline:
                articles.add(parent)
            elif tag in _SUBHEADINGS:
                heading_words[parent].update(_split_words(block.text))
        in_article = self._within(articles)

        def is_topical(index: int) -> bool:
            tag, attributes, parent = self._elements[index]
            in_heading = all(
                map(heading_words[index].issuperset, _boilerplate_names(attributes))
            )
            return in_heading or (tag == "section" and in_article[parent])

        return set(filter(is_topical, candidates))

    def _announced_comments(self) -> set[int]:
        """Return comment headings and their siblings up to the next same-or-higher heading."""
        headings = {
            block.element
            for block, is_title in zip(self._blocks, self._is_title)
            if self._elements[block.element].tag in _SUBHEADINGS
            and not is_title
            and _COMMENTS_HEADING.fullmatch(block.text)
        }
        comments, open_heading_tags = set(), {}
        for index in range(
            min(headings, default=len(self._elements)), len(self._elements)
        ):
            tag, _, parent = self._elements[index]
            if index in headings:
                open_heading_tags.setdefault(parent, tag)
            elif tag in ("h1", *_SUBHEADINGS) and tag <= open_heading_tags.get(
                parent, ""
            ):
                del open_heading_tags[parent]
            if parent in open_heading_tags:
                comments.add(index)
        return comments

    def _weights_and_suspects(self, title: str) -> tuple[list[float], set[int]]:
        """Compute element weights and find suspected boilerplate using only this page.

        Boilerplate has weight 0, and content marked as main or article has a weight above 1.

        An element with a headline and most of the page's text is a page wrapper regardless of its
        name. So is one with body text under the page title, or a form around marked content.
        Repeated multi-block containers without a headline are records (teasers or comments), as are
        such list items when the list's parent has no headline. Within a header, only headings that
        are inside marked content or repeat the page title are kept.
        """
        chars = self._subtotals([len(block.text) for block in self._blocks])
        link_chars = self._subtotals([block.link_chars for block in self._blocks])
        block_counts, headlines = map(
            self._subtotals, ([1] * len(self._blocks), self._is_headline)
        )
        title_chars = self._subtotals(
            [len(b.text) * t for b, t in zip(self._blocks, self._is_title)]
        )
        link_blocks = self._subtotals(
            [b.link_chars == len(b.text) for b in self._blocks]
        )
        token_counts = Counter(self._roles)
        comments = self._announced_comments()
        has_content = [
            _is_main(element) or _is_article(element) for element in self._elements
        ]
        for index in range(len(self._elements) - 1, 0, -1):
            has_content[self._elements[index].parent] |= has_content[index]

        def is_menu(index: int, tag: str) -> bool:
            if link_chars[index] > _MENU_LINK_SHARE * chars[index]:
                return tag in _LIST_TAGS
            is_short = chars[index] - link_chars[index] <= _LABEL_CHARS
            return (
                tag in _BOX_TAGS
                and is_short
                and 1 < link_blocks[index] == block_counts[index] - 1
            )

        def is_wrapper(index: int, element: Element) -> bool:
            if _is_main(element) or (headlines[index] and 2 * chars[index] > chars[0]):
                return True
            return 0 < 3 * title_chars[index] < chars[index] - 2 * link_chars[index]

        def is_boilerplate(index: int, element: Element) -> bool:
            if element.tag in _BOILERPLATE_TAGS and element.tag != "form":
                return True
            if is_wrapper(index, element):
                return False
            if index in comments:
                return True
            if element.tag == "form":
                return not has_content[index]
            if (
                is_menu(index, element.tag)
                and not headlines[index]
                and not has_content[index]
            ):
                return True
            return _is_marked_boilerplate(element.attributes)

        def compute_weight(index: int, element: Element, parent_weight: float) -> float:
            if not parent_weight or is_boilerplate(index, element):
                return 0.0
            is_record = token_counts[self._roles[index]] > 1 and not headlines[index]
            is_item = (
                element.tag == "li"
                and not headlines[self._elements[element.parent].parent]
            )
            if (
                is_record
                and (is_item or element.tag in ("article", "div"))
                and block_counts[index] > 1
            ):
                return parent_weight * _RECORD_WEIGHT
            if has_content[index] and _is_article(element) and not is_record:
                return _ARTICLE_WEIGHT
            return (
                max(parent_weight, _MAIN_WEIGHT)
                if has_content[index] and _is_main(element)
                else parent_weight
            )

        weights, in_header = [1.0], [False]
        for index, element in enumerate(self._elements[1:], 1):
            tag, attributes, parent = element
            weights.append(compute_weight(index, element, weights[parent]))
            is_header = tag == "header" or "header" in _attribute_words(
                attributes, "class", "id"
            )
            in_header.append(
                in_header[parent] or (is_header and not has_content[index])
            )
        title_elements = {
            block.element for block in self._blocks if title.startswith(block.text)
        }
        for index, element in enumerate(self._elements):
            is_title = index in title_elements or title_chars[index]
            is_heading = element.tag in _HEADINGS and (weights[index] > 1 or is_title)
            if in_header[index] and not is_heading:
                weights[index] = 0.0
        candidates = {
            index
            for index, element in enumerate(self._elements)
            if _boilerplate_names(element.attributes)
            and not (is_wrapper(index, element) or is_boilerplate(index, element))
        }
        return weights, candidates - self._named_after_topics(candidates)

    def tokens(self) -> Iterator[int]:
        """Yield tokens in document order. An end token is the bitwise NOT of its start token."""
        stack, next_index = [], 0

        def close_until(element: int) -> Iterator[int]:
            while stack and stack[-1] != element:
                yield ~self._roles[stack.pop()]

        positions = [(block.elements_before, block.element) for block in self._blocks]
        for (stop, element), token in zip(
            [*positions, (len(self._roles), -1)], [*self._texts, None]
        ):
            for index in range(next_index, stop):
                yield from close_until(self._elements[index].parent)
                stack.append(index)
                yield self._roles[index]
            next_index = stop
            yield from close_until(element)
            if token is not None:
                yield token

    def prose_by_token(self) -> dict[int, int]:
        """Return the maximum prose length among the elements sharing each start token."""
        max_prose = {}
        for token, prose in zip(self._roles, self._subtotals(self._prose)):
            max_prose[token] = max(max_prose.get(token, 0), prose)
        return max_prose

    def _article_slot(
        self,
        template: Mapping[int, TokenStats],
        is_static: list[bool],
        static_prose: list[float],
    ) -> int:
        """Descend the tree to the element containing the page's non-template text.

        A template slot is scored by a weighted geometric mean of its non-template text on this page
        and on the host's average page, so a short article outranks a long ad. Containers with the
        same structure under a headline are sections of one article, but an article never spans
        table columns.
        """
        discounted = [
            prose * (_TEMPLATE_TEXT_WEIGHT if static else 1)
            for prose, static in zip(self._prose, is_static)
        ]
        weighted = [
            prose * self._emphasis[b.element]
            for prose, b in zip(discounted, self._blocks)
        ]
        headline_only = [
            prose * is_headline
            for prose, is_headline in zip(discounted, self._is_headline)
        ]
        prose, weights, headline_prose = map(
            self._subtotals, (discounted, weighted, headline_only)
        )

        def has_headline_and_body(index: int) -> bool:
            return 1 <= headline_prose[index] < prose[index] / 2

        def score_slot(index: int) -> float:
            page_score = weights[index] * (
                _HEADLINE_WEIGHT if has_headline_and_body(index) else 1
            )
            if (stats := template.get(self._roles[index])) is None:
                return page_score
            host_mean = max(
                stats.mean_prose - (1 - _TEMPLATE_TEXT_WEIGHT) * static_prose[index], 1
            )
            return page_score * (host_mean / prose[index]) ** _HOST_WEIGHT

        children = defaultdict(list)
        for index, element in enumerate(self._elements):
            if weights[index]:
                children[element.parent].append(index)

        def get_signature(index: int) -> tuple:
            tag, attributes, _ = self._elements[index]
            return (
                tag,
                attributes,
                {self._elements[child].tag for child in children[index]},
            )

        def is_section(index: int, siblings: list[int]) -> bool:
            heading, *others = siblings
            if (
                self._elements[heading].tag not in _HEADINGS
                or headline_prose[heading] < 1
            ):
                return False
            signature = get_signature(index)
            return (
                sum(
                    get_signature(i) == signature and not static_prose[i]
                    for i in others
                )
                > 1
            )

        slot = 0
        while children[slot] and not _is_article(self._elements[slot]):
            article_candidates = list(filter(has_headline_and_body, children[slot]))
            if self._elements[slot].tag == "tr" and len(article_candidates) == 1:
                slot = article_candidates[0]
                continue
            token_counts = Counter(self._roles[child] for child in children[slot])
            scores = {
                child: (
                    score_slot(child)
                    if token_counts[self._roles[child]] == 1
                    else weights[child]
                )
                for child in children[slot]
            }
            direct_text_weight = weights[slot] - sum(weights[child] for child in scores)
            best = max(scores, key=scores.get)
            element = self._elements[best]
            is_repeated = token_counts[self._roles[best]] > 1 and not _is_article(
                element
            )
            total = sum(scores.values()) + direct_text_weight
            if (
                has_headline_and_body(best)
                and scores[best] >= _SINGLE_ARTICLE_SHARE * total
            ):
                is_repeated = False
            paragraph_score = sum(
                scores[i] for i in scores if self._elements[i].tag == "p"
            )
            is_dominant = scores[best] >= _DOMINANT_SHARE * total
            has_own_text = (
                paragraph_score >= _PARAGRAPH_SHARE * total and headline_prose[best] < 1
            )
            if (
                element.tag in _FLOW_TAGS
                or is_repeated
                or has_own_text
                or not is_dominant
            ):
                break
            if is_section(best, children[slot]) and not has_headline_and_body(best):
                break
            slot = best
        while self._elements[slot].tag in ("table", "tbody", "tr"):
            slot = self._elements[slot].parent
        return slot

    def main_text(self, template: Mapping[int, TokenStats]) -> str:
        """Extract the article slot's text, excluding boilerplate and static template text.

        If template text makes up most of the slot, the host's pages are treated as duplicates of
        one article and the text is kept. A headline just before the slot is included. Suspected
        boilerplate inside the slot is also included, unless that element is part of the template.
        """
        containers = [self._roles[block.element] for block in self._blocks]
        is_static = [
            _is_template_text(token, container, template)
            for token, container in zip(self._texts, containers)
        ]
        static_prose = self._subtotals(
            [prose * static for prose, static in zip(self._prose, is_static)]
        )
        slot = self._article_slot(template, is_static, static_prose)
        slot_stats = template.get(self._roles[slot])
        is_duplicate = (
            slot_stats is not None and 2 * static_prose[slot] > slot_stats.mean_prose
        )
        in_slot = self._within({slot})

        def is_content(token: int) -> bool:
            in_template = _is_template_text(token, self._roles[slot], template)
            return (
                is_duplicate
                or not in_template
                or template[token].pages < _MIN_EVIDENCE_PAGES
            )

        false_positives = {
            i for i in self._suspects if in_slot[i] and is_content(self._roles[i])
        }
        is_dropped = self._within(self._suspects - false_positives)
        leading_headline, lines = [], []
        for block, token, is_headline in zip(
            self._blocks, self._texts, self._is_headline
        ):
            if not self._emphasis[block.element] or is_dropped[block.element]:
                continue
            if in_slot[block.element] and is_content(token):
                lines.append(block.text)
                leading_headline = [] if is_headline else leading_headline
            elif is_headline and not lines and token not in template:
                leading_headline = [block.text]
        return "\n".join(leading_headline + lines)
