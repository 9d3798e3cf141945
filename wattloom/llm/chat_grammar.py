"""Chat template grammar for rendering turns and parsing rendered text back into turns.

A turn consists of an opening marker, its text and a closing marker. A backslash makes the next
character literal, so inserting one after the first character of a control string escapes it, both
for this parser and for any tokenizer that matches the string.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_ESCAPE = "\\"

# Opening and closing markers for the standard roles.
INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class ChatSyntaxError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


class Turn(NamedTuple):
    """A parsed turn. ``[start:end]`` is the span of its escaped text in the rendered input."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses chat turns.

    ``begin`` starts a conversation. Roles not in ``markers`` are written by name between
    ``named_markers``.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = INSTRUCTION_MARKERS,
        named_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]"),
        begin: str = "<s>",
    ):
        self.begin = begin
        self._markers = dict(markers)
        self._named = named_markers
        self._role_of = {opening: role for role, (opening, _) in markers.items()}
        all_markers = {begin, *named_markers}.union(*markers.values())
        if len({*self._role_of, named_markers[0], begin}) < len(markers) + 2:
            raise ValueError("Every role needs an opening marker of its own")
        for marker in all_markers:
            overlaps = any(
                other.startswith(marker[i:])
                for other in all_markers
                for i in range(1, len(marker))
            )
            if (
                overlaps
                or len(marker) < 2
                or _ESCAPE in marker
                or sum(marker in other for other in all_markers) > 1
            ):
                raise ValueError(
                    f"The marker {marker!r} could not be told apart from its neighbours"
                )
        marker_pattern = "|".join(map(re.escape, sorted(all_markers)))
        self._symbol = re.compile(rf"\\|{marker_pattern}")
        self._lexeme = re.compile(rf"\\(.)|{marker_pattern}", re.DOTALL)

    def _lex(self, rendered: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield each unescaped text segment with its span and terminating marker, if any."""
        start = position = 0
        pieces = []
        for match in self._lexeme.finditer(rendered):
            pieces += [rendered[position : match.start()], match[1] or ""]
            position = match.end()
            if match[1] is None:
                yield "".join(pieces), start, match.start(), match[0]
                start, pieces = position, []
        yield "".join(pieces) + rendered[position:], start, len(rendered), ""

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a conversation, or a part split at turn boundaries, into turns."""
        lexemes, turns = self._lex(rendered), []

        def read_until(closing: str) -> tuple[str, int, int]:
            text, start, end, marker = next(lexemes)
            if marker != closing:
                raise ChatSyntaxError(f"Expected {closing} at character {end}")
            return text, start, end

        for unexpected_text, start, _, marker in lexemes:
            if unexpected_text or marker not in (
                "",
                self.begin,
                self._named[0],
                *self._role_of,
            ):
                raise ChatSyntaxError(f"Expected a turn at character {start}")
            if marker == self._named[0]:
                turns.append(
                    Turn(read_until(self._named[1])[0], *read_until(self._named[2]))
                )
            elif marker in self._role_of:
                role = self._role_of[marker]
                turns.append(Turn(role, *read_until(self._markers[role][1])))
        return turns

    def _compose(self, role: str, text: str, escaped_symbols: set[str]) -> str:
        def escape_match(match: re.Match) -> str:
            symbol = match[0]
            return (
                symbol[0] + _ESCAPE + symbol[1:]
                if symbol in escaped_symbols
                else symbol
            )

        def escape_text(value: str) -> str:
            return self._symbol.sub(escape_match, value) if escaped_symbols else value

        if role in self._markers:
            opening, closing = self._markers[role]
            return opening + escape_text(text) + closing
        opening, separator, closing = self._named
        return opening + escape_text(role) + separator + escape_text(text) + closing

    def render(self, role: str, text: str) -> tuple[str, Turn, int]:
        """Return the rendered text, the parsed turn and the number of distinct symbols escaped.

        The turn is rendered, parsed and compared with its source. Until they match, each pass
        escapes all occurrences of the first unescaped symbol in the content. The set of symbols
        is small, so this takes only a few passes regardless of text length.
        """
        escaped_symbols = set()
        while True:
            rendered = self._compose(role, text, escaped_symbols)
            try:
                parsed_turns = self.parse(rendered)
            except ChatSyntaxError:
                parsed_turns = []
            if [(turn.role, turn.text) for turn in parsed_turns] == [(role, text)]:
                return rendered, parsed_turns[0], len(escaped_symbols)
            symbols = (
                match[0]
                for value in (role, text)
                for match in self._symbol.finditer(value)
            )
            escaped_symbols.add(
                next(symbol for symbol in symbols if symbol not in escaped_symbols)
            )
