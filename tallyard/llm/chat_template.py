"""Chat template for rendering conversation turns as text and parsing them back."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as `<turn>role<text>content</turn>` followed by a newline.

    In roles and content, backslashes are doubled and control strings are escaped with a backslash
    after their first character: `<\/turn>`. This prevents content from being parsed as a marker.

    Attributes:
        reserved: Additional control strings to escape, such as a tokenizer's special tokens.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the string and each text's (start, end) offsets."""
        lines, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            lines.append(f"{header}{body}{self.turn_end}\n")
            offset += len(lines[-1])
        return "".join(lines), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), rendered, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _needs_backslash(self) -> re.Pattern[str]:
        control_tokens = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return re.compile("|".join([r"\\", *patterns]))
