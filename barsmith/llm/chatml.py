"""Lossless ChatML rendering and parsing, with escaping to prevent turn injection."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

# Every special token starts with "<|". Escaping adds one backslash between "<" and "|".
_OPENING = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENING = re.compile(r"<\\(?=\\*\|)")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, percent-encoding each role and escaping each text."""
    return "".join(
        f"{START}{quote(role)}\n{escape(text)}{END}\n" for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse ChatML into turns. Inverse of ``render``."""
    return [
        Turn(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENING.sub("<", text)
