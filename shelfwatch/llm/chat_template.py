"""An ``[INST]``-style chat template that round-trips losslessly through ``render`` and ``parse``.

    <s>[ROLE]system[/ROLE]Be brief.</s>[INST]Hello[/INST]Hi.</s>

Control tokens in texts and roles are escaped by inserting a backslash after their first character, even if they
already have backslashes there. This prevents message content from injecting a turn. All other text is unchanged.
"""

import re
from collections.abc import Sequence

_BOS_TOKEN = "<s>"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?s>|/?INST\]|/?ROLE\]))"
_TO_ESCAPE = re.compile(r"([<\[])" + _CONTROL_TOKEN_LOOKAHEAD)
_ESCAPED = re.compile(r"([<\[])\\" + _CONTROL_TOKEN_LOOKAHEAD)
_TURN = re.compile(
    r"\[INST\](?P<asked>.*?)\[/INST\]|(?:\[ROLE\](?P<role>.*?)\[/ROLE\])?(?P<said>.*?)</s>",
    re.S,
)


def escape(text: str) -> str:
    """Escape the control tokens in ``text``."""
    return _TO_ESCAPE.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def render(messages: Sequence[tuple[str, str]]) -> str:
    """Render a conversation of (role, text) messages as a string."""
    return _BOS_TOKEN + "".join(
        [_render_turn(role, escape(text)) for role, text in messages]
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation or segment into messages. Raises ``ValueError`` on malformed input."""
    messages = []
    position = len(_BOS_TOKEN) if formatted.startswith(_BOS_TOKEN) else 0
    while position < len(formatted):
        if not (turn := _TURN.match(formatted, position)):
            raise ValueError(f"No complete turn starts at character {position}.")
        if turn["asked"] is not None:
            messages.append(("user", unescape(turn["asked"])))
        else:
            messages.append(
                (
                    "assistant" if turn["role"] is None else unescape(turn["role"]),
                    unescape(turn["said"]),
                )
            )
        position = turn.end()
    return messages


def _render_turn(role: str, text: str) -> str:
    if role == "user":
        return f"[INST]{text}[/INST]"
    return (
        f"{text}</s>"
        if role == "assistant"
        else f"[ROLE]{escape(role)}[/ROLE]{text}</s>"
    )
