"""A chat template whose output can be parsed back losslessly, regardless of message content."""

import re
from collections.abc import Sequence

# Opening and closing markers for the standard roles. Other role names are wrapped in ROLE_MARKERS.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
BEGIN = "<s>"

CONTROL_STRINGS = (
    BEGIN,
    *ROLE_MARKERS,
    *(m for pair in TURN_MARKERS.values() for m in pair),
)

_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash and insert one after the first character of every control string."""
    text = text.replace("\\", "\\\\")
    if "[" not in text and "<" not in text:
        return text
    return _CONTROL.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def render(messages: Sequence[dict]) -> str:
    """Render messages, escaping any control strings in their ``role`` and ``content``."""
    parts = [BEGIN]
    for message in messages:
        role = message["role"]
        opening, closing = TURN_MARKERS.get(role) or (
            f"{ROLE_MARKERS[0]}{escape(role)}{ROLE_MARKERS[1]}",
            ROLE_MARKERS[2],
        )
        parts += opening, escape(message["content"]), closing
    return "".join(parts)


def parse(formatted: str) -> list[dict]:
    """Parse the output of :func:`render`, or any consecutive turns from it, into messages."""
    _, *parts = _CONTROL.split(formatted)
    messages, custom_role = [], None
    for marker, text in zip(parts[::2], map(unescape, parts[1::2])):
        if marker == ROLE_MARKERS[0]:
            custom_role = text
        elif marker == ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            messages.append(
                {"role": _ROLE_BY_MARKER.get(marker, custom_role), "content": text}
            )
    return messages
