"""Reading long texts in pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator


def pieces(text: bytes, gap: re.Pattern[bytes], size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end where ``gap`` matches, so no word is cut."""
    start = 0
    while start < len(text):
        found = gap.search(text, start + size)
        end = found.end() if found else len(text)
        yield text[start:end] if start or end < len(text) else text
        start = end
