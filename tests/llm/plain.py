"""Plain Python forms of what the corpus operators compute with."""

from __future__ import annotations

import re

ASCII_SMALL = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")
