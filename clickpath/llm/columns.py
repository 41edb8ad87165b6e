"""Names for helper columns beside those that a table brings along."""

from __future__ import annotations

from collections.abc import Iterable


def unused_name(columns: Iterable[str], name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
