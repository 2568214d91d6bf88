"""Names for new columns beside a user's own."""

from __future__ import annotations


def free_names(taken: list[str], *wanted: str) -> list[str]:
    """``wanted``, each with underscores at its end until it differs from all ``taken`` names, in whatever case."""
    used, found = {t.lower() for t in taken}, []
    for name in wanted:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        found.append(name)
    return found
