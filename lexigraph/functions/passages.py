"""Cutting long texts at natural places.  Runs inside Python workers."""

from __future__ import annotations

PASSAGE_SCHEMA = "fetch_id long, passage long, text string"


def passages(text: str, limit: int) -> list[str]:
    """Consecutive pieces of at most ``limit`` code points that together are the text.

    A piece ends with the last newline that fits, else with the last white space, else
    at the limit."""
    pieces, at = [], 0
    while len(text) - at > limit:
        end = text.rfind("\n", at, at + limit) + 1
        if not end:
            end = next((i for i in range(at + limit, at, -1) if text[i - 1].isspace()), at + limit)
        pieces.append(text[at:end])
        at = end
    return [*pieces, text[at:]]


def passage_batches(limit: int):
    """A function from batches (fetch_id, text) to one row for each passage, counted from 1."""

    def cut(batches):
        import pandas as pd

        for batch in batches:
            rows = [
                (fetch_id, number, piece)
                for fetch_id, text in zip(batch["fetch_id"], batch["text"], strict=True)
                for number, piece in enumerate(passages(text or "", limit), 1)
            ]
            yield pd.DataFrame(rows, columns=["fetch_id", "passage", "text"])

    return cut
