"""Words of texts as bytes, and query texts in blocks, for the search operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

ITEMS_PER_BLOCK = 4_096
CHARACTERS_PER_BLOCK = 4_000_000


# Lower-cases A-Z and turns ASCII other than letters and digits into blanks; bytes beyond ASCII stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """A text's words in order: runs of letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def blocks(
    items: DataFrame, most_items: int = ITEMS_PER_BLOCK, most_characters: int = CHARACTERS_PER_BLOCK
) -> Iterator[list[Row]]:
    """The distinct ``item_id, text`` rows in blocks of bounded size.

    A set of queries is small beside a corpus, but may still be too large to be held
    at once.  Rows without an id or a text are left out.
    """
    rows = items.select("item_id", "text").where(F.col("item_id").isNotNull() & (F.length("text") > 0))
    block, size = [], 0
    for row in rows.distinct().orderBy("item_id", "text").toLocalIterator():
        if block and (size + len(row.text) > most_characters or len(block) == most_items):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    yield block
