"""Words and folds shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A byte of a word keeps its value (A-Z in lower case); every other byte becomes a
# space. Bytes of non-ASCII characters all belong to words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))


def word_list(text: str | None) -> list[bytes]:
    """Lower-case words (runs of ASCII letters and digits and of any non-ASCII
    characters) as UTF-8 bytes; NULL has none."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of documents that no model learns from, chosen by a checksum
    of the id, so it does not depend on file order or partitioning. NULL for a missing id,
    whose document is scored but never learned from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
