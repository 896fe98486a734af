"""Byte-level helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Also turns every ASCII character but letters and digits into a space.
LOWER_ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of anything but white space, with A-Z in lower case."""
    return text.translate(LOWER).split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case; other alphabets count as letters."""
    return text.translate(LOWER_ALNUM).split()


def runs(texts: Iterable[bytes], max_bytes: int = 4_000_000) -> Iterator[list[int]]:
    """Positions of consecutive texts of about ``max_bytes`` together, to bound working memory."""
    run, size = [], 0
    for i, text in enumerate(texts):
        run.append(i)
        size += len(text)
        if size >= max_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run
