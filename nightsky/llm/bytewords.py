"""Words of a text as bytes, piece by piece, so that a very long text needs no more memory than a short one."""

from __future__ import annotations

from collections.abc import Iterator

#: Texts are cut into words in pieces of about this many bytes.
PIECE_BYTES = 1 << 20


def word_pieces(text: str | None, table: bytes, carry: int = 0) -> Iterator[tuple[list[bytes], int]]:
    """The words of ``text`` after ``table`` has mapped its bytes (separators to spaces), in pieces.

    Each piece begins with up to ``carry`` words of the one before; their number comes with it.  A null text
    has no pieces.
    """
    data = (text or "").encode().translate(table)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = before + data[start:end].split()
        yield words, len(before)
        start, before = end, words[max(len(words) - carry, 0) :]
