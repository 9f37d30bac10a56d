"""Plain words of a text: lower-case letters, digits and everything beyond ASCII."""

from __future__ import annotations

# Bytes that belong to words; A-Z count as a-z, all other ASCII bytes separate words.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: str | None) -> bytes:
    """The text in UTF-8 with every byte outside words replaced by a space."""
    return (text or "").encode().translate(_TO_WORDS)
