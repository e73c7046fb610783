"""Regex building blocks for Java's regex engine, which Spark uses.

Listing text is Vietnamese, so word characters must include accented
letters.  Java's ``\\w`` and ``\\b`` are ASCII-only unless ``(?U)`` is given,
and even then ``\\w`` differs from the usual Unicode notion on a few
characters (it leaves out ``²``, which matters for "50m²").  The patterns
in this package therefore spell word characters and word boundaries out
explicitly with these constants and always run under ``(?U)``.
"""

from __future__ import annotations

# Unicode-aware matching: \s, \d and case folding follow Unicode.
U = "(?U)"
# Unicode-aware and case-insensitive.
IU = "(?iU)"

# A word character: any letter, any number (including "²"), or "_".
W = r"[\p{L}\p{N}_]"
# A character that is not a word character.
NW = r"[^\p{L}\p{N}_]"
# A word boundary: a word character on exactly one side.
B = rf"(?:(?<={W})(?!{W})|(?<!{W})(?={W}))"
# White space as str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def words(phrase: str) -> str:
    """A literal phrase whose single spaces match any run of white space."""
    return r"\s+".join(quote(part) for part in phrase.split(" "))


def quote(text: str) -> str:
    """Escape regex metacharacters in a literal for Java's engine."""
    out = []
    for ch in text:
        if ch in r"\.^$|?*+()[]{}":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def starts_like(phrases: list[str]) -> str:
    """A cheap look, in front of a costly pattern that ignores case, at whether the next letter starts one of the phrases."""
    letters = {case for phrase in phrases for case in (phrase[0].lower(), phrase[0].upper())}
    # The long s and the Kelvin sign count as s and k when case is ignored.
    return f"(?-i:(?=[{''.join(sorted(letters))}\u017f\u212a]))"


def whole_word(pattern: str) -> str:
    """Wrap a pattern in word boundaries."""
    return f"{B}(?:{pattern}){B}"
