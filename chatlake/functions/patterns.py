"""Regular expressions shared by the parser and the text operators.

All patterns are Java regexes (Spark's `rlike`, `regexp_*`, `split`) written so
that RE2 (DuckDB) reads them the same way: character classes are spelled out
instead of relying on engine-specific `\\s`, `\\w` or Unicode flags.
"""

from __future__ import annotations

import functools

# Unicode White_Space characters, as a character-class body.
WHITE_SPACE = (
    r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A token is a maximal run of characters that are neither white space nor the
# information separators U+001C..U+001F (what Python's str.split() splits on).
TOKEN = rf"[^{WHITE_SPACE}\x1C-\x1F]+"
# The separators between tokens.
TOKEN_SEPARATOR = rf"[{WHITE_SPACE}\x1C-\x1F]+"

# Message header of a chat export: d/M or d/M/yy, a comma, one white-space
# character, h:mm, optional white space and am/pm in any case.
HEADER_CORE = rf"\d{{1,2}}/\d{{1,2}}(?:/\d{{2}})?,[{WHITE_SPACE}]\d{{1,2}}:\d{{2}}[{WHITE_SPACE}]*[aApP][mM]"

# Default parsing: headers count only at a line start (only LF ends a line).
HEADER_AT_LINE_START = rf"(?md)^{HEADER_CORE}"

# Compatibility parsing: headers anywhere, also inside a line.
HEADER_ANYWHERE = HEADER_CORE

# Pieces of a header: day, month, optional 2-digit year, hour, minute, a/p.
HEADER_PARTS = (
    rf"^(\d{{1,2}})/(\d{{1,2}})(?:/(\d{{2}}))?,[{WHITE_SPACE}](\d{{1,2}}):(\d{{2}})"
    rf"[{WHITE_SPACE}]*([aApP])"
)

# Sender split: the text before the first colon that follows at least one
# character and is followed by white space; the message after that colon and
# one white-space character.
SENDER_SPLIT = rf"(?s)^(.+?):[{WHITE_SPACE}](.*)\z"

# A colon followed by white space at position 1 or later.
LATER_COLON = rf"(?s)^.+?:[{WHITE_SPACE}]"

# Links: at the text start or after white space, '(', '<' or ','; either an
# http(s) URL or 1-8 host labels ending in one of seven top-level domains.
LINK_TLDS = ("com", "org", "net", "edu", "gov", "io", "in")
LINK = (
    rf"(?i)(?:^|[{WHITE_SPACE}(<,])"
    rf"(https?://[^{WHITE_SPACE}<>]+"
    rf"|(?:[a-z0-9-]{{1,63}}\.){{1,8}}(?:{'|'.join(LINK_TLDS)})\b(?:/[^{WHITE_SPACE}<>]*)?)"
)

# Host of a link: scheme dropped, cut before '/', '?', '#', ')' or ':'.
LINK_HOST = r"(?i)^(?:https?://)?([^/?#):]*)"

# Word-cloud terms: a letter, digit or '_' followed by letters, digits, '_'
# or apostrophes.
TERM = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']*"
DIGITS_ONLY = r"^\p{Nd}+$"


def _class_of(predicate) -> str:
    """Character-class body listing every code point accepted by `predicate`.

    Emoji properties are only assigned below U+20000, so the scan stops there.
    """
    parts, start, prev = [], None, None
    for cp in range(0x20000):
        if predicate(cp):
            if start is None:
                start = cp
            prev = cp
        elif start is not None:
            parts.append(rf"\x{{{start:X}}}" if start == prev else rf"\x{{{start:X}}}-\x{{{prev:X}}}")
            start = None
    if start is not None:
        parts.append(rf"\x{{{start:X}}}" if start == prev else rf"\x{{{start:X}}}-\x{{{prev:X}}}")
    return "".join(parts)


def emoji_alternatives(qualified: bool = True) -> str:
    """Emoji sequences (UTS #51) by the properties of their characters, by default fully-qualified ones.

    This states the rules of well-formed sequences for RE2 engines; `functions.emoji` has those in use.
    """
    return _emoji_parts(qualified)


@functools.cache
def _emoji_parts(qualified: bool) -> str:
    """Emoji sequences (UTS #51), leftmost and longest.

    Built from the Unicode emoji properties of the installed `regex` module:

    * a flag (two regional indicators), a keycap (`0-9#*`, U+FE0F, U+20E3)
      or a tag sequence (black flag, tag characters, cancel tag);
    * otherwise one element, optionally followed by ZWJ-joined elements, where
      an element is a modifier base with a skin tone, an emoji-presentation
      character or a text-presentation emoji with U+FE0F.

    Unless `qualified`, U+FE0F may be missing from these, and a skin tone or
    hair style that belongs to none of them counts too. U+FE0F after an
    emoji-presentation character changes nothing and is left out. Lone
    regional indicators, U+20E3, digits, '#' and '*' are never emoji.
    """
    import regex

    def has(prop):
        rx = regex.compile(r"\p{%s}" % prop)
        return lambda cp: rx.match(chr(cp)) is not None

    emoji, pres, comp, base = has("Emoji"), has("Emoji_Presentation"), has("Emoji_Component"), has(
        "Emoji_Modifier_Base"
    )
    presentation = _class_of(lambda cp: pres(cp) and not comp(cp))
    text = _class_of(lambda cp: emoji(cp) and not pres(cp) and not comp(cp))
    modifier_base = _class_of(base)
    skin = r"\x{1F3FB}-\x{1F3FF}"
    hair = r"\x{1F9B0}-\x{1F9B3}"
    selector = r"\x{FE0F}" if qualified else r"\x{FE0F}?"
    element = rf"(?:[{modifier_base}][{skin}]|[{presentation}]|[{text}]{selector})"
    joined = rf"(?:{element}|[{hair}])"
    return (
        r"\x{1F3F4}[\x{E0020}-\x{E007E}]+\x{E007F}"
        r"|[\x{1F1E6}-\x{1F1FF}]{2}"
        rf"|[0-9#*]{selector}\x{{20E3}}"
        rf"|{element}(?:\x{{200D}}{joined})*"
        + ("" if qualified else rf"|[{skin}{hair}]")
    )

