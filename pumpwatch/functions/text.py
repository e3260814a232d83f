"""Text rules of the video work list: file titles, slugs, ordinals, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Persian digits zero to nine (U+06F0..U+06F9) and their ASCII counterparts.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"

#: The 32 ASCII punctuation marks, each replaced one for one by a hyphen.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Characters a slug keeps: Unicode letters, Unicode numerics, '_', blanks, '-'.
_SLUG_DROP = r"[^\p{L}\p{N}_\s-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def punctuation_to_hyphen(text: Column | str) -> Column:
    return F.translate(_col(text), ASCII_PUNCTUATION, "-" * len(ASCII_PUNCTUATION))


def persian_digits_to_ascii(text: Column | str) -> Column:
    return F.translate(_col(text), PERSIAN_DIGITS, ASCII_DIGITS)


def file_title(text: Column | str) -> Column:
    """Punctuation to hyphens, then Persian digits to ASCII."""
    return persian_digits_to_ascii(punctuation_to_hyphen(text))


def slug(text: Column | str) -> Column:
    """Drop all but letters, numerics, '_', blanks and '-'; trim; runs of '-'/blank -> '-'.

    Java's ``\\s`` is ASCII white space only, so the pattern names Unicode
    white space explicitly through ``(?U)``.
    """
    kept = F.regexp_replace(_col(text), "(?U)" + _SLUG_DROP, "")
    trimmed = F.regexp_replace(kept, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)[-\s]+", "-")


def ordinal(position: Column | str, width: int = 3) -> Column:
    """Position left-padded with zeros to ``width`` digits; longer numbers are kept whole."""
    return F.format_string(f"%0{width}d", _col(position))


def label_height(label: Column | str) -> Column:
    """'720p60' -> 720: ASCII digits before the first 'p'; NULL if none or not all digits."""
    c = _col(label)
    head = F.substring_index(c, "p", 1)
    return F.when(c.contains("p") & head.rlike(r"^[0-9]+$"), head.try_cast("int"))
