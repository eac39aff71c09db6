"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; accent folding is a ``translate`` over a table derived from Unicode
decomposition rather than a Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_literal(as_of) -> Column:
    """The report instant as a ``timestamp_ntz`` literal, immune to the session time zone."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def today_of(as_of) -> Column:
    return F.to_date(as_of_literal(as_of))


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator * 100 / denominator`` in exact decimal arithmetic, half up; NULL on a zero denominator.

    Both sides are ``decimal(20,0)``, so the quotient carries 18 decimal places and rounding it to
    ``scale`` places matches rounding the exact ratio.
    """
    num = (numerator.cast("decimal(20,0)") * F.lit(100)).cast("decimal(20,0)")
    return F.round(F.try_divide(num, denominator.cast("decimal(20,0)")), scale).cast(f"decimal(38,{scale})")


def expiry_band(days: Column) -> Column:
    """Expiry band by days until expiry: EXPIRED at or below 0, CRITICAL to 30, WARNING to 60, else NORMAL."""
    return (
        F.when(days <= 0, "EXPIRED")
        .when(days <= 30, "CRITICAL")
        .when(days <= 60, "WARNING")
        .when(days.isNotNull(), "NORMAL")
    )


def json_length(text: Column) -> Column:
    """Items of a JSON array, keys of a JSON object, 1 for a scalar, NULL for NULL or invalid text."""
    return F.when(
        F.try_parse_json(text).isNotNull(),
        F.coalesce(F.json_array_length(text), F.size(F.json_object_keys(text)), F.lit(1)),
    ).cast("int")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def cnic13(text: Column) -> Column:
    """The national id as 13 digits, or NULL when the text does not hold exactly 13 digits."""
    d = digits(text)
    return F.when(F.length(d) == 13, d)


def mobile10(text: Column) -> Column:
    """The last 10 digits of a phone number, so local and international spellings agree; NULL if none."""
    d = digits(text)
    return F.when(F.length(d) > 0, F.substring(d, -10, 10))


def squash_spaces(text: Column) -> Column:
    """Trimmed text with every inner run of white space collapsed to one space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def name_key(text: Column) -> Column:
    return F.lower(squash_spaces(text))


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition.

    Covers Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional: every letter whose
    compatibility decomposition is one base letter plus combining marks maps to that base letter.
    """
    src, dst = [], []
    ranges = [range(0x00C0, 0x0250), range(0x1E00, 0x1F00)]
    for block in ranges:
        for cp in block:
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch and base.isascii():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def fold_accents(text: Column) -> Column:
    """Text without accents: Latin letters that carry one lose it, and accents written as separate marks go."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _UNACCENTED), r"\p{M}+", "")


def strip_space(text: Column, leading: bool = True) -> Column:
    """Text without trailing (and, with ``leading``, leading) white space of any kind, not only blanks."""
    pattern = r"^\s+|\s+$" if leading else r"\s+$"
    return F.regexp_replace(text, pattern, "")


def fold_key(text: Column, trim_both: bool = False) -> Column:
    """Comparison key ignoring case, accents and trailing (or, with ``trim_both``, surrounding) spaces."""
    return fold_accents(F.lower(strip_space(text, leading=trim_both)))


def month_start(ts: Column) -> Column:
    return F.trunc(ts, "month")


def null_as_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def canon_lower(text: Column) -> Column:
    return F.lower(F.trim(text))


def canon_upper(text: Column) -> Column:
    return F.upper(F.trim(text))
