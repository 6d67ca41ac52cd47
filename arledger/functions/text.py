"""Text expressions shared by the cleansing and rendering jobs.

All are built-in Column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls \t-\r, the
# separators \x1c-\x1f, NEL, and every Unicode space separator (no-break space included).
WS_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as a character list, for btrim (much cheaper than a regex per row):
# \t \n \v \f \r, \x1c-\x1f, space, NEL, no-break space, ogham space, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def ustrip(c: str | Column) -> Column:
    """Strip leading and trailing white space, Unicode included; null stays null."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def is_blank(c: str | Column) -> Column:
    """True when null or empty after stripping."""
    return F.coalesce(ustrip(c) == "", F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    s = ustrip(c)
    return F.when(s != "", s)


def ascii_digits(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), "[^0-9]", "")


def email_ok(normalised: Column) -> Column:
    """A normalised email needs an '@' and a '.' after its last '@'."""
    after_at = F.substring_index(normalised, "@", -1)
    return (F.instr(normalised, "@") > 0) & (F.instr(after_at, ".") > 0)


def norm_email(c: str | Column) -> Column:
    return F.lower(ustrip(c))


def phone_nine_digits(c: str | Column) -> Column:
    """Digits of a phone without a leading 27, or else a leading 0."""
    d = ascii_digits(c)
    return (
        F.when(d.startswith("27"), F.substring(d, 3, 1 << 20))
        .when(d.startswith("0"), F.substring(d, 2, 1 << 20))
        .otherwise(d)
    )


def format_phone(nine: Column) -> Column:
    """'+27 XX XXX XXXX' from nine national digits."""
    return F.concat(
        F.lit("+27 "), F.substring(nine, 1, 2), F.lit(" "), F.substring(nine, 3, 3), F.lit(" "),
        F.substring(nine, 6, 4),
    )


def phone_ok(c: str | Column) -> Column:
    return F.length(phone_nine_digits(c)) == 9


def title_address(c: str | Column) -> Column:
    """Collapse white space and capitalise words that begin with a letter.

    '12B mAIN (REAR)' becomes '12B Main (REAR)': only words whose first character is a letter
    change, which is why initcap is not used.
    """
    collapsed = ustrip(F.regexp_replace(col_(c), rf"{WS_CLASS}+", " "))
    words = F.split(collapsed, " ")
    fixed = F.transform(
        words,
        lambda w: F.when(
            w.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 20)))
        ).otherwise(w),
    )
    return F.array_join(fixed, " ")


def auto_reference(key: Column) -> Column:
    """'AUTO-' plus 12 upper-case hex digits derived from a stable key, so reruns agree."""
    return F.concat(F.lit("AUTO-"), F.upper(F.substring(F.sha2(key.cast("string"), 256), 1, 12)))


def ascii_fold(c: Column) -> Column:
    """Lower-case A-Z only, the way SQLite's LIKE folds case."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_contains(field: Column, term: str) -> Column:
    """SQL ``LIKE '%term%'`` with ASCII-only case folding and a literal backslash."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    folded = pattern.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return ascii_fold(field).like(folded)


def money_text(amount: Column, grouped: bool) -> Column:
    """'R ' and the amount rounded half up to cents, with or without comma grouping."""
    r = F.round(amount, 2)
    body = F.format_number(r, 2) if grouped else r.cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("R "), body)


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes for HTML bodies."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out
