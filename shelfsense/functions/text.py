"""Text normalisation and matching as Spark column expressions.

Patterns use Java regular expressions.  ``(?U)`` makes ``\\w``, ``\\d`` and
``\\s`` Unicode-aware, so words, digits and whitespace mean the same for
accented letters and non-breaking spaces as for ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_RUN = r"(?U)\s+"
NON_SPACE_RUN = r"(?U)\S+"

# Number-with-unit rules, applied in this order.  Each rule matches decimal
# digits, any spaces, the first listed spelling that matches and an optional
# dot, and rewrites them to the digits, the canonical suffix and one space.
# There is no closing word boundary, so "3 inserts" becomes "3in. serts".
UNIT_RULES: tuple[tuple[str, str], ...] = (
    ("inches|inch|in|'", "in."),
    ("foot|feet|ft|''", "ft."),
    ("pounds|pound|lbs|lb", "lb."),
    ("ounces|ounce|oz", "oz."),
    ("centimeters|cm", "cm."),
    ("milimeters|mm", "mm."),
    ("(?:square|sq) ?\\.?(?:feet|foot|ft)", "sq.ft."),
    ("gallons|gallon|gal", "gal."),
    ("degrees|degree", "deg."),
    ("volts|volt", "volt."),
    ("watts|watt", "watt."),
    ("amperes|ampere|amps|amp", "amp."),
)

# Dimension separators, applied in this order after the unit rules.
DIMENSION_RULES: tuple[tuple[str, str], ...] = (
    (r"(?=[ *])( +x +|\*| +by +)", " xby "),
    (r"x(\d+)", " xby $1"),
    (r"(\d+)x", "$1 xby "),
    (r" +", " "),
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: Column | str, fill: str = "null") -> Column:
    """Missing text read as a literal word (``'null'`` by default)."""
    return F.coalesce(col_(c), F.lit(fill))


def split_glued_words(c: Column | str) -> Column:
    """Space a word character from a following run of capitals, also across a
    dot (``end.Next``), then lower-case: ``DeWalt`` -> ``de walt``."""
    # the first condition of each pattern is a cheap one that fails at most places
    c = F.regexp_replace(col_(c), r"(?U)(?=[A-Z])(?<=\w)[A-Z]+", " $0")
    c = F.regexp_replace(c, r"(?U)(?=.\.)(\w)\.([A-Z]+)", "$1 $2")
    return F.lower(c)


def normalize_units(c: Column | str, rules=UNIT_RULES) -> Column:
    """Lower-case, then rewrite each number and unit to one canonical token.

    The text is cut before each number, so a rule looks at the start of each piece
    and not at every character.
    """
    def rewrite(piece: Column) -> Column:
        for spellings, suffix in rules:
            piece = F.regexp_replace(piece, rf"(?U)^(\d+)( *)(?:{spellings})\.?", f"$1{suffix} ")
        return piece

    return F.array_join(F.transform(F.split(F.lower(col_(c)), r"(?U)(?=\d)(?<!\d)"), rewrite), "")


def normalize_dimensions(c: Column | str, rules=DIMENSION_RULES) -> Column:
    """Lower-case, emit ``xby`` for dimension separators, collapse spaces."""
    c = F.lower(col_(c))
    for pattern, replacement in rules:
        c = F.regexp_replace(c, "(?U)" + pattern, replacement)
    return c


def normalize_text(c: Column | str) -> Column:
    """Glued-word split, units and dimensions: the cleaning before stemming."""
    return normalize_dimensions(normalize_units(split_glued_words(c)))


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (empty text: no tokens)."""
    return F.regexp_extract_all(col_(c), F.lit(NON_SPACE_RUN), 0)


def count_tokens(c: Column | str) -> Column:
    """Number of whitespace-separated tokens, as BIGINT."""
    return F.regexp_count(col_(c), F.lit(NON_SPACE_RUN)).cast("bigint")


def space_tokens(c: Column | str) -> Column:
    """Split on every single space: consecutive spaces give empty tokens."""
    return F.split(col_(c), " ", -1)


def eligible_query_tokens(query: Column | str) -> Column:
    """Lower-cased whitespace tokens that are all digits or 2+ characters.

    Repeated tokens stay repeated, so each counts every time.
    """
    toks = whitespace_tokens(F.lower(col_(query)))
    return F.filter(toks, lambda t: (F.length(t) >= 2) | t.rlike(r"^\p{Nd}+$"))


def hit_count(tokens: Column, field: Column | str) -> Column:
    """How many tokens occur as a literal substring of ``field`` (0 if NULL)."""
    f = col_(field)
    n = F.size(F.filter(tokens, lambda t: F.instr(f, t) > 0))
    return F.when(f.isNull() | tokens.isNull(), F.lit(0)).otherwise(n).cast("bigint")


def occurrence_count(tokens: Column, field: Column | str) -> Column:
    """Sum over tokens of non-overlapping literal occurrences in ``field``.

    Replacing every occurrence removes ``count * length(token)`` characters,
    which gives the count without a regular expression.  The field is bound
    once per row as a lambda variable, so an expression such as
    ``lower(description)`` is not re-evaluated for every token.
    """
    f = col_(field)

    def count_in(fv: Column) -> Column:
        size = F.length(fv)
        return F.aggregate(
            tokens, F.lit(0).cast("bigint"),
            lambda acc, t: acc + ((size - F.length(F.replace(fv, t, F.lit("")))) / F.length(t)).cast("bigint"))

    total = F.get(F.transform(F.array(f), count_in), 0)
    return F.when(f.isNull() | tokens.isNull(), F.lit(0)).otherwise(total).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when the denominator is 0."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))
