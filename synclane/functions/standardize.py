"""Column expressions that clean raw feed and snapshot values.

Every function takes and returns a ``Column`` built only from native Spark
expressions, so the cleaning runs inside whole-stage code generation on the
executors and never passes rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white space characters (what "(?U)\s" matches in Java): tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space. Spark's trim() only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A key as exports print it: digits with an optional fraction, or the same
# with an exponent ("1.2E1").
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]*)?$"
_EXP_NUMBER = r"^[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"

# A signed decimal number with optional fraction and exponent (for NPIs).
_SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Its sign, whole part, fraction and exponent.
_NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# The longest number that an exponent may spell out.
MOST_DIGITS = 1000

# Legal-form words dropped from the end of company names when comparing them.
COMPANY_SUFFIXES = (
    "inc", "llc", "corp", "corporation", "co", "company",
    "ltd", "lp", "llp", "pllc", "pc",
)

# An address of one '@', a non-empty local part and a domain of two or more
# dot-separated labels without white space or '@'.
_EMAIL_SHAPE = r"(?U)^[^@]+@[^@\s.]+(\.[^@\s.]+)+$"


def strip(c: Column) -> Column:
    """Remove outer white space, Unicode white space included.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    much cheaper than an anchored regular expression on long values.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def present(c: Column) -> Column:
    """True when the value is neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def to_key(c: Column) -> Column:
    """Read an exported id ('12', '12.0', ' 12 ', '1.2E1') as a 64-bit key.

    The value is truncated toward zero. Plain numbers take their integer
    digits as text, so no digit passes through floating point; numbers with an
    exponent go through a 38-digit decimal. Junk and out-of-range values are
    null.
    """
    s = strip(c)
    return (
        F.when(s.rlike(_PLAIN_NUMBER), F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("bigint"))
        .when(s.rlike(_EXP_NUMBER), s.try_cast("decimal(38,18)").try_cast("bigint"))
    )


def standardize_phone(c: Column) -> Column:
    """Ten digits (or eleven starting with 1) become '(AAA) BBB-CCCC'.

    Anything else is the stripped original; blank input is null.
    """
    digits = F.regexp_replace(c, "[^0-9]", "")
    ten = F.regexp_extract(digits, "^1?([0-9]{10})$", 1)
    formatted = F.regexp_replace(ten, "^([0-9]{3})([0-9]{3})([0-9]{4})$", "($1) $2-$3")
    return F.when(ten != "", formatted).otherwise(empty_to_null(strip(c)))


def standardize_zip(c: Column) -> Column:
    """Delete every '.0', keep the digits, take five and left-pad with zeros.

    Null or '' is null; text without digits gives '00000'.
    """
    digits = F.regexp_replace(F.regexp_replace(c, r"\.0", ""), "[^0-9]", "")
    return F.when(present(c), F.lpad(F.substring(digits, 1, 5), 5, "0"))


def standardize_npi(c: Column) -> Column:
    """Print a numeric NPI as an integer, truncated toward zero; junk is null.

    The decimal point moves by the exponent in the text itself, so no digit is
    lost however long the number is. Exponents that would print over
    ``MOST_DIGITS`` digits give null.
    """
    s = strip(c)
    sign, whole, fraction, exponent = [F.regexp_extract(s, _NUMBER_PARTS, i) for i in range(1, 5)]
    digits = F.concat(whole, fraction)
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(F.startswith(exponent, F.lit("-")), -MOST_DIGITS).otherwise(MOST_DIGITS)))
    point = F.length(whole) + F.greatest(F.least(shift, F.lit(MOST_DIGITS)), -F.length(whole))
    kept = F.ltrim(F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")), F.lit("0"))
    number = F.when(F.ltrim(digits, F.lit("0")) == "", F.lit("0")).when((exponent != "") & (point > MOST_DIGITS), None).when(
        kept == "", F.lit("0")).otherwise(F.concat(F.when(sign == "-", sign).otherwise(F.lit("")), kept))
    return F.when(s.rlike(_SIGNED_NUMBER), number)


def compose_address(*parts: Column) -> Column:
    """Join the stripped, non-empty parts with ', '; null when none is left."""
    kept = [empty_to_null(strip(p)) for p in parts]
    return empty_to_null(F.concat_ws(", ", *kept))


def merge_street_lines(line1: Column, line2: Column) -> Column:
    """Line 1, a space and line 2 (null counts as empty), outer space removed."""
    joined = F.concat(F.coalesce(line1, F.lit("")), F.lit(" "), F.coalesce(line2, F.lit("")))
    return strip(joined)


def person_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def email_key(c: Column) -> Column:
    """Case- and padding-insensitive email key; null when blank."""
    return empty_to_null(F.lower(strip(c)))


def email_is_well_formed(c: Column) -> Column:
    return strip(c).rlike(_EMAIL_SHAPE)


# Canonical forms used to decide whether a value really changed.

def canon_text(c: Column) -> Column:
    """Null becomes ''; outer space removed; whole-value 'nan'/'None' is ''."""
    return F.regexp_replace(strip(F.coalesce(c, F.lit(""))), "^(nan|None)$", "")


def canon_number(c: Column) -> Column:
    """Text form without a trailing '.0', '.00', ..."""
    return F.regexp_replace(canon_text(c), r"\.0+$", "")


def canon_code(c: Column) -> Column:
    """Number form without leading zeros; '' becomes '0'."""
    return F.regexp_replace(F.regexp_replace(canon_number(c), "^0+", ""), "^$", "0")


CANONICAL_FORMS = {"text": canon_text, "number": canon_number, "code": canon_code}


def canonical(c: Column, kind: str) -> Column:
    return CANONICAL_FORMS[kind](c)


def company_name_key(c: Column) -> Column:
    """Comparison form of a company name.

    Lower-cased, '&' spelled 'and', '.' and ',' deleted, other punctuation
    turned into spaces, white space collapsed, and trailing legal-form words
    removed while another word remains. Accents are kept.
    """
    s = F.lower(c)
    s = F.regexp_replace(s, "&", " and ")
    s = F.regexp_replace(s, "[.,]", "")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{Nd}\s]", " ")
    s = strip(F.regexp_replace(s, r"(?U)\s+", " "))
    suffix_run = "(?: (?:" + "|".join(COMPANY_SUFFIXES) + "))+$"
    s = F.regexp_replace(s, suffix_run, "")
    return empty_to_null(s)

