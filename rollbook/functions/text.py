"""String expressions for IDs, codes, names and file paths, all of which are treated as exact strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import first_match, is_true

_MASK_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def quote_identifier(name: str) -> str:
    """Backtick-quote `name` so that dots in a header like `Years in U.S. Schools` aren't parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def nullify_tokens(name: str, tokens: Sequence[str]) -> Column:
    """Return the named column with values that exactly match one of `tokens` replaced by null."""
    if not tokens:
        return column(name)
    # Build one SQL expression per column: an extract has hundreds of (column, token) pairs, too many for a JVM call each.
    token_literals = ", ".join(
        "'" + token.replace("\\", r"\\").replace("'", r"\'") + "'" for token in tokens
    )
    max_token_bytes = max(len(token.encode()) for token in tokens)
    quoted_name = quote_identifier(name)
    return F.expr(
        f"IF(octet_length({quoted_name}) <= {max_token_bytes} AND {quoted_name} IN ({token_literals}), NULL, {quoted_name})"
    )


def strip_leading_zeros(value: Column) -> Column:
    """Strip leading zeros: `09` becomes `9`, `10` is unchanged and `00` becomes the empty string."""
    return F.ltrim(value, F.lit("0"))


def bare_id(value: Column) -> Column:
    """Normalize an ID as a spreadsheet would, trimming spaces and leading zeros. Returns null if the result is empty."""
    return F.nullif(strip_leading_zeros(F.trim(value)), F.lit(""))


def normalize_name(value: Column) -> Column:
    """Trim and lowercase a name. Returns null if it is blank."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def upper_with_prefix(prefix: str, value: Column) -> Column:
    """Uppercase the value and prepend `prefix`."""
    return F.concat(F.lit(prefix), F.upper(value))


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unknown codes map to null."""
    return first_match(
        [(code == known_code, label) for known_code, label in labels.items()]
    )


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values found in `replacements` and leave all others unchanged."""
    return F.coalesce(map_code_to_label(value, replacements), value)


def whole_score(value: Column) -> Column:
    """Parse a score of one to four digits as an integer. Returns null for values such as `ABS`, `<1` or `412.0`."""
    return F.when(value.rlike(r"\A[0-9]{1,4}\z"), value.try_cast("int"))


def parse_lenient_score(text: Column) -> Column:
    """Extract the integer part of a score, also accepting formats such as `412.0`, `<1` and `>99`."""
    return F.regexp_extract(
        text, r"\A\s*[<>]?([0-9]{1,4})(\.[0-9]*)?\s*\z", 1
    ).try_cast("int")


def contains_pattern(value: Column, pattern: str) -> Column:
    """Check whether the regular expression matches anywhere in the value. Returns false for null."""
    return is_true(value.rlike(pattern))


def matches_glob(name: Column, pattern: str) -> Column:
    """Match the full name against a case-sensitive glob, where `*` matches any string and `?` any one character."""
    return name.like(pattern.translate(_MASK_TO_LIKE))


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)
