"""String expressions for blank checks, wildcard matching, tokenization and templating."""

from collections.abc import Iterable
from string import Formatter, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    translate,
    trim,
    when,
)

_PLACEHOLDERS = ("", "-")
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"

# The only non-ASCII letters that lowercase to ASCII letters.
_LOWER_TO_ASCII = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def is_not_blank(text: Column | str) -> Column:
    """Check that the text contains a non-space character; null input returns null."""
    return trim(text) != ""


def has_content(text: Column | str) -> Column:
    """Check that the text is neither blank nor the ``-`` placeholder used in required fields."""
    return ~trim(text).isin(*_PLACEHOLDERS)


def is_null_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit("")) == ""


def strip_white_space(text: Column | str) -> Column:
    """Trim tabs and line breaks as well as spaces."""
    return btrim(text, lit(whitespace))


def equals_ignore_case(text: Column | str, value: str) -> Column:
    """Compare as the hospital database does, ignoring case and trailing spaces."""
    return lower(rtrim(text)) == value.lower()


def matches_pattern(text: Column, pattern: Column) -> Column:
    """Match the whole text, ignoring case; ``%`` and ``_`` are the only special characters.

    Each segment between two percent signs becomes an atomic group that takes its earliest match,
    since backtracking to a later one cannot help. Spark's built-in LIKE backtracks through every
    combination, which takes exponential time.
    """
    text = lower(text)
    pattern = regexp_replace(lower(pattern), "%+", "%")
    escaped = translate(
        regexp_replace(pattern, r"[\\.^$|?*+()\[\]{}]", r"\\$0"), "_", "."
    )
    grouped = regexp_replace(escaped, "%([^%]*)(?=%)", "(?>.*?$1)")
    regex = concat(lit(r"(?s)\A"), replace(grouped, lit("%"), lit(".*")), lit(r"\z"))
    return (length(text) >= min_match_length(pattern)) & rlike(text, regex)


def min_match_length(pattern: Column) -> Column:
    """Return the minimum text length that can match the pattern."""
    return length(replace(pattern, lit("%")))


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Match any substring of the text, using the same rules as ``matches_pattern``."""
    return matches_pattern(text, concat(lit("%"), pattern, lit("%")))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits."""
    for letter in _LOWER_TO_ASCII:
        text = replace(text, lit(letter), lit(" "))
    return regexp_extract_all(lower(text), lit(r"\p{Alnum}+"), 0)


def split_unicode_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits."""
    return regexp_extract_all(lower(text), lit(f"{_WORD_CHAR_PATTERN}+"), 0)


def split_words_with_adjacency(text: Column | str) -> Column:
    """Tokenize like ``split_unicode_words``, marking adjacent words with a trailing space.

    A word keeps the space only if that single space is all that separates it from the next word.
    """
    return regexp_extract_all(
        lower(text), lit(f"{_WORD_CHAR_PATTERN}++(?: (?={_WORD_CHAR_PATTERN}))?"), 0
    )


def render_template(template: str, **values: Column) -> Column:
    """Interpolate columns into a template such as ``"{dose} {dose_unit:-}"``.

    Each field refers to a column or a key in ``values``. Null renders as the default after the
    colon, or as an empty string if there is none. Literal text is always kept.
    """
    parts: list[Column | str] = []
    for literal, name, default, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name and default:
            value = values[name] if name in values else col(name)
            parts.append(coalesce(value.cast("string"), lit(default)))
        elif name:
            parts.append(values.get(name, name))
    return concat_parts(*parts)


def render_optional_fields(templates: Iterable[str]) -> Column:
    """Render and concatenate templates, skipping any whose first field is null or blank."""
    return concat_parts(
        *(when(is_not_blank(_first_field(t)), render_template(t)) for t in templates)
    )


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns, treating null as an empty string."""
    return concat_ws("", *parts)


def _first_field(template: str) -> str:
    return next(name for _, name, _, _ in Formatter().parse(template) if name)
