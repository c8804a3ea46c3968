"""Column expressions that clean and validate SQL strings without executing them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    instr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    when,
)

from quarterbook.functions.columns import ColumnOrName, as_column

# User-facing validation messages.
ACCEPTED = "ok"
EMPTY = "Empty query."
MULTIPLE_STATEMENTS = "Multiple statements are not allowed."
NOT_A_QUERY = "Query must start with SELECT or WITH."
FORBIDDEN_PREFIX = "Forbidden keyword(s): "

# Keywords that start a statement that modifies data, schema or settings.
FORBIDDEN_WORDS = (
    "alter",
    "attach",
    "call",
    "copy",
    "create",
    "delete",
    "detach",
    "drop",
    "export",
    "grant",
    "import",
    "insert",
    "install",
    "load",
    "merge",
    "pragma",
    "replace",
    "revoke",
    "set",
    "truncate",
    "update",
    "vacuum",
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Match line comments, terminated block comments and quoted strings. An unterminated quote extends to the end of input.
_COMMENT_PATTERN = r"--[^\n]*|/\*(?s:.*?)\*/"
_QUOTED_PATTERN = r"""'[^']*+'?|"[^"]*+"?"""
# A lookahead on the first two letters avoids trying the full keyword alternation at most positions.
_FORBIDDEN_WORD_LOOKAHEAD = "".join(
    f"[{''.join(sorted({word[index] for word in FORBIDDEN_WORDS}))}]"
    for index in (0, 1)
)
_FORBIDDEN_WORD_PATTERN = rf"(?i)(?={_FORBIDDEN_WORD_LOOKAHEAD})(?<![a-z_])({'|'.join(FORBIDDEN_WORDS)})(?![a-z_])"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_code_fence(text: ColumnOrName) -> Column:
    """Trim the text and remove any enclosing Markdown code fence, as often found in LLM output."""
    trimmed = trim(text)
    body = regexp_replace(btrim(trimmed, lit("`")), r"\A(?i:sql)[^\n]*\n", "")
    return when(trimmed.startswith("```"), trim(body)).otherwise(trimmed)


def strip_comments(text: ColumnOrName) -> Column:
    """Replace each comment with a space and trim the result. Comment markers inside quotes also count as comments."""
    text = as_column(text)
    has_comment_marker = text.contains("--") | text.contains("/*")
    return trim(
        when(has_comment_marker, regexp_replace(text, _COMMENT_PATTERN, " ")).otherwise(
            text
        )
    )


def strip_comments_and_quotes(text: ColumnOrName) -> Column:
    """Replace each comment or quoted string with a space and trim the result. Whichever starts first takes priority."""
    return trim(regexp_replace(text, f"{_COMMENT_PATTERN}|{_QUOTED_PATTERN}", " "))


def validate_query(unfenced_sql: ColumnOrName, stripped_sql: ColumnOrName) -> Column:
    """Return ``ok`` for a single read-only query, otherwise the first validation error.

    ``stripped_sql`` is ``unfenced_sql`` without the parts that validation should ignore, such as comments.
    """
    stripped_sql = as_column(stripped_sql)
    keywords = regexp_extract_all(stripped_sql, lit(_FORBIDDEN_WORD_PATTERN))
    keyword_list = array_join(
        sort_array(array_distinct(split(lower(array_join(keywords, " ")), " "))), ", "
    )
    return (
        when(coalesce(as_column(unfenced_sql), lit("")) == "", EMPTY)
        .when(
            instr(stripped_sql, ";").between(1, length(stripped_sql) - 1),
            MULTIPLE_STATEMENTS,
        )
        .when(~stripped_sql.rlike(r"\A(?i:select|with)"), NOT_A_QUERY)
        .when(
            stripped_sql.rlike(_FORBIDDEN_WORD_PATTERN),
            concat(lit(FORBIDDEN_PREFIX), keyword_list, lit(".")),
        )
        .otherwise(ACCEPTED)
    )
