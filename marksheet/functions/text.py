"""String normalization for whitespace, quotes and spelling variants."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marksheet.functions import ColumnOrName, as_column

# The 29 characters that Python strips, as a string and as a Java regex. Spark's trim() removes only
# one of them, and \s matches only six.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\t-\r\x1C-\x20\x85\p{Z}]"

# Curly quotes, which word processors substitute for " and '.
CURLY_DOUBLE_QUOTES = "“”„"
CURLY_SINGLE_QUOTES = "‘’"

_COMBINING_ACCENTS = f"[{chr(0x300)}-{chr(0x36F)}]"

# The two-byte UTF-8 prefix shared by all curly quotes. Searching for it is far cheaper than
# translate(), and few values contain it.
_CURLY_QUOTE_PREFIX = CURLY_DOUBLE_QUOTES.encode()[:2]


def build_padded_pattern(pattern: str) -> str:
    """Build a Java regex that matches a whole string against ``pattern``, allowing surrounding whitespace."""
    return rf"\A{WHITE_SPACE_CLASS}*+(?:{pattern}){WHITE_SPACE_CLASS}*+\z"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_text(name: str) -> Column:
    """Trim the named column, returning null if the result is empty.

    Trimming with a large character set is slow. Most values start with a visible ASCII character
    and have no trailing whitespace, so they skip the trim.
    """
    quoted_name = f"`{name.replace('`', '``')}`"
    whitespace_sql = ", ".join(f"'{character}'" for character in WHITE_SPACE)
    may_need_trim = F.expr(
        f"{quoted_name} < '!' OR {quoted_name} > '~' OR substr({quoted_name}, -1) IN ({whitespace_sql})"
    )
    return F.when(may_need_trim, empty_to_null(strip(quoted_name))).otherwise(
        F.col(quoted_name)
    )


def straight_quotes(text: ColumnOrName) -> Column:
    """Replace curly single and double quotes with their ASCII equivalents."""
    text = as_column(text)
    ascii_quotes = '"' * len(CURLY_DOUBLE_QUOTES) + "'" * len(CURLY_SINGLE_QUOTES)
    translated = F.translate(
        text, CURLY_DOUBLE_QUOTES + CURLY_SINGLE_QUOTES, ascii_quotes
    )
    return F.when(
        F.contains(text.cast("binary"), F.lit(_CURLY_QUOTE_PREFIX)), translated
    ).otherwise(text)


def quotes_to_apostrophes(text: ColumnOrName) -> Column:
    """Replace every single or double quote with an apostrophe."""
    return F.replace(straight_quotes(text), F.lit('"'), F.lit("'"))


def strip_leading_zeros(code: ColumnOrName) -> Column:
    """Strip leading zeros, as a spreadsheet does when it parses a code as a number. All-zero codes become '0'."""
    return F.regexp_replace(code, r"(?s)\A0+(?=.)", "")


def normalized_text_key(text: ColumnOrName) -> Column:
    """Build a matching key by normalizing accents, case, quotes and whitespace.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    values, not to every row.
    """

    @F.pandas_udf("string")
    def strip_accents_and_lowercase(values: pd.Series) -> pd.Series:
        decomposed = values.str.normalize("NFD")
        return decomposed.str.replace(_COMBINING_ACCENTS, "", regex=True).str.lower()

    normalized = quotes_to_apostrophes(strip_accents_and_lowercase(text))
    return F.regexp_replace(normalized, f"{WHITE_SPACE_CLASS}+", " ")
