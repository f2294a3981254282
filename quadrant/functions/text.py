"""Column expressions for splitting lines, tokenizing text and formatting word counts."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\f\v"

# Characters that Python's repr() escapes: short escape sequences, then all non-printables.
_SHORT_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


class TokenRule(Enum):
    """Token delimiter characters. Only ``SINGLE_SPACE`` counts empty tokens."""

    SINGLE_SPACE = " "
    TOKENIZED = " \t\n\r\f"
    WHITESPACE = ASCII_WHITE_SPACE

    @property
    def keeps_empty(self) -> bool:
        return self is TokenRule.SINGLE_SPACE

    def split(self, line: Column) -> Column:
        """Split ``line`` on the delimiters, keeping empty tokens."""
        # Byte replacements and a one-character split avoid compiling a regex for every row.
        for separator in self.value.replace(" ", ""):
            line = F.replace(line, F.lit(separator), F.lit(" "))
        return F.split(line, " ")


def lines_of(text: Column) -> Column:
    """Split ``text`` into lines like a text file reader; return null if it is null or empty."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.when(text != "", F.split(F.regexp_replace(normalized, r"\n\z", ""), "\n"))


def format_tsv_line(word: Column, count: Column) -> Column:
    """Format a word count as ``word<TAB>count``."""
    return F.concat(word, F.lit("\t"), count.cast("string"))


def format_tuple_line(word: Column, count: Column) -> Column:
    """Format a word count as the Python repr ``('word', count)``, for ``ast.literal_eval``."""
    return F.concat(
        F.lit("("),
        to_python_literal(word),
        F.lit(", "),
        count.cast("string"),
        F.lit(")"),
    )


def to_python_literal(text: Column) -> Column:
    """Format ``text`` as a Python string literal."""
    escaped = text
    for character, escape in _SHORT_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    characters = F.regexp_extract_all(escaped, F.lit("(?s)."), 0)
    escaped = F.when(
        text.rlike(_UNPRINTABLE),
        F.array_join(F.transform(characters, _escape_unprintable), ""),
    ).otherwise(escaped)
    return F.when(
        text.contains("'") & ~text.contains('"'),
        F.concat(F.lit('"'), escaped, F.lit('"')),
    ).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def _escape_unprintable(character: Column) -> Column:
    code = F.conv(F.hex(F.encode(character, "UTF-32")), 16, 10).cast("int")
    fmt = (
        F.when(code < 0x100, "\\x%02x")
        .when(code < 0x10000, "\\u%04x")
        .otherwise("\\U%08x")
    )
    return F.when(character.rlike(_UNPRINTABLE), F.printf(fmt, code)).otherwise(
        character
    )
