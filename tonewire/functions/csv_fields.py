"""Field extraction for single-line RFC 4180 CSV records.

``from_csv`` is avoided because it misparses unmatched quotes, carriage returns and NUL characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content of a quoted field. Possessive quantifiers avoid a backtracking stack on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_SKIPPED_FIELD = f'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+,'


def extract_csv_field(line: Column | str, index: int) -> Column:
    """Return the untrimmed field at zero-based ``index``, or null if it is empty or missing.

    Inside quotes, commas are literal and a doubled quote is an escaped quote. An unclosed quoted
    field extends to the end of the line. Backslashes are always literal.
    """
    pattern = f'^{_SKIPPED_FIELD * index}(?:"({_QUOTED_TEXT})"?+)?+([^,]*+)'
    quoted = F.replace(F.regexp_extract(line, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.regexp_extract(line, pattern, 2)
    return F.nullif(F.concat(quoted, unquoted), F.lit(""))
