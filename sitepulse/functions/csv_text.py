"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader applies one column order to all files and treats empty and missing fields alike.
Column order varies by site and the distinction matters, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving any quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's surrounding quotes and unescape its doubled quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
