"""Detect personal data (PII) in text in linear time using built-in Spark functions.

Patterns avoid restarting inside a character run where they could have matched earlier, and use
possessive quantifiers wherever backtracking cannot help. Long runs therefore cause neither
backtracking nor deep recursion.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Every match of the patterns above contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

CARD_DIGITS = (14, 19)
PHONE_DIGITS = (10, 15)


def find_matches(
    texts: DataFrame, patterns: Mapping[str, str | Column], context_words: int = 0
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each kind's pattern.

    Each row has ``doc_id``, ``kind``, ``value``, ``start`` (in code points), ``byte_start`` and
    ``context``: the words on both sides, stopping at adjacent matches of the same kind.
    """
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
            F.split("text", pattern).alias("before"),
        )
        for kind, pattern in patterns.items()
    ]
    after = F.slice("before", 2, F.size("before")).alias("after")
    context = F.concat_ws(
        " ",
        F.substring_index("match.before", " ", -context_words - 1),
        F.substring_index("match.after", " ", context_words + 1),
    )
    matches = (
        texts.select("doc_id", F.inline(F.array(*match_structs)))
        .select(
            "doc_id",
            "kind",
            F.posexplode(F.arrays_zip("value", "before", after)).alias(
                "number", "match"
            ),
        )
        .filter(F.col("match.value").isNotNull())
    )
    window = Window.partitionBy("doc_id", "kind").orderBy("number")
    start, byte_start = (
        F.sum(len_fn("match.before") + len_fn("match.value")).over(window)
        - len_fn("value")
        for len_fn in (F.length, F.octet_length)
    )
    return matches.withColumns(
        {"value": F.col("match.value"), "context": context}
    ).select(
        "doc_id",
        "kind",
        "value",
        start.alias("start"),
        byte_start.alias("byte_start"),
        "context",
    )


def is_valid_match(kind: Column, value: Column) -> Column:
    """Return whether a match passes the kind-specific checks that its regex cannot express."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    octets_in_range = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            F.length(digits).between(*CARD_DIGITS) & _passes_luhn(digits),
        )
        .when(kind == "phone", F.length(digits).between(*PHONE_DIGITS))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    doubled = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    total = F.aggregate(
        doubled, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return total % 10 == 0
