"""String expressions for join keys, hashes and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
    when,
)


def match_key(title_col: str, artist_col: str, duration_col: str) -> Column:
    """Build the play-to-song join key by concatenating title, artist and duration in seconds without a separator.

    If any input is null, the key is null and matches nothing.
    """
    return concat(title_col, artist_col, format_decimal(duration_col))


def format_decimal(column: str) -> Column:
    """Format a double in its shortest decimal form, such as 215.0 or 0.0005; a plain cast would give 5.0E-4."""
    digits = f"trim(TRAILING '0' FROM replace(substring_index(string(abs({column})), 'E', 1), '.', ''))"
    exponent = f"try_cast(substring_index(string({column}), 'E', -1) AS int)"
    sign = f"if({column} < 0, '-', '')"
    decimals = f"nullif(substr({digits}, {exponent} + 2), '')"
    return expr(f"""CASE
        WHEN abs({column}) > 0 AND abs({column}) < 1e-3 THEN {sign} || '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN abs({column}) >= 1e7 AND abs({column}) < double('inf')
            THEN {sign} || rpad({digits}, {exponent} + 1, '0') || '.' || nvl({decimals}, '0')
        ELSE string({column})
    END""")


def fingerprint(*values: Column) -> Column:
    """Return a deterministic SHA-256 hex digest of the values.

    Each value is length-prefixed, so null differs from an empty string and ("ab", "c") from
    ("a", "bc"). Pass timestamps as epoch values, since casting them to string uses the session time zone.
    """
    strings = [value.cast("string") for value in values]
    encoded = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in strings
    ]
    return sha2(concat(*encoded), 256)


def normalize_text(text_col: str) -> Column:
    """Lowercase and trim the text, and collapse consecutive spaces."""
    return regexp_replace(trim(lower(text_col)), " {2,}", " ")


def platform(user_agent_col: str) -> Column:
    """Extract the device platform: the first item in a user agent's first parentheses, or 'unknown'."""
    platform_name = trim(regexp_extract(user_agent_col, r"\(([^;)]*)", 1))
    return when(platform_name != "", platform_name).otherwise("unknown")
