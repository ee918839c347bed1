"""SQL expressions for CSV parsing: field splitting, missing value detection and type inference."""

from __future__ import annotations

from foldcraft.functions.sqltext import literal

# Missing value markers that DataFrame libraries commonly accept in CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack for any line length.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
# Matches a line that ends inside a quoted field. A mid-field quote, as in 5" screen, is not an opening quote.
OPEN_LINE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_csv_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields, or null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({FIELD_PATTERN}),')}, 1)"
    )
    unquote = """IF(startswith(_raw, '"'), replace(substr(_raw, 2, length(_raw) - 2), '""', '"'), _raw)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                    WHEN {line} RLIKE {literal(LINE_PATTERN)} THEN transform({raw_fields}, _raw -> {unquote}) END"""


def null_if_missing(field: str) -> str:
    """Replace the field with null if it is one of ``MISSING_TOKENS``."""
    return f"IF({field} IN ({', '.join(map(literal, MISSING_TOKENS))}), NULL, {field})"


def parse_field(field: str, data_type: str) -> str:
    """Parse the field as a bigint, double or string. Invalid values become null."""
    if data_type == "string":
        return field
    patterns = {"bigint": INTEGER_PATTERN, "double": NUMBER_PATTERN}
    if data_type not in patterns:
        raise ValueError(f"CSV fields are bigint, double or string, not {data_type}.")
    return f"IF({field} RLIKE {literal(patterns[data_type])}, try_cast({field} AS {data_type}), NULL)"


def inferred_type(field: str) -> str:
    """Build an aggregate that infers the narrowest type for all values. A null promotes integers to doubles."""
    type_rank = f"""CASE WHEN {parse_field(field, "bigint")} IS NOT NULL THEN 0
                     WHEN {field} IS NULL OR {field} RLIKE {literal(NUMBER_PATTERN)} THEN 1 ELSE 2 END"""
    return f"CASE max({type_rank}) WHEN 0 THEN 'long' WHEN 1 THEN 'double' ELSE 'string' END"
