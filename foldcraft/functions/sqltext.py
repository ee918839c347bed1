"""Helpers for building SQL strings with safely escaped identifiers and literals.

Operators build one expression per column, often for hundreds of columns. Parsing an expression from a string
takes a single JVM call, whereas the ``Column`` API takes dozens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

# Up to this many cut points, a CASE WHEN chain is faster than a binary search.
MAX_CHAINED_CUTS = 16
MAX_FUSED_ELEMENTS = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Format a Python value as a SQL literal. Integers map to BIGINT, lists to arrays and tuples to structs."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, Integral):
        return f"{value}L"
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, list):
        return array_expr(map(literal, value))
    if isinstance(value, tuple):
        return f"struct({', '.join(map(literal, value))})"
    text = str(value)
    if text.isprintable() and not any(char in text for char in "'\\$"):
        return f"'{text}'"
    # A hex literal bypasses the parser's escape handling and ${variable} substitution.
    return f"string(X'{text.encode().hex()}')"


def array_expr(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def split_codegen_exprs(exprs: Sequence[str]) -> list[str]:
    """Rewrite a wide projection so that Spark splits its generated code into many small methods.

    Whole-stage codegen would emit a single method that is too large to JIT-compile and runs about five times
    slower. Spark skips it for projections that contain a lambda, so the last expression is wrapped in a no-op one.
    """
    if len(exprs) <= MAX_FUSED_ELEMENTS:
        return list(exprs)
    return [*exprs[:-1], f"transform(array({exprs[-1]}), _same -> _same)[0]"]


def wide_array_expr(exprs: Sequence[str]) -> str:
    """Build an array from a potentially large number of expressions; see :func:`split_codegen_exprs`."""
    return array_expr(split_codegen_exprs(exprs))


def stack_expr(rows: Sequence[Sequence[str]], column_names: Sequence[str]) -> str:
    """Build a ``stack`` generator that expands each input row into the given rows of expressions."""
    stack_args = ", ".join(expr for row in rows for expr in row)
    return (
        f"stack({len(rows)}, {stack_args}) AS ({', '.join(map(quoted, column_names))})"
    )


def count_cuts_below(value: str, cuts: Sequence, data_type: str = "double") -> str:
    """Count the cut points strictly below ``value``. ``cuts`` must be ascending and the value must not be null."""
    if not cuts:
        return "int(0)"
    if len(cuts) <= MAX_CHAINED_CUTS:
        branches = (
            f"WHEN {value} <= CAST({literal(cut)} AS {data_type}) THEN {i}"
            for i, cut in enumerate(cuts)
        )
        return f"CASE {' '.join(branches)} ELSE {len(cuts)} END"
    cuts_array = f"CAST({literal(list(cuts))} AS array<{data_type}>)"
    strides = array_expr(
        str(1 << bit) for bit in reversed(range(len(cuts).bit_length()))
    )
    search_step = f"IF(get({cuts_array}, _passed + _stride - 1) < {value}, _passed + _stride, _passed)"
    return f"aggregate({strides}, 0, (_passed, _stride) -> {search_step})"


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Make column names unique by suffixing duplicates with ``~2``, ``~3``, etc. Ignores case, as Spark does."""
    seen = {name.lower() for name in reserved_names}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}~{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
