"""DuckDB fragments shared by the SQL statements that tests compare the queries with."""

from __future__ import annotations

from collections.abc import Iterable


def render_per_column(
    template: str, columns: Iterable[str], joiner: str = " UNION ALL "
) -> str:
    """The template once per column, with ``{c}`` as its name and ``{i}`` as its position."""
    return joiner.join(template.format(c=name, i=i) for i, name in enumerate(columns))


def as_double_sql(value: str) -> str:
    """The value as a double, with NaN as null."""
    return f"(CASE WHEN NOT isnan(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def numeric_level_sql(value: str) -> str:
    """The category level of a number."""
    return f"coalesce(trunc({as_double_sql(value)})::BIGINT, -9999999)"


def table_columns_sql(table: str) -> str:
    """``column_name``, ``data_type`` and position ``i`` of a table's columns."""
    return f"""(SELECT column_name, ordinal_position AS i,
                       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                      ELSE lower(data_type) END AS data_type
                FROM information_schema.columns WHERE table_name = '{table}' AND column_name <> 'id')"""


def unpivot_sql(table: str) -> str:
    """One row per id and column, with the value as ``text`` and, if numeric, as ``x``; both null if missing."""
    return f"""(SELECT id, column_name, data_type, i,
                       CASE WHEN data_type <> 'string' THEN {as_double_sql("try_cast(raw AS DOUBLE)")} END AS x,
                       CASE WHEN data_type = 'string' OR x IS NOT NULL THEN raw END AS text
                FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM {table})
                     UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE id)))
                JOIN {table_columns_sql(table)} USING (column_name))"""


def contiguous_folds_sql(source: str) -> str:
    """The rows of a source with ``kfold``: five consecutive folds in id order."""
    return f"(SELECT *, (ntile(5) OVER (ORDER BY id) - 1)::INT AS kfold FROM {source})"


def quantile_bins_sql(source: str, parts: str = "10") -> str:
    """The rows of a source with columns ``g`` and ``x``, each with the ``bin`` of x among its group's quantiles."""
    return f"""(WITH source AS {source},
                sorted AS (SELECT g, list(x ORDER BY x) AS xs, {parts} AS q FROM source GROUP BY g),
                steps AS (SELECT g, xs, q, unnest(range(q + 1)) * (len(xs) - 1) AS step FROM sorted),
                pairs AS (SELECT g, xs[step // q + 1] AS a, coalesce(xs[step // q + 2], a) AS b,
                                 a + (b - a) * ((step % q) / q) AS edge FROM steps),
                edges AS (SELECT g, list_sort(list(DISTINCT edge)) AS es FROM pairs GROUP BY g)
                SELECT source.*, greatest(len(list_filter(es, lambda e: e < x)) - 1, 0)::INT AS bin
                FROM source JOIN edges USING (g))"""


def stratified_folds_sql(source: str) -> str:
    """The rows of a source with columns ``id`` and ``stratum``, each with its stratified, unshuffled ``kfold``."""
    return f"""(WITH ranked AS (SELECT *, min(id) OVER (PARTITION BY stratum) AS first_id,
                                     row_number() OVER (PARTITION BY stratum ORDER BY id) AS r FROM {source}),
                dealt AS (SELECT stratum, (row_number() OVER (ORDER BY first_id, id) - 1) % 5 AS kfold FROM ranked),
                hands AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY kfold) AS r FROM dealt)
                SELECT ranked.*, kfold::INT AS kfold FROM ranked JOIN hands USING (stratum, r))"""


def equal_width_bin_sql(bins: int) -> str:
    """The equal-width bin of ``x`` between ``low`` and ``high``."""
    return f"(CASE WHEN high > low THEN least(floor((x - low) * {bins} / (high - low)), {bins - 1}) ELSE 0 END)::INT"


def histogram_sql(source: str, bins: int) -> str:
    """The equal-width histogram of ``x`` for each ``g`` of a source."""
    return f"""(WITH v AS (SELECT g, x, min(x) OVER w AS low, max(x) OVER w AS high
                         FROM {source} WHERE x IS NOT NULL WINDOW w AS (PARTITION BY g))
                SELECT g, b::INT AS bin, low + b * (high - low) / {bins} AS lo,
                       low + (b + 1) * (high - low) / {bins} AS hi,
                       count(*) FILTER (WHERE {equal_width_bin_sql(bins)} = b) AS n_rows,
                       n_rows / nullif(count(*) * (high - low) / {bins}, 0) AS density
                FROM (SELECT *, unnest(range({bins})) AS b FROM v) GROUP BY g, b, low, high)"""
