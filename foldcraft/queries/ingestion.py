"""Queries for raw file ingestion and schema validation of scoring data against the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.csvtext import MISSING_TOKENS
from foldcraft.operators.frames import with_mapped_column
from foldcraft.operators.schema import SchemaSnapshot, conform
from foldcraft.plans.ingest import ingest_uploads
from foldcraft.queries.datasets import (
    FLOWER_NUMERIC_COLUMNS,
    SPECIES,
    flowers,
    table,
    table_path,
)
from foldcraft.queries.sql_parts import (
    unpivot_sql,
    table_columns_sql,
    render_per_column,
    as_double_sql,
)
from foldcraft.runtime import new_run_dir
from foldcraft.sources.uploads import infer_upload_types

APPLICATION_COLUMNS = {
    "id": "bigint",
    "age": "bigint",
    "income": "bigint",
    "emp_years": "double",
    "loan_intent": "string",
    "loan_amount": "bigint",
    "interest_rate": "double",
    "remark": "string",
}

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = f"""
    split AS (
        SELECT file_id, line_no,
               CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),)*') THEN
                   list_transform(regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
                                  lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
               END AS fields
        FROM (SELECT DISTINCT * FROM loan_csv_lines WHERE line_text <> '')),
    headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 0),
    records AS (
        SELECT file_id, line_no, names,
               list_transform(fields, lambda f: CASE WHEN f NOT IN {MISSING_TOKENS} THEN f END) AS fields
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 0)"""
_AS_INTEGER = (
    "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) END"
)
_AS_NUMBER = r"""CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN try_cast({c} AS DOUBLE) END"""
_TYPED = {
    name: {"bigint": _AS_INTEGER, "double": _AS_NUMBER, "string": "{c}"}[
        data_type
    ].format(c=f"raw_{name}")
    for name, data_type in APPLICATION_COLUMNS.items()
}


def csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest loan application CSVs with differing headers into one typed table, with a parse status per record."""
    lines_path = table_path(sf_dir, "loan_csv_lines")
    return ingest_uploads(
        spark, lines_path, new_run_dir(spark, "applications"), APPLICATION_COLUMNS
    )


CSV_INGEST_SQL = f"""
    WITH {_SPLIT_LINES},
    named AS (SELECT *, {render_per_column("fields[list_position(names, '{c}')] AS raw_{c}", APPLICATION_COLUMNS, ", ")}
              FROM records)
    SELECT file_id, line_no,
           CASE WHEN NOT coalesce(list_contains(names, 'id'), false) THEN 'no_id'
                WHEN fields IS NULL OR len(fields) > len(names) THEN 'malformed'
                WHEN raw_id IS NULL
                     OR {" OR ".join(f"(raw_{name} IS NOT NULL AND {value} IS NULL)" for name, value in _TYPED.items())}
                THEN 'bad_value' ELSE 'ok' END AS status,
           {", ".join(f"CASE WHEN status = 'ok' THEN {value} END AS {name}" for name, value in _TYPED.items())}
    FROM named"""


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all its lines."""
    return infer_upload_types(table(spark, sf_dir, "loan_csv_lines"))


CSV_INFER_TYPES_SQL = f"""
    WITH {_SPLIT_LINES},
    places AS (SELECT file_id, unnest(range(len(names))) AS pos, unnest(names) AS column_name FROM headers),
    cells AS (SELECT places.*, line_no, fields[pos + 1] AS f
              FROM places LEFT JOIN records ON places.file_id = records.file_id AND len(fields) <= len(names))
    SELECT file_id, pos::INT AS pos, column_name, count(line_no) AS n_records, n_records - count(f) AS n_missing,
           CASE WHEN n_records = 0 THEN 'string'
                WHEN count({_AS_INTEGER.format(c="f")}) = n_records THEN 'long'
                WHEN count({_AS_NUMBER.format(c="f")}) = count(f) THEN 'double' ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_id, pos, column_name"""


def schema_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the house feature types and category levels as JSON, then reload and summarise the snapshot."""
    path = new_run_dir(spark, "house-schema")
    SchemaSnapshot.of(table(spark, sf_dir, "house_train"), exclude=["saleprice"]).save(
        path
    )
    return SchemaSnapshot.load(spark, path).overview()


SCHEMA_SNAPSHOT_SQL = f"""
    SELECT column_name, (rank() OVER (ORDER BY i) - 1)::INT AS pos, data_type, bool_or(text IS NULL) AS has_missing,
           CASE WHEN data_type = 'string'
                THEN coalesce(list_sort(list(DISTINCT text) FILTER (WHERE text IS NOT NULL)), []) END AS levels
    FROM {unpivot_sql("house_train")} WHERE column_name <> 'saleprice' GROUP BY column_name, i, data_type"""


def schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift in the house test set: missing, extra or retyped columns, nulls and unseen categories."""
    snapshot = SchemaSnapshot.of(
        table(spark, sf_dir, "house_train"), exclude=["saleprice"]
    )
    return snapshot.check(table(spark, sf_dir, "house_test").drop("saleprice"))


SCHEMA_CHECK_SQL = f"""
    WITH known AS (SELECT DISTINCT column_name, text, true AS is_known FROM {unpivot_sql("house_train")}),
    test AS (SELECT column_name, data_type, count(*) - count(text) AS n_missing,
                    count(text) FILTER (WHERE is_known IS NULL) AS n_unseen
             FROM {unpivot_sql("house_test")} LEFT JOIN known USING (column_name, text) GROUP BY ALL)
    SELECT column_name,
           CASE WHEN test.data_type IS NULL THEN 'missing' WHEN train.data_type IS NULL THEN 'extra'
                WHEN test.data_type <> train.data_type THEN 'retyped' ELSE 'ok' END AS status,
           n_missing, CASE WHEN test.data_type = 'string' AND train.data_type = 'string' THEN n_unseen END AS n_unseen
    FROM {table_columns_sql("house_train")} AS train FULL JOIN test USING (column_name) WHERE column_name <> 'saleprice'"""


def schema_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the house test set to the training schema, filling missing numeric values with 0."""
    features_df = table(spark, sf_dir, "house_train").drop("id", "saleprice")
    return conform(table(spark, sf_dir, "house_test"), features_df.schema)


_WHOLE_NUMBERS = """mssubclass lotarea overallqual overallcond yearbuilt yearremodadd bsmtarea floor1area floor2area
    livingarea heatedarea taxedarea bsmtfullbath bsmthalfbath fullbath halfbath bedroomabvgr kitchenabvgr totrmsabvgrd
    fireplaces garagecars garagearea enclosedporch threessnporch screenporch poolarea parcels mosold yrsold""".split()
_FRACTIONS = ("lotfrontage", "masvnrarea", "garageyrblt", "deckarea")
SCHEMA_CONFORM_SQL = f"""
    SELECT * EXCLUDE (agentnote) REPLACE (
        {render_per_column("coalesce(trunc(" + as_double_sql("{c}") + "), 0)::BIGINT AS {c}", _WHOLE_NUMBERS, ", ")},
        {render_per_column("coalesce(" + as_double_sql("{c}") + ", 0) AS {c}", _FRACTIONS, ", ")})
    FROM house_test"""


def flower_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the flower measurement arrays into named columns and map class labels to species names."""
    return with_mapped_column(flowers(spark, sf_dir), "target", SPECIES, "target_name")


FLOWER_FEATURE_TABLE_SQL = f"""
    SELECT id, {render_per_column(as_double_sql("measures[{i} + 1]") + " AS {c}", FLOWER_NUMERIC_COLUMNS, ", ")}, target,
           CASE target WHEN 0 THEN 'Setosa' WHEN 1 THEN 'Versicolour' WHEN 2 THEN 'Virginica' END AS target_name
    FROM flowers"""
