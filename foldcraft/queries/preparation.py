"""Queries for imputation, binning, categorical encoding and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.sqltext import literal, quoted, stack_expr
from foldcraft.operators import encoding, quantiles
from foldcraft.operators.cleaning import apply_bins, fill_missing, with_class_weights
from foldcraft.operators.encoding import CategoricalEncoder, encode_jointly
from foldcraft.operators.folds import kfold
from foldcraft.operators.frames import (
    ORIGIN_COL,
    ORIGIN_INDEX_COL,
    feature_columns,
    union_sources,
    with_constants,
)
from foldcraft.operators.leak_free import (
    with_out_of_fold_codes,
    with_out_of_fold_scaling,
)
from foldcraft.operators.scaling import Standardizer
from foldcraft.plans.reports import log
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    FOLDS,
    HOUSE_DECADE_BINS,
    HOUSE_FILL_VALUES,
    HOUSE_ORDINAL_LEVELS,
    HOUSE_NUMERIC_COLUMNS,
    HOUSE_NOMINAL_COLUMNS,
    LOAN_STRING_COLUMNS,
    house_preprocessor,
    table,
)
from foldcraft.queries.sql_parts import (
    unpivot_sql,
    contiguous_folds_sql,
    render_per_column,
    as_double_sql,
    numeric_level_sql,
)
from foldcraft.runtime import new_run_dir
from foldcraft.sources.bundles import load_model, save_model
from foldcraft.sources.tables import write_csv

CAR_CODES = {
    "seller_id": "seller_code",
    "model": "model_code",
    "engine": "engine_code",
    "litres": "litres_code",
    "ext_color": "ext_color_code",
    "clean_title": "clean_title_code",
}
CAR_BITS = {"seller_id": "seller_bits", "model": "model_bits", "engine": "engine_bits"}
NOMINAL_CATEGORIES = ("nom_0", "nom_1", "nom_2", "nom_3", "nom_4", "nom_5")


def _levels_sql(name: str) -> str:
    """Build SQL that unpivots a table and adds ``level``, a sort key ordering numbers by value and text by code point."""
    return f"""(SELECT *, CASE WHEN data_type = 'string' THEN {{'n': 0::BIGINT, 't': coalesce(text, 'nan')}}
                             ELSE {{'n': {numeric_level_sql("x")}, 't': ''}} END AS level FROM {unpivot_sql(name)})"""


def _train_test_levels_sql(train: str, test: str) -> str:
    return f"(SELECT 'train' AS origin, * FROM {_levels_sql(train)} UNION ALL SELECT 'test', * FROM {_levels_sql(test)})"


def _spread(value_expr: str, outputs: dict[str, str]) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (WHERE column_name = '{name}') AS {alias}"
        for name, alias in outputs.items()
    )


def _binary_digits_sql(columns: Sequence[str]) -> str:
    digit_exprs = (f"IF({quoted(name)} = 1, '1', '0')" for name in columns)
    return f"concat({', '.join(digit_exprs)})"


def impute_and_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing lot frontage and masonry veneer area with 0, and bin the remodel and garage years by decade."""
    houses_df = table(spark, sf_dir, "house_train").select(
        "id", *HOUSE_FILL_VALUES, *HOUSE_DECADE_BINS
    )
    return apply_bins(fill_missing(houses_df, HOUSE_FILL_VALUES), HOUSE_DECADE_BINS)


_DECADE = """CASE WHEN {c} >= 1900 AND {c} < 2010
                  THEN printf('%d-%02d', floor({c} / 10)::INT * 10, (floor({c} / 10)::INT * 10 + 9) % 100) END"""
IMPUTE_AND_BIN_SQL = f"""
    SELECT id, {render_per_column("coalesce(" + as_double_sql("{c}") + ", 0) AS {c}", HOUSE_FILL_VALUES, ", ")},
           coalesce({_DECADE.format(c="yearremodadd")}, 'no_remod') AS yearremodadd_binned,
           coalesce({_DECADE.format(c="garageyrblt")}, 'no_garage') AS garageyrblt_binned
    FROM house_train"""


def equal_width_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each house to one of twenty equal-width price bins."""
    binned_df = quantiles.equal_width_bins(
        table(spark, sf_dir, "house_train"), "saleprice", 20
    )
    return binned_df.select("id", "bin", "lo", "hi")


EQUAL_WIDTH_BINS_SQL = """
    SELECT id, (CASE WHEN span > 0 THEN greatest(ceil((saleprice - low) * 20 / span) - 1, 0) ELSE 0 END)::INT AS bin,
           low + bin * span / 20 - (CASE WHEN bin = 0 THEN 0.001 * span ELSE 0 END) AS lo,
           low + (bin + 1) * span / 20 AS hi
    FROM (SELECT id, saleprice, min(saleprice) OVER () AS low, max(saleprice) OVER () - low AS span FROM house_train)"""


def encoding_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cardinality of each car feature column and the encoding it would use."""
    cars_df = table(spark, sf_dir, "car_train")
    return encoding.encoding_plan(
        cars_df, feature_columns(cars_df, exclude=["id", "price"])
    )


ENCODING_PLAN_SQL = f"""
    SELECT column_name, count(DISTINCT level) AS n_levels,
           CASE WHEN n_levels <= 5 THEN 'one_hot' ELSE 'binary' END AS encoding_kind,
           (CASE WHEN n_levels <= 5 THEN n_levels ELSE length(bin(n_levels)) END)::INT AS width
    FROM {_levels_sql("car_train")} WHERE column_name <> 'price' GROUP BY column_name"""


def joint_label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the loan string columns with codes shared by the training and test sets."""
    train_df = table(spark, sf_dir, "loan_train")
    test_df = table(spark, sf_dir, "loan_test")
    joint_encoding = encode_jointly(train_df, test_df, LOAN_STRING_COLUMNS, "label")
    save_model(spark, joint_encoding.encoder, new_run_dir(spark, "loan-codes"))
    return joint_encoding.stack.select(
        ORIGIN_COL, "id", *LOAN_STRING_COLUMNS, "loan_status"
    )


JOINT_LABEL_ENCODE_SQL = f"""
    WITH coded AS (SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY level) - 1 AS code
                   FROM {_train_test_levels_sql("loan_train", "loan_test")})
    SELECT origin, id, {_spread("code", dict(zip(LOAN_STRING_COLUMNS, LOAN_STRING_COLUMNS)))},
           (max(x) FILTER (WHERE column_name = 'loan_status'))::INT AS loan_status
    FROM coded GROUP BY origin, id"""


def label_encode_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a sorted label encoder on the car training set, then apply it to the deduplicated test set."""
    path = new_run_dir(spark, "car-codes")
    save_model(
        spark,
        CategoricalEncoder(label=list(CAR_CODES)).fit(
            table(spark, sf_dir, "car_train")
        ),
        path,
    )
    test_df = table(spark, sf_dir, "car_test")
    deduplicated_df = test_df.select(
        "id", *(name for name in CAR_CODES if name in test_df.columns)
    ).distinct()
    return (
        load_model(spark, path)
        .transform(deduplicated_df)
        .select("id", *CAR_CODES)
        .withColumnsRenamed(CAR_CODES)
    )


LABEL_ENCODE_NEW_ROWS_SQL = f"""
    WITH codes AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS code
                   FROM (SELECT DISTINCT column_name, level FROM {_levels_sql("car_train")})),
    new AS (SELECT id, column_name, level FROM {_levels_sql("car_test")}
            UNION ALL SELECT id, 'clean_title', {{'n': 0, 't': '-9999999'}} FROM car_test)
    SELECT id, {_spread("coalesce(code, -1)", CAR_CODES)}
    FROM new LEFT JOIN codes USING (column_name, level) GROUP BY id"""


def ordinal_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each ordinal house column as the index of its value in the declared level order."""
    houses_df = table(spark, sf_dir, "house_train").select("id", *HOUSE_ORDINAL_LEVELS)
    return (
        CategoricalEncoder(ordinal=HOUSE_ORDINAL_LEVELS)
        .fit(houses_df)
        .transform(houses_df)
    )


_POSITIONS = (
    f"WHEN '{name}' THEN list_position({list(levels)}, level.t)"
    for name, levels in HOUSE_ORDINAL_LEVELS.items()
)
_RANK = f"coalesce(CASE column_name {' '.join(_POSITIONS)} END - 1, -1)"
ORDINAL_ENCODE_SQL = f"""
    SELECT id, {_spread("place", dict(zip(HOUSE_ORDINAL_LEVELS, HOUSE_ORDINAL_LEVELS)))}
    FROM (SELECT *, {_RANK}::INT AS place FROM {_levels_sql("house_train")}) GROUP BY id"""


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a high-cardinality one-hot encoder on the training set and return each train and test row's non-zero indices."""
    train_df = table(spark, sf_dir, "category_train")
    test_df = table(spark, sf_dir, "category_test")
    encoder = CategoricalEncoder(one_hot=NOMINAL_CATEGORIES).fit(train_df)
    write_csv(
        encoder.indicator_names(spark), f"{new_run_dir(spark, 'indicators')}/names.csv"
    )
    encoded_df = encoder.sparse_indicators(
        union_sources({"train": train_df, "test": test_df})
    )
    return encoded_df.selectExpr(
        ORIGIN_COL, "id", f"{encoder.indicator_count} AS width", "ones"
    )


ONE_HOT_ENCODE_SQL = f"""
    WITH cells AS (SELECT * FROM {_train_test_levels_sql("category_train", "category_test")} WHERE column_name IN {NOMINAL_CATEGORIES}),
    indicators AS (SELECT *, (row_number() OVER (ORDER BY column_name, level) - 1)::INT AS place
                   FROM (SELECT DISTINCT column_name, level FROM cells WHERE origin = 'train'))
    SELECT origin, id, (SELECT count(*) FROM indicators)::INT AS width,
           coalesce(list(place ORDER BY place) FILTER (WHERE place IS NOT NULL), []) AS ones
    FROM cells LEFT JOIN indicators USING (column_name, level) GROUP BY origin, id"""


def binary_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binary-encode seller, model and engine as bit strings, numbering levels in order of first appearance."""
    cars_df = table(spark, sf_dir, "car_train").select("id", *CAR_BITS)
    encoder = CategoricalEncoder(binary=list(CAR_BITS)).fit(cars_df)
    bit_exprs = (
        f"{_binary_digits_sql([digit.name for digit in encoder.features_of(name)])} AS {alias}"
        for name, alias in CAR_BITS.items()
    )
    return encoder.transform(cars_df).selectExpr("id", *bit_exprs)


BINARY_ENCODE_SQL = f"""
    WITH cells AS (SELECT *, min(id) OVER (PARTITION BY column_name, level) AS first_id
                   FROM {_levels_sql("car_train")} WHERE column_name IN {tuple(CAR_BITS)}),
    coded AS (SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY first_id) AS code FROM cells),
    written AS (SELECT *, lpad(bin(code), length(bin(max(code) OVER (PARTITION BY column_name)))::INT, '0') AS bits
                FROM coded)
    SELECT id, {_spread("bits", CAR_BITS)} FROM written GROUP BY id"""


def joint_auto_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the training and test sets jointly: one-hot for low-cardinality columns, binary for the rest."""
    train_df = table(spark, sf_dir, "category_train")
    test_df = with_constants(table(spark, sf_dir, "category_test"), {"target": -1})
    encoded_df = encode_jointly(
        train_df, test_df, feature_columns(train_df, exclude=["id", "target"]), "auto"
    ).stack
    bit_cols = encoded_df.drop(ORIGIN_COL, ORIGIN_INDEX_COL, "id", "target").columns
    return encoded_df.selectExpr(
        ORIGIN_COL, "id", "target", f"{_binary_digits_sql(bit_cols)} AS bits"
    )


JOINT_AUTO_ENCODE_SQL = f"""
    WITH cells AS (SELECT * FROM {_train_test_levels_sql("category_train", "category_test")}),
    levels AS (SELECT column_name, level, min(i) AS place, min((origin = 'test', id)) AS first_seen
               FROM cells WHERE column_name <> 'target' GROUP BY column_name, level),
    ranked AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS k,
                      row_number() OVER (PARTITION BY column_name ORDER BY level) AS by_size,
                      row_number() OVER (PARTITION BY column_name ORDER BY first_seen) AS by_age FROM levels),
    written AS (SELECT *, CASE WHEN k <= 5 THEN repeat('0', by_size - 1) || '1' || repeat('0', k - by_size)
                               ELSE lpad(bin(by_age), length(bin(k))::INT, '0') END AS digits FROM ranked)
    SELECT origin, id, coalesce(max(x) FILTER (WHERE column_name = 'target'), -1)::INT AS target,
           string_agg(digits, '' ORDER BY k > 5, place) AS bits
    FROM cells LEFT JOIN written USING (column_name, level) GROUP BY origin, id"""


def mixed_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ordinal, one-hot, binary and automatic encodings together, and return test loan features in long format."""
    encoder = CategoricalEncoder(
        ordinal={"loan_grade": list("ABCDEFG")},
        one_hot=["home_ownership"],
        binary=["branch"],
        auto=["loan_intent", "prior_default"],
    ).fit(table(spark, sf_dir, "loan_train"))
    encoded_df = encoder.transform(
        table(spark, sf_dir, "loan_test").select(
            "id", "loan_amount", *LOAN_STRING_COLUMNS
        )
    )
    feature_names = ["loan_amount", *(feature.name for feature in encoder.features())]
    stack_rows = [
        (str(pos), literal(feature_names[pos]), f"double({quoted(name)})")
        for pos, name in enumerate(encoded_df.columns[1:])
    ]
    return encoded_df.selectExpr(
        "id", stack_expr(stack_rows, ("pos", "feature", "feature_value"))
    )


MIXED_ENCODE_SQL = f"""
    WITH levels AS (SELECT column_name, level, min(id) AS first_id FROM {_levels_sql("loan_train")}
                    WHERE data_type = 'string' AND column_name <> 'loan_grade' GROUP BY ALL),
    ranked AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS k, length(bin(k)) AS n_digits,
                      row_number() OVER (PARTITION BY column_name ORDER BY level) AS by_size,
                      row_number() OVER (PARTITION BY column_name ORDER BY first_id) AS by_age,
                      CASE column_name WHEN 'home_ownership' THEN 0 WHEN 'branch' THEN 1
                                       ELSE 2 + (k > 5)::INT END AS block
               FROM levels),
    outputs AS (SELECT column_name, block, by_size AS step, column_name || '_' || level.t AS feature
                FROM ranked WHERE block % 2 = 0
                UNION ALL SELECT column_name, block, by_size, column_name || '_' || (by_size - 1)
                FROM ranked WHERE block % 2 = 1 AND by_size <= n_digits),
    placed AS (SELECT *, (row_number() OVER (ORDER BY block, column_name, step) + 1)::INT AS pos FROM outputs)
    SELECT id, pos, feature,
           coalesce(CASE WHEN placed.block % 2 = 0 THEN (by_size = step)::INT
                         ELSE (by_age >> (n_digits - step)) & 1 END, 0)::DOUBLE AS feature_value
    FROM {_levels_sql("loan_test")} JOIN placed USING (column_name) LEFT JOIN ranked USING (column_name, level)
    UNION ALL SELECT id, 0, 'loan_amount', loan_amount FROM loan_test
    UNION ALL SELECT id, 1, 'loan_grade', coalesce(list_position({list("ABCDEFG")}, loan_grade) - 1, -1)
    FROM loan_test"""


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise the numeric car columns to zero mean and unit variance, saving the fitted scaler for new data."""
    cars_df = table(spark, sf_dir, "car_train").select("id", *CAR_NUMERIC_COLUMNS)
    scaler = Standardizer(CAR_NUMERIC_COLUMNS).fit(cars_df)
    save_model(spark, scaler, new_run_dir(spark, "car-scales"))
    return scaler.transform(cars_df)


_SCALES = "avg(x) AS centre, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS deviation"
STANDARD_SCALE_SQL = f"""
    WITH cells AS (SELECT * FROM {unpivot_sql("car_train")} WHERE column_name IN {CAR_NUMERIC_COLUMNS})
    SELECT id, {_spread("(x - centre) / deviation", dict(zip(CAR_NUMERIC_COLUMNS, CAR_NUMERIC_COLUMNS)))}
    FROM cells JOIN (SELECT column_name, {_SCALES} FROM cells GROUP BY column_name) USING (column_name) GROUP BY id"""


def house_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the house preprocessor on the training set and return train and test features in long format."""
    train_df = table(spark, sf_dir, "house_train")
    test_df = table(spark, sf_dir, "house_test")
    preprocessor = house_preprocessor().fit(train_df)
    log.info("Features in order: %s", ", ".join(preprocessor.feature_names()))
    log.info("Columns that reach no feature: %s", ", ".join(preprocessor.unused))
    return preprocessor.to_entries(
        union_sources({"train": train_df, "test": test_df}), keep=[ORIGIN_COL, "id"]
    )


HOUSE_PREPROCESS_SQL = f"""
    WITH cells AS (SELECT * REPLACE (CASE WHEN column_name IN {tuple(HOUSE_FILL_VALUES)} THEN coalesce(x, 0) ELSE x END AS x)
                   FROM {_train_test_levels_sql("house_train", "house_test")}),
    scales AS (SELECT column_name, {_SCALES} FROM cells
               WHERE origin = 'train' AND column_name IN {HOUSE_NUMERIC_COLUMNS} GROUP BY column_name),
    known AS (SELECT DISTINCT column_name, level FROM cells WHERE origin = 'train' AND column_name IN {HOUSE_NOMINAL_COLUMNS})
    SELECT origin, id, 'numeric__' || column_name AS feature, (x - centre) / deviation AS feature_value
    FROM cells JOIN scales USING (column_name)
    UNION ALL SELECT origin, id, 'categorical__' || column_name, {_RANK}
    FROM cells WHERE column_name IN {tuple(HOUSE_ORDINAL_LEVELS)}
    UNION ALL SELECT origin, id, 'categorical__' || column_name || '_' || level.t, 1
    FROM cells JOIN known USING (column_name, level)"""


def per_fold_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and scale each car listing using only the other four folds, to avoid data leakage during validation."""
    folds_df = kfold(
        table(spark, sf_dir, "car_train").select("id", "seller_id", "model", "mileage"),
        FOLDS,
    )
    scaled_df = with_out_of_fold_scaling(folds_df, {"mileage": "mileage_scaled"}, FOLDS)
    encoded_df = with_out_of_fold_codes(
        scaled_df, {"seller_id": "seller_code", "model": "model_code"}, FOLDS
    )
    return encoded_df.select(
        "id", "kfold", "seller_code", "model_code", "mileage_scaled"
    )


PER_FOLD_ENCODE_SQL = f"""
    WITH cells AS (SELECT id, kfold, column_name, level, x
                   FROM {_levels_sql("car_train")} JOIN {contiguous_folds_sql("(SELECT id FROM car_train)")} USING (id)
                   WHERE column_name IN ('seller_id', 'model', 'mileage')),
    training AS (SELECT * REPLACE (served AS kfold) FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS served FROM cells)
                 WHERE served <> kfold),
    codes AS (SELECT *, row_number() OVER (PARTITION BY kfold, column_name ORDER BY level) - 1 AS code
              FROM (SELECT DISTINCT kfold, column_name, level FROM training)),
    scales AS (SELECT kfold, column_name, {_SCALES} FROM training GROUP BY kfold, column_name)
    SELECT id, kfold, {_spread("coalesce(code, -1)", {"seller_id": "seller_code", "model": "model_code"})},
           {_spread("(x - centre) / deviation", {"mileage": "mileage_scaled"})}
    FROM cells LEFT JOIN codes USING (kfold, column_name, level) LEFT JOIN scales USING (kfold, column_name)
    GROUP BY id, kfold"""


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add class weights to the loan training set so that both classes contribute equally."""
    return with_class_weights(
        table(spark, sf_dir, "loan_train").select("id", "loan_status"), "loan_status"
    )


BALANCED_CLASS_WEIGHTS_SQL = """
    SELECT id, loan_status, max(n) OVER () / n AS weight
    FROM (SELECT id, loan_status, count(*) OVER (PARTITION BY loan_status) AS n FROM loan_train)"""
