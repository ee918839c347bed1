"""Inject data quality issues into copies of the smallest tables: null and constant columns, skew and edge-case text."""

from __future__ import annotations

from pathlib import Path

import duckdb

_ID_REPLACEMENTS = {"id": "(id - 100) * 1000000007"}
_HOUSE_REPLACEMENTS = _ID_REPLACEMENTS | {
    "masvnrarea": "NULL::DOUBLE",
    "deckarea": "'nan'::DOUBLE",
    "alley": "NULL::VARCHAR",
    "district": r"CASE WHEN id % 3 = 0 THEN 'it''s `${x}` \' ELSE 'd' || id END",
    "zoning": "CASE id % 3 WHEN 0 THEN 'A.b' WHEN 1 THEN 'a.B' END",
}
_CAR_REPLACEMENTS = _ID_REPLACEMENTS | {
    "seller_id": "77::BIGINT",
    "litres": "0.1::DOUBLE",
    "engine": "NULL::VARCHAR",
    "model": "CASE WHEN id % 3 = 0 THEN '-9999999' ELSE model END",
}
_CATEGORY_REPLACEMENTS = _ID_REPLACEMENTS | {
    "bin_0": "NULL::BIGINT",
    "nom_1": "NULL::VARCHAR",
    "ord_4": "(CASE WHEN id % 2 = 0 THEN '-0.0' ELSE '0.0' END)::DOUBLE",
}
_LOAN_REPLACEMENTS = _ID_REPLACEMENTS | {
    "balance": "'nan'::DOUBLE",
    "credit_years": "7::BIGINT",
    "interest_rate": "(id % 3)::DOUBLE",
    "income": "CASE WHEN id % 3 = 0 THEN 1 ELSE income END",
    "prior_default": "NULL::VARCHAR",
    "loan_intent": "'x' || id % 3",
}
REPLACEMENTS = {
    "house_train": _HOUSE_REPLACEMENTS
    | {"saleprice": "CASE WHEN id % 2 = 0 THEN 150000 ELSE saleprice END"},
    "house_test": _HOUSE_REPLACEMENTS,
    "car_train": _CAR_REPLACEMENTS
    | {
        "price": "CASE WHEN id % 3 = 0 THEN 9999.5 WHEN id % 97 = 0 THEN -5 ELSE price END",
        "clean_title": "CASE WHEN id % 5 = 0 THEN '-9999999' ELSE clean_title END",
    },
    "car_test": _CAR_REPLACEMENTS,
    "car_predictions": _ID_REPLACEMENTS
    | {
        "prediction": "CASE fold WHEN 1 THEN NULL WHEN 2 THEN -3 ELSE prediction END",
        "model_name": "CASE WHEN id % 41 = 0 THEN model_name || '''s twin' ELSE model_name END",
    },
    "category_train": _CATEGORY_REPLACEMENTS,
    "category_test": _CATEGORY_REPLACEMENTS,
    "loan_train": _LOAN_REPLACEMENTS,
    "loan_test": _LOAN_REPLACEMENTS,
    "loan_scores": _ID_REPLACEMENTS
    | {
        "probability": """CASE WHEN model_name = 'stump' THEN NULL WHEN model_name = 'forest' AND fold = 1 THEN 1.5
                               WHEN id % 50 = 0 THEN -0.5 ELSE probability END"""
    },
    "flowers": _ID_REPLACEMENTS
    | {
        "measures": "CASE id % 7 WHEN 0 THEN measures[1:2] WHEN 1 THEN [] ELSE list_append(measures, 9) END",
        "tags": "repeat(' ', (id % 30)::INT)",
    },
    "loan_csv_lines": {
        "file_id": "-file_id",
        "line_text": """CASE WHEN line_no = 0 AND file_id <= 3 THEN ['', 'id,"a', '"id",,age,age,1,2,3,4,5'][file_id]
                             ELSE line_text END""",
    },
}


def write_distorted_tables(data_dir: str, output_dir: Path) -> str:
    source_dir = Path(data_dir).with_name("sf0.001")
    for name, column_exprs in REPLACEMENTS.items():
        replace_clause = ", ".join(
            f"{expr} AS {column}" for column, expr in column_exprs.items()
        )
        relation = duckdb.sql(
            f"SELECT * REPLACE ({replace_clause}) FROM '{source_dir}/{name}.parquet'"
        )
        relation.write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
