from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from foldcraft.plans.ingest import ingest_uploads
from foldcraft.runtime import get_shared_dir
from foldcraft.sources.bundles import is_saved, load_model
from foldcraft.sources.tables import read_table, write_csv, write_parquet
from foldcraft.sources.uploads import infer_upload_types
from tests.support import by_id, make_column_df, make_df

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "NA",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "one\ntwo",
    "one\r\ntwo",
    "bare\rreturn",
    "ends\n",
    "\r",
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttab",
    "﻿mark",
    "日本語😀",
    "x,\n" * 30_000,
]
# Synthetic uploads; most lines are deliberately invalid.
UPLOADS = {
    1: [
        "note,id,rate,id",
        '"a, ""b""",1,.5',
        "NA,+2",
        "",
        '"open,3,1',
        'in"side,4,1',
        "a,5,1,5,5",
        "a,6,1 ",
        ",,1",
    ],
    2: [
        '"id",note',
        "9223372036854775808,a",
        '7,"' + 'long "" ' * 20_000 + '"',
        '8,""',
        "9\n,a",
    ],
    3: ["rate", "1"],
    4: [None, "1"],
}
EXPECTED_STATUSES = {
    1: ["ok", "ok", "malformed", "malformed", "malformed", "bad_value", "bad_value"],
    2: ["bad_value", "ok", "ok", "bad_value"],
    3: ["no_id"],
    4: ["no_id"],
}


@pytest.fixture
def lines(spark):
    rows = [
        (file_id, line_no, text)
        for file_id, texts in UPLOADS.items()
        for line_no, text in enumerate(texts)
        if text is not None
    ]
    return make_df(spark, rows * 2, "file_id bigint, line_no bigint, line_text string")


@pytest.mark.parametrize("columns", [["id", "x"], ["x", "id"]])
def test_csv_round_trip_preserves_values(spark, tmp_path, columns):
    write_csv(
        make_column_df(spark, EDGE_CASE_STRINGS, "string").select(*columns),
        f"{tmp_path}/out",
    )
    assert by_id(read_table(spark, f"{tmp_path}/out"), "x") == EDGE_CASE_STRINGS


def test_external_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('id,gappy,rate,word\r\n1,N/A,1e3,7\r\n2,5,.5,"two\nlines"\r\n')
    df = read_table(spark, str(path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("gappy", "double"),
        ("rate", "double"),
        ("word", "string"),
    ]
    assert df.collect() == [(1, None, 1000, "7"), (2, 5, 0.5, "two\nlines")]
    assert read_table(spark, str(path), "gappy int, id string").collect() == [
        (None, "1"),
        (5, "2"),
    ]


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,text\n" + f'1,"a, ""b"" {"c" * 1000}"\n' * 9000
    )
    df = read_table(spark, f"{tmp_path}/in.csv", "id int, text string")
    assert (
        df.rdd.getNumPartitions() > 1
        and df.groupBy("text").count().first()["count"] == 9000
    )


def test_unescaped_quote_is_read_literally_and_file_stays_splittable(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'id,text\n2,5" screen\n' + f"1,{'c' * 1000}\n" * 9000
    )
    df = read_table(spark, f"{tmp_path}/in.csv", "id int, text string")
    assert df.rdd.getNumPartitions() > 1 and df.count() == 9001
    assert df.filter("id = 2").first().text == '5" screen'


def test_row_with_extra_fields_fails_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,name,price\n1,a,5\n2,b,1,200\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_table(spark, f"{tmp_path}/in.csv", "id int, price int").select(
            "id"
        ).collect()


def test_writers_only_overwrite_previous_output(spark, tmp_path):
    for count in (3, 2):
        write_parquet(spark.range(count), f"{tmp_path}/out")
    assert read_table(spark, f"{tmp_path}/out").count() == 2
    with pytest.raises(ValueError, match="is an input"):
        write_parquet(read_table(spark, f"{tmp_path}/out"), f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    spark.range(2).selectExpr("id", "id AS day").write.parquet(
        f"{tmp_path}/theirs", partitionBy="day"
    )
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), f"{tmp_path}/theirs")


def test_ingest_accepts_or_quarantines_each_record_exactly_once(spark, tmp_path, lines):
    write_parquet(lines, f"{tmp_path}/lines")
    column_types = {"id": "bigint", "rate": "double", "note": "string"}
    for _ in range(2):
        parsed_df = ingest_uploads(
            spark, f"{tmp_path}/lines", str(tmp_path), column_types
        )
    rows = sorted(parsed_df.collect())
    assert {
        file_id: [row.status for row in rows if row.file_id == file_id]
        for file_id in UPLOADS
    } == EXPECTED_STATUSES
    accepted = sorted(
        read_table(spark, f"{tmp_path}/accepted").select("id", "rate", "note").collect()
    )
    assert accepted == [
        (1, 0.5, 'a, "b"'),
        (2, None, None),
        (7, None, 'long " ' * 20_000),
        (8, None, None),
    ]
    assert read_table(spark, f"{tmp_path}/quarantine").count() == len(rows) - len(
        accepted
    )
    missing_columns = {
        row.file_id: row.missing_columns
        for row in spark.read.json(f"{tmp_path}/headers").collect()
    }
    assert missing_columns == {
        1: [],
        2: ["rate"],
        3: ["id", "note"],
        4: ["id", "rate", "note"],
    }


def test_upload_type_inference_ignores_malformed_records(lines):
    assert sorted(infer_upload_types(lines).collect()) == [
        (1, 0, "note", 4, 2, "string"),
        (1, 1, "id", 4, 1, "double"),
        (1, 2, "rate", 4, 1, "string"),
        (1, 3, "id", 4, 4, "double"),
        (2, 0, "id", 4, 0, "string"),
        (2, 1, "note", 4, 1, "string"),
        (3, 0, "rate", 1, 0, "long"),
    ]


def test_incomplete_models_and_external_classes_are_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    (tmp_path / "model.json").write_text('{"kind": "datac')
    assert not is_saved(spark, str(tmp_path))
    # Synthetic manifest that references a class outside the library.
    (tmp_path / "model.json").write_text(
        json.dumps({"kind": "dataclass", "class": "pathlib.Path", "fields": {}})
    )
    with pytest.raises(ValueError, match="may not hold"):
        load_model(spark, str(tmp_path))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert [
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
    ] == checkpoint_dirs
