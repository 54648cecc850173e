"""Tests for reading and writing headerless text files. All malformed records are synthetic."""

import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from creditloom.plans.features import build_applicant_features
from creditloom.queries.wide_table import wide_file_export
from creditloom.schemas import (
    BANK_DETAIL,
    DOUBLE,
    FILE_SCHEMAS,
    TEXT,
    TIME_COLUMNS,
    build_schema,
)
from creditloom.sources.mixed_folder import (
    SOURCE_SCHEMAS,
    get_accepted_tables,
    validate_records,
    exclude_sources,
    read_tagged_records,
    validate_folder,
)
from creditloom.sources.split_files import load_split_files, read_split_files
from creditloom.sources.tables import load_table
from creditloom.sources.text_records import read_table
from tests.comparison import rows
from tests.samples import LONG_ID, make_df, write_files

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

ACCEPTED_BANK_RECORDS = {
    "007,+5,-0,1.5e+3,1": (7, 5, 0, 1500.0, 1),
    "+7,,,,": (7, None, None, None, None),
    "8,1,2147483647,NaN,-2147483648": (8, 1, 2**31 - 1, None, -(2**31)),
    f"{LONG_ID},0000000000000000000000001,1,1e-999,0": (LONG_ID, 1, 1, 0.0, 0),
}
REJECTED_BANK_RECORDS = {
    "1,2,0,3.0": ("field_count", None),
    ",x,0,3.0,1,": ("field_count", None),
    ",x,0,3.0,1": ("empty_key", None),
    "*,x,0,3.0,1": ("bad_key", None),
    "9223372036854775808,2,0,3.0,1": ("bad_key", None),
    "1,2.0,0,x,1": ("bad_value", "tm_encode"),
    "1,2,2147483648,3.0,1": ("bad_value", "trade_type"),
    "1,2,\N{FULLWIDTH DIGIT ONE},3.0,1": ("bad_value", "trade_type"),
    "1,2,-,3.0,1": ("bad_value", "trade_type"),
    "1,2,0,3.0,NaN": ("bad_value", "salary_tag"),
    "1,2,0,3.0,1\N{LINE SEPARATOR}": ("bad_value", "salary_tag"),
    "1,2,0,3.0,1\v": ("bad_value", "salary_tag"),
    **{
        f"1,2,0,{amount},1": ("bad_value", "trade_amount")
        for amount in [
            ".5",
            "5.",
            "12d",
            "1e999",
            "nan",
            "-NaN",
            "Infinity",
            '"5"',
            "0x1F",
            "1e",
        ]
    },
}


def test_strict_reader_casts_fields_and_keeps_null_key_rows(spark, tmp_path):
    text = "\r\n".join([*ACCEPTED_BANK_RECORDS, "", ",,,nan,", ",,,-.5,", ",,,5.,"])
    input_dir = write_files(tmp_path, {"bank.txt": text})
    null_key_rows = [(None, None, None, amount, None) for amount in (None, -0.5, 5.0)]
    expected = [*ACCEPTED_BANK_RECORDS.values(), *null_key_rows]
    assert set(rows(read_table(spark, str(input_dir), BANK_DETAIL))) == set(expected)


@pytest.mark.parametrize(
    "record", ["1,2,0,3.0", "1,2,0,3.0,1,1", ",2,0,12d,1", "1,2,0,1e999,1"]
)
def test_strict_reader_fails_even_on_pruned_columns_and_filtered_rows(
    spark, tmp_path, record
):
    df = read_table(
        spark, str(write_files(tmp_path, {"bank.txt": record})), BANK_DETAIL
    )
    with pytest.raises(SparkRuntimeException, match=f"bank.txt: {re.escape(record)}"):
        df.filter("userid > 5").count()


def test_load_split_files_saves_typed_tables_and_returns_report(
    spark, split_dir, tmp_path
):
    report_df = load_split_files(
        spark, str(split_dir), str(tmp_path / "out"), delivery=4
    )
    assert rows(report_df.filter("column_name = 'loan_time'")) == [
        ("loan_time", "test", "loan_time", 2, 0, 350, 600),
        ("loan_time", "train", "loan_time", 3, 0, 250, 500),
    ]
    saved_df = load_table(spark, str(tmp_path / "out" / "tables"), "loan_time")
    assert rows(saved_df.filter("userid > 10")) == [
        (11, 600, "test", 4),
        (12, 350, "test", 4),
    ]


def test_schemas_can_be_overridden(spark, split_dir):
    def widen_schema(schema: StructType) -> StructType:
        time_types = {name: DOUBLE for name in TIME_COLUMNS if name in schema.names}
        return build_schema(schema, userid=TEXT, **time_types)

    write_files(split_dir / "test", {"loan_time_test.txt": "12,450.5\nu7,1\n"})
    schemas = {name: widen_schema(schema) for name, schema in FILE_SCHEMAS.items()}
    features_df = build_applicant_features(
        read_split_files(spark, str(split_dir), schemas=schemas)
    )
    actual_df = features_df.filter("userid IN ('12', 'u7')").select("userid", "time")
    assert rows(actual_df) == [("12", 50.5), ("u7", None)]


def test_records_are_split_on_ascii_whitespace_only(spark, tmp_path):
    files = {
        "loan_a b+c%.txt": f"\n  1,2\t3,4,5\f,\r\n6 7{NO_BREAK_SPACE}8,\n",
        "notes": "1,2 1,2",
    }
    tagged_df = read_tagged_records(spark, str(write_files(tmp_path, files))).drop(
        "record_text"
    )
    assert rows(exclude_sources(tagged_df, ["notes"])) == [
        ("loan_a b+c%.txt", "loan", key, payload)
        for key, payload in [("", ""), ("1", "2"), ("3", "4,5"), ("6", None)]
        + [(f"7{NO_BREAK_SPACE}8", "")]
    ]
    assert (
        rows(exclude_sources(tagged_df, ["loan"])) == [("notes", "notes", "1", "2")] * 2
    )


def test_partitioned_input_preserves_file_names(spark, tmp_path):
    names = ["loan_1.txt", "007", "_hidden: 50%.gz", ""]
    lines_df = make_df(
        spark, [(name, "1,2") for name in names] * 3, "file_name STRING, value STRING"
    )
    lines_df.repartition(3).write.partitionBy("file_name").text(
        str(tmp_path / "pieces")
    )
    tagged_df = read_tagged_records(spark, str(tmp_path / "pieces"))
    assert rows(tagged_df.groupBy("file_name").count()) == [
        (name, 3) for name in sorted(names)
    ]

    write_files(tmp_path / "pieces", {"loan_2.txt": "3,4"})
    with pytest.raises(ValueError, match="both whole files and files in pieces"):
        read_tagged_records(spark, str(tmp_path / "pieces"))


def test_every_record_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    text = " ".join([*ACCEPTED_BANK_RECORDS, *REJECTED_BANK_RECORDS])
    files = {"bank_1": text, "Bank_2": "junk", "users_3": "junk"}
    input_dir = str(write_files(tmp_path / "in", files))
    quarantine_df = validate_folder(spark, input_dir, str(tmp_path))
    assert rows(quarantine_df) == sorted(
        ("bank_1", record, *error) for record, error in REJECTED_BANK_RECORDS.items()
    )
    validated_df = validate_records(
        read_tagged_records(spark, input_dir), SOURCE_SCHEMAS
    )
    accepted_df = get_accepted_tables(validated_df, SOURCE_SCHEMAS)["bank_detail"]
    assert set(rows(accepted_df)) == set(ACCEPTED_BANK_RECORDS.values())


def test_strict_validation_fails_without_publishing_output(spark, mixed_dir, tmp_path):
    assert validate_folder(
        spark, str(mixed_dir), str(tmp_path / "clean"), strict=True
    ).isEmpty()
    write_files(mixed_dir, {"overdue_more.txt": "3,yes"})
    with pytest.raises(Exception, match="Malformed record in overdue_more.txt: 3,yes"):
        validate_folder(spark, str(mixed_dir), str(tmp_path / "dirty"), strict=True)
    assert not (tmp_path / "dirty" / "quarantine").exists()
