import csv
import gzip

import pytest
from pyspark.sql.functions import lit, repeat

from tests.support import assert_rows_equal, get_data_file_mtimes, frame
from tripflow.sources.csv_files import (
    parse_csv_lines,
    read_csv,
    write_csv_file,
    write_csv_parts,
)

SCHEMA = "id int, note string, amount double"
ROWS = [
    (1, 'say "hi", twice', 1e7),
    (2, " é ", None),
    (None, None, -0.5),
    (2, " é ", None),
]


def read_csv_records(path):
    with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_parse_csv_lines_matches_read_csv(spark, tmp_path):
    lines = [
        'id,"place name",kind',
        '1,"a, b",',
        '"02", é ,""',
        "",
        '3,"say ""hi"""',
        "#4,N/A,x",
    ]
    expected = [
        ("1", "a, b", None),
        ("02", " é ", None),
        ("3", 'say "hi"', None),
        ("#4", "N/A", "x"),
    ]
    (tmp_path / "lookup.csv").write_text("\n".join(lines), encoding="utf-8")
    lines_df = frame(spark, "zone_lines", list(enumerate(lines, start=1))[::-1])
    for parsed_df in (
        parse_csv_lines(lines_df),
        read_csv(spark, str(tmp_path / "lookup.csv")),
    ):
        assert parsed_df.columns == ["id", "place name", "kind"]
        assert_rows_equal(parsed_df, expected)


def test_part_files_have_headers_and_balanced_row_counts(spark, tmp_path):
    df = frame(spark, SCHEMA, ROWS * 100).coalesce(2)
    write_csv_parts(df, str(tmp_path), 16)
    parts = [
        read_csv_records(tmp_path / name) for name in get_data_file_mtimes(tmp_path)
    ]
    assert len(parts) == 16 and all(
        part[0] == df.columns and 24 <= len(part) <= 28 for part in parts
    )
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), df)


@pytest.mark.parametrize("copies", [0, 50])
def test_single_file_overwrites_existing_output_and_has_one_header(
    spark, tmp_path, copies
):
    df = frame(spark, SCHEMA, ROWS * copies).repartition(5)
    write_csv_parts(frame(spark, SCHEMA, ROWS), str(tmp_path), 3)
    write_csv_file(df, str(tmp_path), "all")
    assert list(get_data_file_mtimes(tmp_path)) == ["all.csv.gz"]
    header, *records = read_csv_records(tmp_path / "all.csv.gz")
    assert (
        header == df.columns
        and header not in records
        and len(records) == len(ROWS) * copies
    )
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), df)


def test_batch_larger_than_gzip_member_is_written_intact(spark, tmp_path):
    df = spark.range(0, 9000, numPartitions=1).withColumn(
        "text", repeat(lit("é"), 1000)
    )
    write_csv_file(df, str(tmp_path), "wide")
    assert sorted(read_csv_records(tmp_path / "wide.csv.gz")[1:]) == sorted(
        [str(number), "é" * 1000] for number in range(9000)
    )
