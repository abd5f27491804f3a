"""Tests that large multi-line CSV files are split across tasks without data loss."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from casecast.sources.delimited import read_delimited
from casecast.storage.workspace import MAX_PARTITION_BYTES_KEY
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    session_settings,
)

SMALL_SPLIT_CONFIG = {MAX_PARTITION_BYTES_KEY: "1k"}


def make_multi_line_csv(separator=",", ending="\n"):
    # Synthetic notes with embedded quotes and line breaks, some of which look like records.
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    tokens = ['"', "\n", "\r\n", "\r", "\t", "NA", " ", "é", "#", "\\"]
    notes = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(800)]
    notes[401] = "7\tNA\tno record\n" * 200
    writer = csv.writer(buffer, delimiter="\t", lineterminator=ending)
    writer.writerows([(), ("id", "st. code", f"long{ending}note")])
    for i in range(400):
        writer.writerow((i, *notes[2 * i : 2 * i + 2]))
        if i % 50 == 0:
            buffer.write(f'{-i - 1}\tNA\ta 5" disk{ending}{ending}')
    return buffer.getvalue().replace("\t", separator).removesuffix(ending)


def max_partition_rows(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_large_file_of_single_line_records_is_split_without_shuffle(spark, tmp_path):
    lines = ["id,country,name", *(f'{i},NA,"a, ""b"""' for i in range(500))]
    (tmp_path / "reports.csv").write_text("\n".join(lines))
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        df = read_delimited(spark, tmp_path, multi_line=True)
        assert max_partition_rows(df) < 70
        assert "Exchange" not in get_physical_plan(df)
        assert_same_rows(df, [(i, "NA", 'a, "b"') for i in range(500)])


@pytest.mark.parametrize(
    ("separator", "ending"), [(",", "\n"), ("||", "\r\n"), ("\t", "\r")]
)
def test_records_are_reassembled_across_splits(spark, tmp_path, separator, ending):
    (tmp_path / "notes.csv").write_bytes(
        make_multi_line_csv(separator, ending).encode()
    )
    unsplit = read_delimited(spark, tmp_path, separator, multi_line=True).toArrow()
    assert unsplit.num_rows == 408
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        df = read_delimited(spark, tmp_path, separator, multi_line=True)
        assert max_partition_rows(df) < 100
    assert_same_rows(df, unsplit)


def test_small_large_and_compressed_files_are_read_together(spark, tmp_path):
    (tmp_path / "2020").mkdir()
    multi_line_csv = "id,note\n" + "".join(f'{i},"a\n{i**5}"\n' for i in range(300))
    (tmp_path / "2020" / "in 1%20+.csv").write_bytes(multi_line_csv.encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(multi_line_csv.encode()))
    (tmp_path / "plain 2.csv").write_bytes(b"id,note\r\n" + b"1,b\r\n" * 300)
    (tmp_path / "small 3%.csv").write_text('id,note\n2,"c\nd"\n')
    unsplit = to_sorted_rows(read_delimited(spark, tmp_path, multi_line=True))
    assert len(unsplit) == 901
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        assert (
            to_sorted_rows(read_delimited(spark, tmp_path, multi_line=True)) == unsplit
        )


@pytest.mark.parametrize("note", ["a b", '"a\nb"'])
@pytest.mark.parametrize(
    ("header", "last", "error"),
    [("note,id", "", "header does not conform"), ("id,note", "1,2,3", "MALFORMED")],
)
def test_malformed_file_still_raises_when_split(
    spark, tmp_path, note, header, last, error
):
    (tmp_path / "good.csv").write_text("id,note\n" + "1,a\n" * 1000)
    # Deliberately malformed: swapped column names or an extra field.
    (tmp_path / "wrong.csv").write_text(f"{header}\n" + f"1,{note}\n" * 300 + last)
    with session_settings(spark, SMALL_SPLIT_CONFIG), pytest.raises(
        Exception, match=error
    ):
        read_delimited(spark, tmp_path, multi_line=True).collect()


def test_splitting_preserves_inferred_types_and_string_overrides(spark, tmp_path):
    expected = [(i, f"{i:04}", i + 0.5, "a\nb") for i in range(300)]
    lines = ["id,code,share,note", *('{},{},{},"{}"'.format(*row) for row in expected)]
    (tmp_path / "codes.csv").write_text("\n".join(lines))
    options = {"text_columns": ["code"], "sample_share": 0.1, "multi_line": True}
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        df = read_delimited(spark, tmp_path, **options)
        assert max_partition_rows(df) < 100
        assert_same_rows(df, expected)
