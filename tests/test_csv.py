import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions.csv_text import header_names, split_fields, split_records
from ordermill.functions.parsing import MISSING_TOKENS
from ordermill.sources import csv_lines
from ordermill.sources.csv_files import read_csv, write_csv
from tests.awkward import TEXTS, to_csv_text
from tests.support import assert_same_rows, evaluate_column_function, make_df, settings


def parse_with_stdlib_csv(text):
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def generate_records(seed, count, values):
    rng = random.Random(seed)
    return [
        [str(record_id), rng.choice(values), rng.choice(values)]
        for record_id in range(count)
    ]


def nullify_missing_tokens(records):
    return [
        tuple(None if field in MISSING_TOKENS else field for field in record)
        for record in records
    ]


@pytest.fixture(params=["whole", "split"])
def splits(request, spark, monkeypatch):
    """Read each file as a single partition, or in splits and chunks much smaller than some records."""
    if request.param == "split":
        monkeypatch.setattr(csv_lines, "LINES_PER_CHUNK", 3)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": (
                "97" if request.param == "split" else "128m"
            )
        },
    ):
        yield


@pytest.fixture
def read(spark, tmp_path, splits):
    def write_and_read(text, **options):
        (tmp_path / "input.csv").write_bytes(text.encode())
        return read_csv(spark, str(tmp_path / "input.csv"), **options)

    return write_and_read


def test_parsing_matches_stdlib_csv(spark):
    texts = [
        to_csv_text(generate_records(seed, 20, [*TEXTS, ""]), line_end, quoting)
        for seed in range(5)
        for line_end in ("\n", "\r\n")
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    texts += [
        "",
        "\ufeff",
        '\ufeff"a",b',
        "\n\r\na,b\r\n\r\n \n,\n",
        'a,29",b"c\n1,2',
        '""\n""""',
        '"a" ,"b"c"',
    ]
    assert evaluate_column_function(
        spark, lambda text: F.transform(split_records(text), split_fields), texts
    ) == {text: parse_with_stdlib_csv(text) for text in texts}
    assert evaluate_column_function(spark, header_names, texts) == {
        text: next(iter(parse_with_stdlib_csv(text)), None) for text in texts
    }


def test_parses_long_fields_and_records_without_truncation(spark):
    record = ['"x",\n' * 200_000, *["y"] * 50_000]
    text = to_csv_text([record])
    assert evaluate_column_function(spark, header_names, [text]) == {text: record}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_read_preserves_values(read, line_end):
    multi_split_value = 'a line that looks like,"a record"\n' * 12
    records = generate_records(
        1, 150, [*TEXTS, "", "NULL", multi_split_value, "\n" * 300]
    )
    result = read("\ufeff" + to_csv_text([["id", "a.b", "c `d`"], *records], line_end))
    assert result.columns == ["id", "a.b", "c `d`"]
    assert_same_rows(result, nullify_missing_tokens(records))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_reads_files_without_multiline_fields(read, line_end):
    records = generate_records(
        2, 80, [text for text in TEXTS if "\n" not in text and "\r" not in text]
    )
    assert_same_rows(
        read(to_csv_text([["id", "a", "b"], [], *records], line_end)),
        nullify_missing_tokens(records),
    )


@pytest.mark.parametrize(
    "last", ["", '6,"two\nlines"\n'], ids=["plain", "with a line break"]
)
def test_reads_mixed_line_endings_whitespace_lines_and_text_after_quotes(read, last):
    text = "a,b\n" + '1,0\n2,0\r\n   \n4,"x,y" \n5,c\rd\n' * 20 + last
    records = [("1", "0"), ("2", "0"), ("   ", None), ("4", "x,y "), ("5", "c\rd")] * 20
    assert_same_rows(
        read(text), records + nullify_missing_tokens(parse_with_stdlib_csv(last))
    )


def test_changing_split_size_between_scans_preserves_rows(spark, read):
    records = generate_records(3, 40, TEXTS)
    result = read(to_csv_text([["id", "a", "b"], *records]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "211",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        assert result.sparkSession is spark
        assert_same_rows(result, nullify_missing_tokens(records))


def test_unclosed_quote_or_record_over_line_limit_raises(read):
    lines = "2,y\n" * 100
    with pytest.raises(
        ValueError, match="input.csv stays open over the last 101 lines"
    ):
        read(f'a,b\n0,"x\n"\n1,"x\n{lines}')
    with pytest.raises(ValueError, match="stays open over 102 lines"):
        read(f'a,b\n1,"x\n{lines}3,z"\n', max_record_lines=50)


def test_quote_inside_unquoted_field_is_literal(read):
    text = "\n\nid,size,note\n" + "".join(
        f'{i},29","one\ntwo"\n{i},26",x\n' for i in range(30)
    )
    assert_same_rows(
        read(text), nullify_missing_tokens(parse_with_stdlib_csv(text)[1:])
    )


@pytest.mark.parametrize("note", ["x", '"x\ny"'], ids=["one line", "two lines"])
def test_missing_fields_are_null_and_extra_fields_raise(read, note):
    assert_same_rows(
        read(f"a,b,c\n1,{note}\n2\n"), [("1", note.strip('"'), None), ("2", None, None)]
    )
    with pytest.raises(Exception, match="more fields than the header"):
        read(f"a,b\n1,{note},3\n").collect()


def test_empty_and_duplicate_column_names_get_positional_suffixes(read):
    result = read('a,,a,A\n1,2,3,"4\n"\n')
    assert result.columns == ["a", "column_2", "a_3", "A_4"]
    assert_same_rows(result, [("1", "2", "3", "4\n")])


def test_counts_rows_with_all_columns_pruned(read):
    assert read("a,b\n1,2\n3,4\n").count() == 2


def test_missing_or_empty_file_raises(spark, read, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="no header"):
        read("\n")


def test_skips_header_in_each_part_file(spark, tmp_path, splits):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(f'\na,"b\nc"\n{i},"x\n"\n')
    (tmp_path / "3.csv").write_text("")
    result = read_csv(spark, str(tmp_path))
    assert result.columns == ["a", "b\nc"]
    assert_same_rows(result, [(str(i), "x\n") for i in range(3)])


def test_part_files_with_mismatched_headers_raise(spark, tmp_path, splits):
    (tmp_path / "1.csv").write_text('a,b\n1,"2\n"\n')
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 1, 123456)
    rows = [(text, Decimal("0.0001"), 0.1 + 0.2, timestamp) for text in TEXTS] + [
        (None,) * 4
    ]
    source_df = make_df(
        spark, "text string, amount decimal(19,4), mean double, at timestamp_ntz", rows
    )
    assert_same_rows(write_csv(source_df.coalesce(1), str(tmp_path)), rows)

    (part_file,) = tmp_path.glob("*.csv")
    header, *records = parse_with_stdlib_csv(part_file.read_bytes().decode())
    assert header == source_df.columns
    assert [record[:2] for record in records] == [
        [text, "0.0001"] for text in TEXTS
    ] + [["", ""]]
