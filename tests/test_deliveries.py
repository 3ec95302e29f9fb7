"""Test the CSV delivery jobs against a row-by-row reference implementation using the standard library."""

import csv
import io
import re
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ordermill.functions.parsing import MISSING_TOKENS
from ordermill.plans.deliveries.consolidation import consolidate_branch_sales
from ordermill.plans.deliveries.extra_columns import store_extra_columns
from ordermill.plans.deliveries.inspection import (
    csv_scan,
    csv_schema_check,
    infer_csv_types,
    parse_free_form_dates,
)
from ordermill.plans.deliveries.loading import (
    append_delivered_lines,
    quarantine_bad_records,
)
from ordermill.sources.csv_files import deduplicate_column_names
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.deliveries import stream_ingest_deliveries
from ordermill.streaming.job import TriggerConfig
from tests import awkward
from tests.support import (
    SCHEMAS,
    add_part_file,
    assert_same_rows,
    list_data_files,
    query_reference,
    write_tables,
)

TABLES = ("products", "sales_order_header", "sales_order_detail")
OPTIONAL_COLUMNS = {"ProductName", "Description", "OrderNote", "ModifiedDate"}
REQUIRED_COLUMNS = {
    f"{table}.csv": set(SCHEMAS[table]) - OPTIONAL_COLUMNS for table in TABLES
}
CONTROL_COLUMNS = dict(zip(REQUIRED_COLUMNS, ("ListPrice", "Freight", "UnitPrice")))
INTEGER_COLUMNS = {
    name
    for table in TABLES
    for name, dtype in SCHEMAS[table].items()
    if dtype == "int64"
}
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
STANDARD_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m",
    "%m/%d/%Y",
)
FREE_FORM_DATE_FORMATS = (
    "%d-%b-%Y",
    "%Y/%m/%d",
    "%Y%m%d",
    "%d %B %Y",
    "%B %Y",
    "%b %d, %Y",
    "%d/%m/%Y",
)


def to_number(text):
    return Decimal(text) if text and re.fullmatch(NUMBER_PATTERN, text) else None


def to_money(text):
    value = to_number(text)
    return (
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if value is not None and abs(value) < 10**15
        else None
    )


def moment(text, formats):
    for fmt in formats:
        try:
            return datetime.strptime(text.strip(" "), fmt)
        except ValueError:
            continue
    return None


@dataclass
class Delivery:
    file_id: int
    name: str
    text: str

    def __post_init__(self):
        parsed = [
            fields
            for fields in csv.reader(
                io.StringIO(self.text.removeprefix("\ufeff"), newline="")
            )
            if fields
        ]
        self.header, self.records = (parsed[0], parsed[1:]) if parsed else ([], [])

    @property
    def status(self):
        if self.name not in REQUIRED_COLUMNS:
            return "unknown_file"
        if not self.header:
            return "empty"
        return (
            "ok"
            if REQUIRED_COLUMNS[self.name] <= set(self.header)
            else "missing_columns"
        )

    def fitting_records(self):
        return [
            (record_no, fields)
            for record_no, fields in enumerate(self.records, 1)
            if len(fields) <= len(self.header)
        ]

    def at(self, fields, index):
        return (
            fields[index]
            if index < len(fields) and fields[index] not in MISSING_TOKENS
            else None
        )

    def value(self, fields, name):
        return self.at(fields, self.header.index(name)) if name in self.header else None

    def faults(self, fields):
        if len(fields) > len(self.header):
            return [("*", "too_many_fields", None)]
        errors = []
        for name in REQUIRED_COLUMNS[self.name]:
            text = self.value(fields, name)
            fits_int64 = (
                to_number(text) is not None and -(2**63) <= int(to_number(text)) < 2**63
            )
            if name in INTEGER_COLUMNS and not fits_int64:
                errors.append((name, "not_number" if text else "missing", text))
            elif (
                name == "SalesPersonID"
                and text
                and not (fits_int64 and to_number(text) % 1 == 0)
            ):
                errors.append((name, "not_whole", text))
            elif (
                name == "OrderDate" and text and not moment(text, STANDARD_DATE_FORMATS)
            ):
                errors.append((name, "bad_date", text))
        return errors

    def sound_records(self):
        return (
            [fields for fields in self.records if not self.faults(fields)]
            if self.status == "ok"
            else []
        )


def deliveries(data_dir):
    return [
        Delivery(*row)
        for row in query_reference(
            data_dir, "SELECT FileID, FileName, FileText FROM csv_deliveries"
        )
    ]


def expected_lines(data_dir):
    first_file_by_content = {}
    for file in sorted(deliveries(data_dir), key=lambda file: file.file_id):
        if file.name == "sales_order_detail.csv":
            first_file_by_content.setdefault(file.text, file)
    columns = list(SCHEMAS["sales_order_detail"])
    appended = [
        (
            *(int(to_number(file.value(fields, name))) for name in columns[:4]),
            *(to_money(file.value(fields, name)) for name in columns[4:6]),
            file.file_id,
        )
        for file in first_file_by_content.values()
        for fields in file.sound_records()
    ]
    return (
        query_reference(
            data_dir, "SELECT * EXCLUDE (ModifiedDate), NULL FROM store_order_detail"
        )
        + appended
    )


def expected_receipts(data_dir):
    return [
        (
            file.file_id,
            file.name,
            file.status,
            len(valid_records := file.sound_records()),
            len(file.records) - len(valid_records) if file.status == "ok" else 0,
            sum(
                to_money(file.value(fields, CONTROL_COLUMNS[file.name])) or 0
                for fields in valid_records
            ),
        )
        for file in deliveries(data_dir)
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_csv_scan(spark, data_dir):
    columns = list(SCHEMAS["products"])[:-1]
    expected = [
        (file.file_id, *(file.value(fields, name) for name in columns))
        for file in deliveries(data_dir)
        if file.name == "products.csv"
        for _, fields in file.fitting_records()
    ]
    assert_same_rows(csv_scan(spark, data_dir), expected)


def test_type_inference(spark, data_dir):
    patterns = {
        "empty": "(?!)",
        "integer": " *[+-]?[0-9]+ *",
        "float": NUMBER_PATTERN,
        "boolean": "(?i) *(true|false) *",
    }
    expected = []
    for file in deliveries(data_dir):
        for index, name in enumerate(
            file.header if file.name in REQUIRED_COLUMNS else []
        ):
            cells = [file.at(fields, index) for _, fields in file.fitting_records()]
            values = [cell for cell in cells if cell is not None]
            matching_types = (
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, value) for value in values)
            )
            expected.append(
                (
                    file.file_id,
                    index + 1,
                    name,
                    next(matching_types, "string"),
                    len(values),
                    cells.count(None),
                )
            )
    assert_same_rows(infer_csv_types(spark, data_dir), expected)


def test_schema_check(spark, data_dir):
    def check_schema(file):
        if file.status in ("unknown_file", "empty"):
            return [None] * 5
        return [
            ",".join(sorted(REQUIRED_COLUMNS[file.name] - set(file.header))),
            ",".join(sorted(set(file.header) - REQUIRED_COLUMNS[file.name])),
            len(file.records),
            sum(len(fields) < len(file.header) for fields in file.records),
            sum(len(fields) > len(file.header) for fields in file.records),
        ]

    expected = [
        (file.file_id, file.name, file.status, *check_schema(file))
        for file in deliveries(data_dir)
    ]
    assert_same_rows(csv_schema_check(spark, data_dir), expected)


def test_free_form_dates(spark, data_dir):
    def parse_and_classify(text):
        if text is None:
            return None, "missing"
        for status, formats in {
            "standard": STANDARD_DATE_FORMATS,
            "free_form": FREE_FORM_DATE_FORMATS,
        }.items():
            if parsed := moment(text, formats):
                return parsed, status
        return None, "unreadable"

    expected = [
        (
            file.file_id,
            record_no,
            text := file.value(fields, "OrderDate"),
            *parse_and_classify(text),
        )
        for file in deliveries(data_dir)
        if file.name == "sales_order_header.csv"
        for record_no, fields in file.fitting_records()
    ]
    assert_same_rows(parse_free_form_dates(spark, data_dir), expected)


def test_loads_valid_records_and_quarantines_invalid_records(spark, data_dir, tmp_path):
    valid_files = [file for file in deliveries(data_dir) if file.status == "ok"]
    expected = [
        (file.file_id, record_no, *error)
        for file in valid_files
        for record_no, fields in enumerate(file.records, 1)
        for error in file.faults(fields)
    ]
    assert_same_rows(quarantine_bad_records(spark, data_dir, str(tmp_path)), expected)
    for table in TABLES:
        expected_ids = [
            (file.file_id,)
            for file in valid_files
            if file.name == f"{table}.csv"
            for _ in file.sound_records()
        ]
        assert_same_rows(
            Warehouse(spark, tmp_path).read(f"delivered_{table}").select("FileID"),
            expected_ids,
        )


def test_append_delivered_lines(spark, data_dir):
    assert_same_rows(append_delivered_lines(spark, data_dir), expected_lines(data_dir))


def test_append_rerun_loads_only_new_files(spark, awkward_dir, tmp_path, stop_at):
    tables = awkward.generate_tables()
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "earlier",
        **tables | {"csv_deliveries": tables["csv_deliveries"][:40]},
    )
    stop_at(2)
    with pytest.raises(RuntimeError, match="stopped"):
        append_delivered_lines(spark, initial_dir, output_dir)
    files_before = list_data_files(tmp_path / "out" / "store_sales_order_detail")
    for _ in range(2):
        assert_same_rows(
            append_delivered_lines(spark, awkward_dir, output_dir),
            expected_lines(awkward_dir),
        )
    assert (
        files_before.items()
        <= list_data_files(tmp_path / "out" / "store_sales_order_detail").items()
    )


def test_stream_ingest_deliveries(spark, data_dir):
    assert_same_rows(
        stream_ingest_deliveries(spark, data_dir), expected_receipts(data_dir)
    )


def test_stream_resumes_after_failure_and_quarantines_invalid_files(
    spark, tmp_path, stop_at
):
    files = awkward.generate_tables()["csv_deliveries"]
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    for batch in (files[40:], files[:40]):
        add_part_file(data_dir, "csv_deliveries", batch)
    stop_at(8)
    with pytest.raises(Exception, match="stopped"):
        stream_ingest_deliveries(
            spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1)
        )
    receipts = expected_receipts(data_dir)
    assert_same_rows(
        stream_ingest_deliveries(
            spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1)
        ),
        receipts,
    )

    warehouse = Warehouse(spark, output_dir)
    assert sum(warehouse.read(f"delivered_{table}").count() for table in TABLES) == sum(
        row[3] for row in receipts
    )
    rejected = (
        warehouse.read("quarantine")
        .where("record_no IS NULL")
        .select("FileID", "FileName", "reason")
    )
    assert_same_rows(
        rejected, [receipt[:3] for receipt in receipts if receipt[2] != "ok"]
    )


def test_consolidation_matches_publishing_combined_tables(spark, data_dir, tmp_path):
    combined = {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in TABLES
    }
    line_counts_by_file = Counter({None: len(combined["sales_order_detail"])})
    deduplicated_files = {
        (file.name, file.text): file
        for file in sorted(deliveries(data_dir), key=lambda f: -f.file_id)
    }
    for file in deduplicated_files.values():
        for fields in file.sound_records():
            row = {
                name: file.value(fields, name) for name in REQUIRED_COLUMNS[file.name]
            }
            integer_values = {
                name: int(to_number(row[name])) for name in INTEGER_COLUMNS & row.keys()
            }
            combined[file.name.removesuffix(".csv")].append(row | integer_values)
            line_counts_by_file[file.file_id] += "OrderQty" in row
    combined_dir = write_tables(tmp_path / "combined", **combined)

    result = consolidate_branch_sales(spark, data_dir, str(tmp_path))
    actual = result.drop("FileID")
    query = f"SELECT {', '.join(actual.columns)} FROM publish_orders LEFT JOIN publish_product USING (ProductID)"
    assert_same_rows(actual, query_reference(combined_dir, query))
    assert {row.FileID for row in result.select("FileID").distinct().collect()} == set(
        +line_counts_by_file
    )
    (report,) = tmp_path.glob("colour_revenue/*.csv")
    exported = [
        Decimal(row["revenue"])
        for row in csv.DictReader(report.read_text().splitlines())
    ]
    assert exported == [
        row[0]
        for row in query_reference(
            combined_dir, "SELECT revenue FROM top_color_by_year ORDER BY year"
        )
    ]


def test_extra_column_types_are_inferred_from_all_values(spark, data_dir):
    valid_files = [file for file in deliveries(data_dir) if file.status == "ok"]
    expected = []
    parsers = {
        "bigint": (" *[+-]?[0-9]+ *", int),
        "double": (NUMBER_PATTERN, float),
        "boolean": ("(?i) *(true|false) *", lambda text: text.strip().lower()),
    }
    for file_name, name in {
        (file.name, name)
        for file in valid_files
        for name in set(file.header) - REQUIRED_COLUMNS[file.name]
    }:
        cells = [
            file.value(fields, name)
            for file in valid_files
            if file.name == file_name
            for fields in file.sound_records()
        ]
        texts = [text for text in cells if text]
        matching_types = (
            dtype
            for dtype, (pattern, _) in parsers.items()
            if texts and all(re.fullmatch(pattern, t) for t in texts)
        )
        dtype = next(matching_types, "string")
        values = (
            [parsers[dtype][1](text) for text in texts] if dtype in parsers else texts
        )
        total = sum(values) if dtype in ("bigint", "double") else None
        extra_columns = {
            name
            for file in valid_files
            if file.name == file_name
            for name in file.header
        } - REQUIRED_COLUMNS[file_name]
        header = [*REQUIRED_COLUMNS[file_name], *sorted(extra_columns)]
        stored_name = deduplicate_column_names(header)[header.index(name)]
        expected.append(
            (
                file_name,
                stored_name,
                dtype,
                len(values),
                len(cells) - len(values),
                len(set(values)),
                total,
            )
        )
    assert_same_rows(store_extra_columns(spark, data_dir), expected)


def test_extra_columns_match_hand_calculated_results(spark, tmp_path):
    header = (
        "SalesOrderDetailID,SalesOrderID,OrderQty,ProductID,UnitPrice,UnitPriceDiscount"
    )
    texts = [
        f"{header},Bin,Tax.Rate,Gift,Code\n1,1,1,1,1,0,0042,1,TRUE,007\n2,1,junk,1,1,0,x,x,x,x\n",
        f"{header},Code,Bin,Tax.Rate,Blank\n3,1,1,1,1,0,7a,42,0.5,NULL\n4,1,1,1,1,0,,{'9' * 20}\n",
    ]
    files = [
        {"FileID": i, "FileName": "sales_order_detail.csv", "FileText": text}
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        store_extra_columns(
            spark, write_tables(tmp_path / "in", csv_deliveries=files), str(tmp_path)
        ).drop("FileName"),
        [
            ("Bin", "bigint", 2, 1, 1, 84),
            ("Tax.Rate", "double", 2, 1, 2, 1.5),
            ("Gift", "boolean", 1, 2, 1, None),
            ("Code", "string", 2, 1, 2, None),
            ("Blank", "string", 0, 3, 0, None),
        ],
    )
    stored = Warehouse(spark, tmp_path).read("delivered_sales_order_detail")
    assert_same_rows(
        stored.select("Bin", "Code"), [(42, "007"), (42, "7a"), (None, None)]
    )
