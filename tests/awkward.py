"""Small synthetic source tables dense in edge cases: duplicates, ties, nulls and malformed values."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import SCHEMAS

# Synthetic test values, deliberately malformed.
MISSING = [None, "", "NULL", "N/A", "nan", "#N/A N/A"]
TEXTS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\n\nblank\n\n",
    "007",
    "#hash",
    "Null",
    " ",
    "軽量 🚲",
    "tab\t",
    '",\n"',
    '\\"',
    '\0"\0',
    "\uffff,",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-3.5",
    " 12.5 ",
    "+7",
    "1.5E+2",
    "25e-1",
    ".5",
    "8.",
    "0.00005",
    "-0.00005",
    "1.23455",
    "1e16",
    "1e999",
    "12,50",
    "$4",
    "1.2.3",
    "-",
    " ",
    "1d",
    "Infinity",
    "١٢",
    "\t3",
]
FLAGS = ["True", "False", "0", "1", " no ", "N", "0.0", "-0e3", "yes", "?", "f", "off"]
COLORS = [
    "Red",
    "Red",
    "Blue",
    "Black",
    "red",
    "Red ",
    "Écru",
    "Grey, matt",
    "～",
    "🚲",
]
CATEGORIES = ["Bikes", "Clothing", "bikes", *MISSING]
SUBCATEGORIES = [
    "Gloves",
    "Road Frames",
    "road frames",
    "Locks",
    "Locks ",
    "Bells",
    "Road Bikes",
    "50% off",
]
BAD_DATES = [
    "pending",
    "2023-02-30",
    "2023-13",
    "2023-3-1",
    "2023-03-01 24:00:00",
    "0000-01-01",
    "2023",
]
START_DATES = [
    date(2020, 12, 20),
    date(2022, 12, 10),
    date(2023, 12, 15),
    date(2024, 3, 1),
    date(2024, 6, 20),
]


def generate_tables(seed=1):
    """Generate all source tables as lists of dict rows, keyed by table name."""
    generator = _DataGenerator(seed)
    return {
        "products": generator.with_repeats([generator.product() for _ in range(60)]),
        "sales_order_header": generator.with_repeats(
            [generator.header() for _ in range(220)]
        ),
        "sales_order_detail": generator.with_repeats(
            [generator.line() for _ in range(1200)]
        ),
        "product_changes": generator.feed(generator.product, 70),
        "order_header_changes": generator.feed(generator.header, 80),
        "order_detail_changes": generator.feed(generator.line, 250),
        "csv_deliveries": generator.deliveries(60),
        "category_rules": generator.rules(),
    }


def to_csv_text(records, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


class _DataGenerator(random.Random):
    def sometimes(self, probability, alternatives, default):
        return self.choice(alternatives) if self.random() < probability else default

    def key(self, max_key):
        """Return a skewed random key: about a third of all values are the hot key 1."""
        return self.sometimes(1 / 3, [1], self.randint(1, max_key))

    def amount(self):
        return self.sometimes(
            0.25,
            EDGE_CASE_NUMBERS + MISSING,
            self.choice(["10", "20", "19.99", "3.3333", "450"]),
        )

    def moment(self):
        day = self.choice(START_DATES) + timedelta(days=self.randint(0, 30))
        return datetime(
            day.year,
            day.month,
            day.day,
            *self.sometimes(0.3, [(2, 30), (23, 59)], (0, 0)),
        )

    def spelt(self, timestamp):
        formats = [
            "%Y-%m",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
            " %Y-%m-%d ",
            "%m/%d/%Y",
        ]
        return timestamp.strftime(self.sometimes(0.5, formats, "%Y-%m-%d"))

    def modified(self):
        return self.sometimes(0.7, [None, datetime(2024, 3, 10, 2, 30)], self.moment())

    def product(self):
        return {
            "ProductID": self.sometimes(0.05, [1], self.randint(1, 45)),
            "ProductName": self.choice(TEXTS + MISSING),
            "MakeFlag": self.choice(FLAGS + MISSING),
            "Color": self.sometimes(0.2, MISSING, self.choice(COLORS)),
            "SafetyStockLevel": self.randint(0, 40),
            "ReorderPoint": self.randint(0, 20),
            "StandardCost": self.amount(),
            "ListPrice": self.amount(),
            "Weight": self.amount(),
            "ProductCategoryName": self.choice(CATEGORIES),
            "ProductSubCategoryName": self.sometimes(
                0.1, MISSING, self.choice(SUBCATEGORIES)
            ),
            "Description": self.choice(TEXTS + MISSING),
            "ModifiedDate": self.modified(),
        }

    def header(self):
        ordered_at = self.moment()
        shipped_at = ordered_at + timedelta(hours=self.randint(-80, 300))
        return {
            "SalesOrderID": self.sometimes(0.01, [1], self.randint(1, 150)),
            "OrderDate": self.sometimes(0.08, MISSING, self.spelt(ordered_at)),
            "ShipDate": self.sometimes(
                0.2, MISSING + BAD_DATES, self.spelt(shipped_at)
            ),
            "OnlineOrderFlag": self.choice(FLAGS + MISSING),
            "AccountNumber": self.sometimes(
                0.5, [*MISSING, "07", "7 "], str(self.randint(1, 150))
            ),
            "CustomerID": self.key(60),
            "SalesPersonID": self.choice(["612", "612.0", " 613 ", "6.14e2", *MISSING]),
            "Freight": self.amount(),
            "OrderNote": self.choice(TEXTS + MISSING),
            "ModifiedDate": self.modified(),
        }

    def line(self):
        return {
            "SalesOrderDetailID": (1 << 40)
            + self.sometimes(0.05, [1], self.randint(1, 2500)),
            "SalesOrderID": self.sometimes(0.2, [1], self.randint(1, 155)),
            "OrderQty": self.choice([1, 1, 1, 2, 3, 7, 0, -1, -2]),
            "ProductID": self.sometimes(0.5, [1, 1, 2, 3], self.randint(1, 42)),
            "UnitPrice": self.amount(),
            "UnitPriceDiscount": self.sometimes(0.2, [self.amount()], "0"),
            "ModifiedDate": self.modified(),
        }

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def feed(self, row_factory, count):
        delays = [
            timedelta(hours=48),
            timedelta(hours=48, microseconds=1),
            timedelta(seconds=-1.5),
        ]
        changes = []
        for change_id in range(count):
            modified_at = self.modified() or self.moment()
            received_at = modified_at + self.sometimes(
                0.7, delays, timedelta(hours=self.randint(0, 99))
            )
            metadata = {
                "ChangeID": change_id,
                "IsDeleted": self.random() < 0.25,
                "ReceivedAt": received_at,
            }
            changes.append(metadata | row_factory() | {"ModifiedDate": modified_at})
        no_ops = [
            row | {"ChangeID": count + i, "ModifiedDate": self.moment()}
            for i, row in enumerate(changes[:20])
        ]
        return self.with_repeats(changes + no_ops)

    def rules(self):
        match_texts = [
            "Locks",
            "Lock",
            "Frames",
            "frames",
            "%",
            ".*",
            "s",
            "ll",
            "",
            "Road Bikes",
            "N/A",
            None,
        ]
        return [
            {
                "RuleID": rule_id,
                "Priority": self.choice([1, 2, 3, None]) if text else None,
                "IsExact": self.random() < 0.4,
                "MatchText": text,
                "Category": f"Label {rule_id}",
            }
            for rule_id, text in enumerate(match_texts * 2)
        ]

    def deliveries(self, count):
        factories = {
            "products": self.product,
            "sales_order_header": self.header,
            "sales_order_detail": self.line,
        }
        files = [
            (f"{table}.csv", self.file(table, factories[table]))
            for table in list(factories) * (count // 3)
        ]
        files += [
            ("products.csv", ""),
            ("products.csv", "\ufeff\r\n\n"),
            ("Products.csv", "ProductID\n1\n"),
        ]
        return [
            {
                "FileID": file_id,
                "FileName": name,
                "ReceivedAt": self.moment(),
                "FileText": text,
            }
            for file_id, (name, text) in enumerate(
                self.with_repeats(self.with_repeats(files))
            )
        ]

    def file(self, table, row_factory):
        header = [
            name
            for name in SCHEMAS[table]
            if name != "ModifiedDate" and self.random() > 0.02
        ]
        header += self.sometimes(
            0.4, [["Branch, code"], [header[0]], ["color", ""], ['a "b"\nc']], []
        )
        self.shuffle(header)
        dirty_values = [
            "7.0",
            "2.5",
            "-1.5",
            "1e3",
            "9223372036854775808",
            "x",
            "5 March 2024",
            *MISSING,
        ]
        records = [header]
        for _ in range(self.randint(0, 12)):
            row = row_factory()
            fields = [
                self.sometimes(0.06, dirty_values, row.get(name)) for name in header
            ]
            records.append(
                self.sometimes(
                    0.15, [fields[:-2], [*fields, ""], [], [" "], records[-1]], fields
                )
            )
        text = to_csv_text(
            records,
            self.choice(["\n", "\r\n"]),
            self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        return self.sometimes(0.2, ["\ufeff"], "") + self.sometimes(
            0.3, [text.rstrip("\r\n")], text
        )
