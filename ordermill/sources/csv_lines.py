"""Detect record boundaries in CSV files that are split across tasks at line endings.

A task that reads from the middle of a file cannot know whether it starts inside a quoted field. The
first scan therefore summarises each chunk's quote transitions for both possible initial states, and
a pass over those summaries resolves each chunk's actual initial state. This identifies the lines of
multiline records. Only those are shuffled for reassembly; every other line is already a complete record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns, struct_of
from ordermill.functions.csv_text import has_unclosed_quote
from ordermill.sources.scratch import materialize

LINES_PER_CHUNK = 4096

_FILE_POSITION_COLUMNS = ("block", "first_line")


def find_records(
    spark: SparkSession, path: str, max_record_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return each file's header ``record`` and all data records, dropping line endings and empty lines."""
    lines = _read_numbered_lines(spark, path)
    chunks = materialize(_summarize_chunks(lines))
    first_lines = chunks.groupBy("file").agg(
        F.min_by(
            "first_text",
            F.when(F.isnotnull("first_text"), F.struct(*_FILE_POSITION_COLUMNS)),
        )
    )
    first_lines = (
        first_lines.toDF("file", "first").where(F.isnotnull("first")).select("first.*")
    )

    records = lines.select("line_no", "line")
    headers = first_lines
    if not chunks.where(F.size("from_outside") > 0).isEmpty():
        spans = materialize(_find_quoted_spans(chunks))
        _validate_quotes_closed(spans, max_record_lines)
        span_lines = spans.select(
            "record_no", "block", F.explode(F.sequence("start", "end")).alias("line_no")
        )
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("block", "line_no", "line"))
        )["line"]
        reassembled = (
            records.join(span_lines, "line_no")
            .groupBy("record_no")
            .agg(F.array_join(sorted_lines, "\n"))
        )
        reassembled = materialize(reassembled.toDF("line_no", "line"))
        records = records.join(span_lines, "line_no", "left_anti").union(reassembled)
        headers = first_lines.join(reassembled, "line_no", "left_anti").union(
            reassembled.join(first_lines, "line_no", "left_semi")
        )

    line = F.col("line")
    record = (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("record")
    )
    return headers.select(record), records.where(_has_text(line)).join(
        first_lines, "line_no", "left_anti"
    ).select(record)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its file, block and a ``line_no`` that is stable across scans.

    Line numbers depend on the input splits, which Spark derives from the configuration and the cores
    currently available. The files are read in a dedicated session that pins both.
    """
    pinned_session = spark.newSession()
    pinned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for name, value in spark.conf.getAll.items() - pinned_session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            pinned_session.conf.set(name, value)
    lines = pinned_session.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    # A union inherits the session of its left input, so the result uses the caller's session.
    return spark.sql(
        "SELECT '' AS file, 0L AS block, 0L AS line_no, '' AS line LIMIT 0"
    ).union(lines)


def _has_text(line: Column) -> Column:
    return ~line.isin("", "\r")


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's line range, first non-empty line and alternating quote open/close transitions.

    Transitions are line numbers, computed for both initial states: ``from_outside`` and ``from_inside``.
    The latter is seeded with the chunk's first line to represent the quote that is already open.
    """
    line = F.col("line")
    quote_flags = struct_of(
        line_no=F.col("line_no"),
        opens=has_unclosed_quote(line),
        closes=~has_unclosed_quote(F.concat(F.lit('"'), line)),
    )

    def append_transition(transitions: Column, flags: Column) -> Column:
        is_transition = F.when(F.size(transitions) % 2 == 0, flags["opens"]).otherwise(
            flags["closes"]
        )
        return F.when(
            is_transition, F.array_append(transitions, flags["line_no"])
        ).otherwise(transitions)

    def collect_transitions(*seed_cols: str) -> Column:
        return F.aggregate(
            "effects", F.array(*seed_cols).cast("array<long>"), append_transition
        )

    aggregations = alias_columns(
        first_line=F.min("line_no"),
        last_line=F.max("line_no"),
        first_text=F.min_by(
            F.struct("line_no", "line"), F.when(_has_text(line), F.col("line_no"))
        ),
        effects=F.sort_array(F.collect_list(F.when(line.contains('"'), quote_flags))),
    )
    return (
        lines.groupBy(
            "file", "block", F.expr(f"line_no div {LINES_PER_CHUNK}").alias("chunk")
        )
        .agg(*aggregations)
        .withColumns(
            {
                "from_outside": collect_transitions(),
                "from_inside": collect_transitions("first_line"),
            }
        )
        .drop("chunk", "effects")
    )


def _find_quoted_spans(chunks: DataFrame) -> DataFrame:
    """Return the line range, ``start`` to ``end``, of each multiline record within each chunk.

    ``record_no`` is the record's first line number, and ``is_open`` is true if it continues past the chunk.
    """
    transitions = F.col("turns")
    index = F.col("place")
    resolved_transitions = F.when(
        F.col("starts_inside"), F.col("from_inside")
    ).otherwise(F.col("from_outside"))
    is_continuation = F.col("starts_inside") & (index == 0)
    return (
        chunks.join(_compute_quote_states(chunks), "first_line")
        .withColumn("turns", resolved_transitions)
        .select("*", F.posexplode(transitions).alias("place", "start"))
        .where(index % 2 == 0)
        .select(
            "file",
            "block",
            "start",
            F.coalesce(F.get(transitions, index + 1), "last_line").alias("end"),
            F.get(transitions, index + 1).isNull().alias("is_open"),
            F.when(is_continuation, F.col("opened_at"))
            .otherwise(F.col("start"))
            .alias("record_no"),
        )
    )


def _compute_quote_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside quotes, and the line where that record began.

    A chunk preserves the quote state, toggles it or resets it to a fixed value. The state after a
    sequence of chunks is therefore the last reset value with all later toggles applied.
    """
    file_window = Window.partitionBy("file").orderBy(*_FILE_POSITION_COLUMNS)
    open_from_outside = F.col("outside")
    open_from_inside = F.col("inside")
    is_toggled = F.col("flipped")
    base_state = F.last(
        F.when(open_from_outside == open_from_inside, open_from_outside != is_toggled),
        ignorenulls=True,
    ).over(file_window)
    last_transition = F.when(F.col("starts_inside"), F.col("last_inside")).otherwise(
        F.col("last_outside")
    )
    opened_at = F.last(last_transition, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    end_states = alias_columns(
        outside=F.size("from_outside") % 2 == 1,
        inside=F.size("from_inside") % 2 == 1,
        last_outside=F.array_max("from_outside"),
        last_inside=F.when(F.size("from_inside") > 1, F.array_max("from_inside")),
    )
    return (
        chunks.select("file", *_FILE_POSITION_COLUMNS, *end_states)
        .withColumn(
            "flipped",
            F.count_if(open_from_outside & ~open_from_inside).over(file_window) % 2
            == 1,
        )
        .withColumn("ends_inside", F.coalesce(base_state, F.lit(False)) != is_toggled)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select("first_line", "starts_inside", opened_at.alias("opened_at"))
    )


def _validate_quotes_closed(spans: DataFrame, max_record_lines: int) -> None:
    """Reject unclosed quotes and oversized records using only line numbers, before any text is collected."""
    records = spans.groupBy("file", "record_no").agg(
        *alias_columns(
            is_open=F.every("is_open"), lines=F.sum(F.col("end") - F.col("start") + 1)
        )
    )
    if invalid_record := records.where(
        F.col("is_open") | (F.col("lines") > max_record_lines)
    ).first():
        qualifier = "the last " if invalid_record.is_open else ""
        raise ValueError(
            f"A quote in {invalid_record.file} stays open over {qualifier}{invalid_record.lines} lines."
        )
