"""Split CSV files of any size into numbered records, using multiple tasks per file.

Files are always read as lines of text, which keeps them splittable. In most files each line is one
record. Only files with empty lines or quoted line breaks need an extra record assembly step, which
is also distributed. Both code paths produce the same records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from quayside.functions.csv_text import has_unclosed_quote
from quayside.operators.joins import lookup_join
from quayside.operators.running import with_running_total
from quayside.operators.series import Series
from quayside.sources.tables import create_small_df
from quayside.storage import path_to_uri, escape_glob, materialize, ensure_readable_path

# A quote left unclosed for this many lines, or until end of file, is treated as literal text.
MAX_LINES_PER_RECORD = 100_000


def read_records(spark: SparkSession, paths_by_id: Mapping[int, str]) -> DataFrame:
    """Read the files into one row per ``record``, keyed by ``file_id`` and ``record_no``.

    The header is record 0. LF and CRLF line endings may be mixed, and empty lines are skipped.
    """
    lines_df, has_irregular_files = _read_numbered_lines(spark, paths_by_id)
    regular_records_df = lines_df.filter("NOT is_irregular").select(
        "file_id", col("line_no").alias("record_no"), "record"
    )
    if not has_irregular_files:
        return regular_records_df
    return regular_records_df.unionByName(
        _assemble_records(lines_df.filter("is_irregular"))
    )


def _read_numbered_lines(
    spark: SparkSession, paths_by_id: Mapping[int, str]
) -> tuple[DataFrame, bool]:
    """Return numbered lines with a per-file ``is_irregular`` flag, and whether any file is flagged."""
    readable_paths = {
        file_id: ensure_readable_path(spark, path)
        for file_id, path in paths_by_id.items()
    }
    uris = [
        (file_id, path_to_uri(spark, path)) for file_id, path in readable_paths.items()
    ]
    line = col("value")
    has_carriage_return = line.endswith("\r")
    lines_df = materialize(
        spark.read.text(
            list(map(escape_glob, readable_paths.values())), lineSep="\n"
        ).select(
            when(has_carriage_return, left(line, length(line) - 1))
            .otherwise(line)
            .alias("record"),
            has_carriage_return.alias("has_return"),
            (has_unclosed_quote(line) | line.isin("", "\r")).alias("is_odd"),
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
        )
    )
    # IDs are consecutive within an input split, so one offset per split converts them to line numbers.
    file_window = Window.partitionBy("uri")
    splits_df = lines_df.groupBy("uri", "split").agg(
        (F.sum(count("*")).over(file_window.orderBy("split")) - 1 - F.max("id")).alias(
            "offset"
        ),
        bool_or(bool_or("is_odd")).over(file_window).alias("is_irregular"),
    )
    # Materialize the splits so Spark knows their size and can join without shuffling the lines.
    splits_df = materialize(
        splits_df.join(create_small_df(spark, uris, "file_id long, uri string"), "uri")
    )
    numbered_df = lookup_join(lines_df, splits_df, ["uri", "split"], "inner")
    numbered_df = numbered_df.withColumn("line_no", col("id") + col("offset"))
    return numbered_df, not splits_df.filter("is_irregular").isEmpty()


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, then number the non-empty records."""
    start = col("start")
    line_struct = struct("line_no", "record", "has_return")
    grouped_lines_df = (
        _with_record_starts(
            lines_df.select("file_id", "line_no", "record", "has_return")
        )
        .groupBy(
            "file_id", "start", floor((col("line_no") - start) / MAX_LINES_PER_RECORD)
        )
        .agg(
            sort_array(collect_list(line_struct)).alias("lines"),
            ((F.min("line_no") == start) & bool_or("ends_record")).alias("is_whole"),
        )
    )
    leading_lines = transform(
        F.slice("lines", 1, size("lines") - 1),
        lambda line: concat(
            line["record"], when(line["has_return"], "\r\n").otherwise("\n")
        ),
    )
    record_text = concat(
        array_join(leading_lines, ""), element_at("lines", -1)["record"]
    )
    merged_record = array(col("lines")[0].withField("record", record_text))
    exploded_records = inline(
        when(col("is_whole"), merged_record).otherwise(col("lines"))
    )
    non_empty_df = grouped_lines_df.select("file_id", exploded_records).filter(
        col("record") != ""
    )
    numbered_df = with_running_total(non_empty_df, ["file_id"], ["line_no"], lit(1))
    return numbered_df.select(
        "file_id", col("weight_before").alias("record_no"), "record"
    )


def _with_record_starts(lines_df: DataFrame) -> DataFrame:
    """Add ``start``, the first line number of each line's record, and an ``ends_record`` flag.

    Each line either resets the quote state (inside or outside quotes) to a fixed value, preserves
    it or toggles it. The state after a line therefore follows from the most recent reset and the
    number of toggles since.
    """
    text, line_no = col("record"), col("line_no")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    reset_state = struct(
        line_no, (opens_quote.cast("int") - col("flips")).alias("state")
    )
    starts_in_quotes = (col("flips") + zeroifnull("settled.state")) % 2 == 1
    return (
        Series.of(lines_df, "file_id", "line_no")
        .with_columns(
            opens=has_unclosed_quote(text),
            stays=has_unclosed_quote(concat(lit('"'), text)),
        )
        .with_sum_before("flips", (opens_quote & ~stays_quoted).cast("int"))
        .with_max_before("settled", when(opens_quote == stays_quoted, reset_state))
        .with_columns(
            ends_record=~when(starts_in_quotes, stays_quoted).otherwise(opens_quote)
        )
        .with_max_before("start", when(col("ends_record"), line_no + 1))
        .with_columns(start=zeroifnull("start"))
        .rows()
    )
