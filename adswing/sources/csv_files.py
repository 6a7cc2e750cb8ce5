"""Read folders of CSV files as numbered lines or records. In both cases, large files are split across tasks.

Spark reads a multiline CSV file in a single task, because it can't tell whether a split starts inside a quoted field.
This module parses each split under both assumptions, then resolves the actual quote state with a prefix scan over one
summary row per split (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.csv import ends_in_quotes
from adswing.relational.broadcasts import measured
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.ranking import number_rows_across_blocks
from adswing.session import materialize

CSV_GLOB = "*.{csv,CSV,csv.gz}"
# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_LINES = 100_000

_FILE_KEYS = ["path", "modified"]
_SPLIT_KEYS = ["path", "_block"]
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_extract_folder(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read a folder of CSV files into the ``extract_lines`` schema.

    ``exported_at`` is the file's modification time and ``extract_id`` is a hash of that time and the path, so reads are
    deterministic. With ``multiline``, quoted line breaks are preserved and each record is numbered by its first line.
    Leave it disabled if lines may be truncated: a line ending inside quotes would be merged with the following lines.
    """
    if multiline:
        # Fall back to individual lines for unterminated records.
        lines_expr = r"split(trim(TRAILING '\r' FROM record), '\r?\n')"
        explode_expr = (
            f"posexplode(IF(whole, array(record), {lines_expr})) AS (offset, line)"
        )
        lines_df = derive(
            read_records(spark, folder).selectExpr("*", explode_expr),
            line_no="int(line_no + offset)",
        )
    else:
        lines_df = number_rows_across_blocks(
            materialize(_read_lines(spark, folder)), ["path"], "line_no"
        )
    return lines_df.selectExpr(
        "xxhash64(path, modified) extract_id",
        "line_no",
        "modified exported_at",
        "line csv_line",
    )


def read_records(
    spark: SparkSession, folder: str, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read each CSV ``record`` in a folder, along with its ``path``, ``modified`` time and ``line_no``.

    A record ends at an unquoted line feed, and a preceding carriage return is stripped. If its quotes aren't closed
    within ``max_lines``, it is returned in chunks of that many lines, with ``whole`` set to false.
    """
    state_exprs = {
        name: ends_in_quotes("line", in_quotes)
        for name, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    split_window = f"PARTITION BY {', '.join(_SPLIT_KEYS)} ORDER BY _row"
    lines_df = derive(_read_lines(spark, folder, separator="\n"), **state_exprs)
    lines_df = derive(
        _propagate_quote_state(lines_df, split_window),
        place=f"row_number() OVER ({split_window})",
    )
    last_end_exprs = {
        f"end_{name}": f"max(IF({name}, NULL, place))" for name in _INITIAL_QUOTE_STATES
    }
    prev_end_exprs = {
        name: f"{expr} OVER ({split_window} {_PRECEDING_ROWS_FRAME})"
        for name, expr in last_end_exprs.items()
    }
    lines_df = materialize(derive(lines_df, **prev_end_exprs))

    def select_by_quote_state(prefix: str = "") -> str:
        return f"IF(inside, {prefix}if_inside, {prefix}if_outside)"

    file_window = "PARTITION BY path ORDER BY _block"
    final_state_exprs = {
        name: f"max_by({name}, place)" for name in _INITIAL_QUOTE_STATES
    }
    splits_df = derive(
        _propagate_quote_state(
            aggregate(
                lines_df,
                _SPLIT_KEYS,
                lines="count(*)",
                **final_state_exprs,
                **last_end_exprs,
            ),
            file_window,
        ),
        inside=f"lag(if_outside, 1, false) OVER ({file_window})",
        skipped=f"sum(lines) OVER ({file_window}) - lines",
    )
    earlier_end_expr = f"max(skipped + {select_by_quote_state('end_')}) OVER ({file_window} {_PRECEDING_ROWS_FRAME})"
    numbered_df = project(
        look_up(
            lines_df,
            measured(
                project(
                    splits_df,
                    [*_SPLIT_KEYS, "inside", "skipped"],
                    earlier_end=earlier_end_expr,
                )
            ),
            _SPLIT_KEYS,
        ),
        [*_FILE_KEYS, "line"],
        number="skipped + place",
        first=f"coalesce(skipped + {select_by_quote_state('end_')}, earlier_end, 0) + 1",
        goes_on=select_by_quote_state(),
    )
    return _assemble_records(numbered_df, max_lines)


def _read_lines(
    spark: SparkSession, folder: str, separator: str | None = None
) -> DataFrame:
    return project(
        spark.read.text(folder, lineSep=separator, pathGlobFilter=CSV_GLOB),
        [],
        path="_metadata.file_path",
        modified="_metadata.file_modification_time",
        line="value",
        _block="_metadata.file_block_start",
        _row="monotonically_increasing_id()",
    )


def _propagate_quote_state(segments_df: DataFrame, window: str) -> DataFrame:
    """Express each text segment's final quote state in terms of the first segment's initial state instead of its own.

    A segment preserves the state, toggles it, or resets it to a fixed value. The result therefore depends only on the
    last reset and the parity of the toggles since then.
    """
    parity_df = derive(
        segments_df,
        _odd=f"count_if(if_outside AND NOT if_inside) OVER ({window}) % 2 = 1",
    )
    last_reset_expr = f"last(IF(if_outside = if_inside, if_outside != _odd, NULL), true) OVER ({window})"
    state_exprs = {
        name: f"ifnull({last_reset_expr}, {in_quotes}) != _odd"
        for name, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    return derive(parity_df, **state_exprs).drop("_odd")


def _assemble_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Concatenate lines into records. Only multiline records are shuffled."""
    lines_df = derive(
        lines_df,
        line=r"IF(NOT goes_on AND endswith(line, '\r'), left(line, length(line) - 1), line)",
        line_no=f"number - (number - first) % {max_lines}",
    )
    is_single_line = "number = first AND NOT goes_on"
    record_keys = [*_FILE_KEYS, "line_no"]
    multiline_df = aggregate(
        lines_df.filter(f"NOT ({is_single_line})"),
        record_keys,
        record=r"array_join(sort_array(collect_list((number, line))).line, '\n')",
        whole="bool_or(line_no = first AND NOT goes_on)",
    )
    return project(
        lines_df.filter(is_single_line), record_keys, record="line", whole="true"
    ).union(multiline_df)
