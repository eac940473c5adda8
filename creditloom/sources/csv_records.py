"""Assemble CSV lines into records in parallel, without a full shuffle.

The same grammar applies to files of any size. A quote opens a quoted field only at the start of a
field, and is a literal character elsewhere. Inside a quoted field, two quotes are an escaped quote
and a lone quote closes the field. A line feed ends the record unless it is inside a quoted field.

The only context a file split needs is therefore its initial quote state: open or closed. The first
scan computes each split's state transition, and a window over that small result derives the initial
states. The second scan concatenates lines within each split. Only records that span a split
boundary are shuffled.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from creditloom.sources.scratch import checkpoint

# Pickle this module with the task closure so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_AFTER_CLOSING_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+{_QUOTED}[^,]'

# Whether a quote is open after a line or split, given a closed or an open initial state.
_TRANSITION_COLUMNS = ("open_if_closed", "open_if_open")
_SOURCE_COLUMNS = ("file_name", "piece")
_RECORD_PART_SCHEMA = """file_name string, piece bigint, file bigint,
    position bigint, record binary, begins boolean, ends boolean"""

_Batches = Iterator[pa.RecordBatch]


def with_split_metadata(lines: DataFrame) -> DataFrame:
    """Add the file ID, split ID and split start offset to each line of a text source."""
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    return lines.withColumns(
        {
            "file": xxhash64("_metadata.file_path"),
            "split": xxhash64("_metadata.file_path", start, length),
            "start": start,
        }
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return each ``record`` with its ``file_name``, ``piece`` and ``position`` (ascending from 0).

    ``lines`` must come directly from ``with_split_metadata``. The read fails if a file ends inside
    a quoted field.
    """
    line = col("line")
    has_quote = line.contains('"')
    transition = has_quote & ~line.rlike(_CLOSED_LINE), ~(
        has_quote & _closes_open_quote(line)
    )
    lines = lines.withColumns(dict(zip(_TRANSITION_COLUMNS, transition, strict=True)))
    split_states = checkpoint(_compute_split_states(lines))

    def extract_parts(lines: DataFrame) -> DataFrame:
        has_state = assert_well_formed(
            col("starts_open").isNotNull(), "been split differently in two scans"
        )
        lines_with_state = lines.join(broadcast(split_states), "split", "left").filter(
            has_state
        )
        columns = [
            *_SOURCE_COLUMNS,
            "file",
            "split",
            "start",
            "starts_open",
            *_TRANSITION_COLUMNS,
        ]
        parts = lines_with_state.select(*columns, line.cast("binary")).mapInArrow(
            _extract_record_parts, _RECORD_PART_SCHEMA
        )
        return parts.withColumn("record", col("record").cast("string"))

    records = (
        extract_parts(lines)
        .filter("begins AND ends")
        .select(*_SOURCE_COLUMNS, "position", "record")
    )
    open_splits = split_states.filter("starts_open OR ends_open")
    if open_splits.isEmpty():
        return records
    sorted_parts = sort_array(collect_list(struct("position", "record")))["record"]
    cross_split_records = (
        extract_parts(lines.join(broadcast(open_splits), "split", "left_semi"))
        .filter("NOT (begins AND ends)")
        .withColumn(
            "no",
            count_if("begins").over(Window.partitionBy("file").orderBy("position")),
        )
        .groupBy("file", "no", *_SOURCE_COLUMNS)
        .agg(
            F.min("position").alias("position"),
            array_join(sorted_parts, "\n").alias("record"),
        )
        .filter(
            assert_well_formed(col("record").rlike(_CLOSED_LINE), "an unmatched quote")
        )
    )
    return records.union(cross_split_records.drop("file", "no"))


def normalize_quotes(record: Column) -> Column:
    """Move any text that follows a field's closing quote inside the quotes."""

    def normalize_field(field: Column) -> Column:
        quoted_prefix = regexp_extract(field, rf"\A{_QUOTED}", 0)
        escaped_suffix = replace(
            substr(field, F.length(quoted_prefix) + 1), lit('"'), lit('""')
        )
        requoted = concat(
            left(quoted_prefix, F.length(quoted_prefix) - 1), escaped_suffix, lit('"')
        )
        return when(quoted_prefix == "", field).otherwise(requoted)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    has_trailing_text = record.contains('"') & record.rlike(_TEXT_AFTER_CLOSING_QUOTE)
    return when(
        has_trailing_text, array_join(transform(fields, normalize_field), ",")
    ).otherwise(record)


def count_fields(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    return F.length(regexp_replace(record, f"(?<![^,]){_QUOTED}|[^,]++", "")) + 1


def assert_well_formed(condition: Column, reason: str) -> Column:
    """Return a column that is true if ``condition`` holds, or raises an error naming the file."""
    message = concat(lit("the CSV file "), "file_name", lit(f" has {reason}"))
    return when(condition, True).otherwise(raise_error(message))


def _closes_open_quote(line: Column) -> Column:
    return concat(lit('"'), line).rlike(_CLOSED_LINE)


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute the quote state at the start and end of each file split.

    The result has one row per split, so it is no larger than Spark's own task list for the scan.
    """
    schema = "file bigint, split bigint, start bigint, open_if_closed boolean, open_if_open boolean"
    transitions = lines.select(
        "file", "split", "start", *_TRANSITION_COLUMNS
    ).mapInArrow(_compute_split_transitions, schema)
    file_window = Window.partitionBy("file").orderBy("start")
    flipped = count_if(expr("open_if_closed > open_if_open")).over(file_window) % 2 == 1
    reset_state = expr(
        "IF(open_if_closed = open_if_open, open_if_closed != flipped, NULL)"
    )
    ends_open = last(reset_state, ignorenulls=True).over(file_window).eqNullSafe(
        True
    ) != col("flipped")
    return (
        transitions.withColumn("flipped", flipped)
        .withColumn("ends_open", ends_open)
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .select("split", "starts_open", "ends_open")
    )


def _group_by_split(batches: _Batches) -> Iterator[_Batches]:
    """Return one iterator of batches per split, preserving row order."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["split"]).run_ends.to_pylist()]
        )
    )
    return (
        split_batches
        for _, split_batches in groupby(runs, key=lambda run: run["split"][0].as_py())
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Compute the quote state after each line. A line preserves, flips or resets the state."""
    if_closed, if_open = (
        np.append(starts_open, lines[name]) for name in _TRANSITION_COLUMNS
    )
    flipped = np.logical_xor.accumulate(if_closed > if_open)
    last_reset_index = np.maximum.accumulate(
        (if_closed == if_open) * np.arange(len(flipped))
    )
    return ((if_closed ^ flipped)[last_reset_index] ^ flipped)[1:]


def _compute_split_transitions(batches: _Batches) -> _Batches:
    for split_batches in _group_by_split(batches):
        states = [False, True]
        for lines in split_batches:
            states = [_compute_quote_states(lines, state)[-1] for state in states]
        split_metadata = {name: lines[name][:1] for name in ("file", "split", "start")}
        yield pa.record_batch(
            split_metadata
            | {name: [x] for name, x in zip(_TRANSITION_COLUMNS, states, strict=True)}
        )


def _extract_record_parts(batches: _Batches) -> _Batches:
    """Yield each split's records. The first and last are partial if they span a split boundary."""
    for split_batches in _group_by_split(batches):
        buffered_lines = None
        for lines in split_batches:
            if buffered_lines is None:
                position = lines["start"][0].as_py()
                starts_open = lines["starts_open"][0].as_py()
            else:
                lines = pa.concat_batches([buffered_lines, lines])
            offsets = np.flatnonzero(
                np.append(True, ~_compute_quote_states(lines, starts_open))
            )
            if num_consumed := int(offsets[-1]):
                yield _build_record_part_batch(
                    lines, offsets, position, starts_open, ends=True
                )
                position = position + num_consumed
                starts_open = False
            buffered_lines = lines.slice(num_consumed)
        if len(buffered_lines):
            yield _build_record_part_batch(
                buffered_lines,
                np.array([0, len(buffered_lines)]),
                position,
                starts_open,
                ends=False,
            )


def _build_record_part_batch(
    lines: pa.RecordBatch,
    offsets: np.ndarray,
    position: int,
    starts_open: bool,
    ends: bool,
) -> pa.RecordBatch:
    start_offsets = offsets[:-1]
    record_lines = pa.LargeListArray.from_arrays(offsets, lines["line"])
    return pa.record_batch(
        {
            **{
                name: lines[name].take(start_offsets)
                for name in (*_SOURCE_COLUMNS, "file")
            },
            "position": position + start_offsets,
            "record": pc.binary_join(
                record_lines, pa.scalar(b"\n", lines["line"].type)
            ),
            "begins": (start_offsets > 0) | (not starts_open),
            "ends": np.full(len(start_offsets), ends),
        }
    )
