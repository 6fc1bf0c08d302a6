"""Fixed-size samples: a prefix of each archive file, or the first records of a collection."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.parsing import is_json, filter_valid_json, with_parsed_json
from forgepulse.operators.ranking import add_row_numbers, top_per_group
from forgepulse.scratch import materialize

_BLOCK_LINES = 8192


@dataclass(frozen=True)
class FileCap:
    """A limit on how many lines or records to read from the start of each file.

    In ``lines`` mode every line counts toward the cap; in ``records`` mode only valid JSON does.
    """

    mode: Literal["lines", "records"]
    size: int

    def __post_init__(self) -> None:
        if self.mode not in ("lines", "records") or self.size < 1:
            raise ValueError(f"not a valid cap: {self}")

    def admits(self) -> Column:
        """Check whether a row from ``read_file_prefixes`` is a record within this cap."""
        return F.col("is_record") & (F.col(f"{self.mode}_so_far") <= self.size)


def _find_head_ends(lines: DataFrame, size: int) -> DataFrame:
    """Find each file's ``head_end`` cutoff covering its first ``size`` lines, and ``has_more``.

    Lines are counted in blocks of line numbers, which avoids reading their text or sorting them.
    Even with sparse line numbers, one task handles only the first ``size + 1`` blocks of a file.
    """
    block = F.floor(F.col("line_no") / _BLOCK_LINES).alias("block")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks = lines.groupBy("file_name", block).agg(
        F.count("*").alias("lines"), F.max("line_no").alias("block_end")
    )
    return materialize(
        top_per_group(blocks, ["file_name"], ["block"], size + 1, "rank")
        .withColumn("in_head", cumulative_lines - F.col("lines") < size)
        .groupBy("file_name")
        .agg(
            F.max(F.when(F.col("in_head"), F.col("block_end"))).alias("head_end"),
            F.max(~F.col("in_head")).alias("has_more"),
        )
    )


def _parse_file_heads(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Parse each file up to its ``head_end``. The maximum cutoff lets the scan skip later lines."""
    prefixes = (
        lines.filter(F.col("line_no") <= cutoffs.agg(F.max("head_end")).scalar())
        .join(cutoffs, "file_name")
        .filter(F.col("line_no") <= F.col("head_end"))
    )
    return with_parsed_json(prefixes).select(
        *lines.columns, is_json().alias("is_record")
    )


def read_file_prefixes(lines: DataFrame, cap: FileCap) -> DataFrame:
    """Read a prefix of each file that is long enough to apply ``cap`` or any smaller cap.

    Only roughly that prefix is parsed, shuffled and sorted, regardless of file size. In ``records``
    mode, ``2 * cap.size`` lines nearly always suffice; if not, the rest of the file is scanned.
    """
    by_records = cap.mode == "records"
    cutoffs = _find_head_ends(lines, 2 * cap.size if by_records else cap.size)
    prefixes = _parse_file_heads(lines, cutoffs)
    if by_records and not cutoffs.filter("has_more").isEmpty():
        prefixes = materialize(prefixes)
        counts = prefixes.groupBy("file_name").agg(
            F.count_if("is_record").alias("found")
        )
        below_cap = counts.filter(F.col("found") < cap.size).join(
            cutoffs.filter("has_more"), "file_name"
        )
        if not below_cap.isEmpty():
            candidates = lines.join(materialize(below_cap), "file_name")
            rest = filter_valid_json(
                candidates.filter("line_no > head_end").select(lines.columns)
            )
            prefixes = prefixes.unionByName(
                _parse_file_heads(rest, _find_head_ends(rest, cap.size))
            )
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    return prefixes.withColumns(
        {
            "lines_so_far": F.row_number().over(file_window),
            "records_so_far": F.count_if("is_record").over(file_window),
        }
    )


def apply_file_cap(lines: DataFrame, cap: FileCap | None) -> DataFrame:
    """Return the well-formed archive lines within ``cap``, or all of them if there is no cap."""
    if cap is None:
        return filter_valid_json(lines)
    return read_file_prefixes(lines, cap).filter(cap.admits()).select(lines.columns)


def apply_quota(records: DataFrame, quota: int) -> DataFrame:
    """Drop records that arrive after the first ``quota``. Sorts only the ``arrival`` keys."""
    ranked_keys = add_row_numbers(records.select("arrival"), ["arrival"], "position")
    cutoff = (
        ranked_keys.filter(F.col("position") <= quota).agg(F.max("arrival")).scalar()
    )
    return records.filter(F.col("arrival") <= cutoff)


def fill_quota(records: DataFrame, quota: int | None) -> DataFrame:
    """Return the first ``quota`` records by ``arrival``, with their ``position``.

    If ``quota`` is None, all records are returned without sorting or numbering.
    """
    if quota is None:
        return records
    return add_row_numbers(records, ["arrival"], "position").filter(
        F.col("position") <= quota
    )
