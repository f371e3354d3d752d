"""Read and write directories of Excel workbooks as DataFrames. Files are parsed and written on the executors."""

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    substring_index,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from msgscan.session import materialize, repartition_small_scan
from msgscan.sources import filesystem
from msgscan.sources.xlsx import iter_sheet_rows, serialize_workbook

logger = logging.getLogger(__name__)

WORKBOOK_PATTERN = "*.xlsx"
MAX_COLUMNS = 16_384
ROWS_PER_WORKBOOK = 100_000
_HEADER_ROW = 1
_MAX_LOGGED_SKIPS = 100
_ROWS_PER_BATCH = 5_000
_PARSED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_no": pa.int32(),
        "headers": pa.list_(pa.string()),
        "cells": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Workbooks:
    """One sheet per workbook (the first by default). `parsed` holds data rows plus a header or error row per file."""

    parsed: DataFrame

    @classmethod
    def from_path(
        cls,
        spark: SparkSession,
        path: str,
        pattern: str = WORKBOOK_PATTERN,
        sheet: str | None = None,
    ) -> "Workbooks":
        """Load a single workbook, or all workbooks in a directory that match `pattern`."""
        file_name = substring_index("path", "/", -1)
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .load(str(path))
        )
        return cls.from_files(
            files_df.select(
                file_name.alias("file_name"), col("content").alias("file_bytes")
            ),
            pattern,
            sheet,
        )

    @classmethod
    def from_files(
        cls,
        files_df: DataFrame,
        pattern: str = WORKBOOK_PATTERN,
        sheet: str | None = None,
    ) -> "Workbooks":
        """Parse `file_bytes` for each row whose `file_name` matches `pattern`, where * and ? are wildcards."""
        name_regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
        matching_df = files_df.where(
            col("file_name").rlike(rf"(?s)\A{name_regex}\z")
        ).select("file_name", "file_bytes")
        parse = partial(_parse_files, sheet=sheet)
        parsed_df = materialize(
            repartition_small_scan(matching_df).mapInArrow(
                parse, from_arrow_schema(_PARSED_SCHEMA)
            )
        )

        read_count, skipped_count = parsed_df.agg(
            count_if(col("row_no") == _HEADER_ROW), count("error")
        ).first()
        if not read_count and not skipped_count:
            raise FileNotFoundError(f"No file matches {pattern}")
        workbooks = cls(parsed_df)
        for file_name, error in workbooks.skipped().take(
            min(skipped_count, _MAX_LOGGED_SKIPS)
        ):
            logger.warning("Skipped %s: %s", file_name, error)
        if not read_count:
            raise ValueError(
                f"None of the {skipped_count} files that match {pattern} is a readable workbook"
            )
        logger.info("Read %d workbooks and skipped %d", read_count, skipped_count)
        return workbooks

    def skipped(self) -> DataFrame:
        """Return the name and error of each file that failed to parse."""
        return self.parsed.where(col("error").isNotNull()).select("file_name", "error")

    def rows(self) -> DataFrame:
        """Return the data rows, each with its `cells` keyed by header and its sheet's `headers`."""
        return self.parsed.where(col("row_no") > _HEADER_ROW).drop("error")

    def united(
        self, extra_headers: Sequence[str] = (), include_source: bool = True
    ) -> DataFrame:
        """Union the workbooks by header into string columns, adding `extra_headers`. Missing columns are null.

        `include_source` prepends the `file_name` and `row_no` columns.
        """
        source_cols = ["file_name", "row_no"] if include_source else []
        headers_df = (
            self.parsed.where(col("row_no") == _HEADER_ROW)
            .select(explode("headers"))
            .distinct()
        )
        headers = sorted(
            {
                *extra_headers,
                *(header for (header,) in headers_df.limit(MAX_COLUMNS + 1).collect()),
            }
        )
        if len(headers) > MAX_COLUMNS:
            raise ValueError(
                f"The workbooks have over {MAX_COLUMNS} different headers, more than a sheet can hold"
            )

        # Spark column names are case-insensitive, so append underscores on collision. Lowercase headers take priority.
        aliases, used_names = {}, set(source_cols)
        for header in reversed(headers):
            aliases[header] = header
            while aliases[header].lower() in used_names:
                aliases[header] += "_"
            used_names.add(aliases[header].lower())
        return self.rows().select(
            *source_cols, *(cell(header).alias(aliases[header]) for header in headers)
        )


def cell(header: str) -> Column:
    return try_element_at("cells", lit(header))


def write_workbooks(
    df: DataFrame, output_dir: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> None:
    """Write `df` to a new directory of workbooks. Retried tasks reuse the same file names, so rows aren't duplicated."""
    spark, headers = df.sparkSession, df.columns
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    filesystem.make_folder(spark, output_dir)
    output_uri = filesystem.as_uri(spark, output_dir)

    def write_partition(partition: Iterator) -> None:
        fs, path = FileSystem.from_uri(output_uri)
        for chunk_index, chunk in enumerate(batched(partition, rows_per_workbook)):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{chunk_index:03d}.xlsx"
            )
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                file.write(serialize_workbook([headers, *chunk]))

    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    df.withColumns(timestamp_casts).foreachPartition(write_partition)
    if not filesystem.has_match(spark, output_dir, WORKBOOK_PATTERN):
        filesystem.write_bytes(
            spark,
            filesystem.join(output_dir, "part-00000-000.xlsx"),
            serialize_workbook([headers]),
        )
    filesystem.write_text(spark, filesystem.join(output_dir, "_SUCCESS"), "")


def _parse_files(
    batches: Iterator[pa.RecordBatch], sheet: str | None
) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["file_name"], batch["file_bytes"])
    )
    records = (
        record
        for name, content in files
        for record in _parse_file(name.as_py(), content.as_py(), sheet)
    )
    for chunk in batched(records, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _PARSED_SCHEMA)


def _parse_file(file_name: str, content: bytes, sheet: str | None) -> Iterator[dict]:
    try:
        # Parse the whole sheet before yielding so that a corrupt file doesn't emit partial results.
        rows = {_HEADER_ROW: {}} | dict(iter_sheet_rows(content, sheet))
    except MemoryError:
        # Running out of memory doesn't mean the file is corrupt. Fail the task so Spark retries it.
        raise
    except Exception as exc:
        yield {"file_name": file_name, "error": f"{type(exc).__name__}: {exc}"}
        return
    first_column_by_header = {
        header: column
        for column, header in sorted(rows[_HEADER_ROW].items(), reverse=True)
    }
    headers = sorted(first_column_by_header)
    for row_no, cells in rows.items():
        cells_by_header = {
            header: cells[column]
            for header, column in first_column_by_header.items()
            if column in cells
        }
        yield {
            "file_name": file_name,
            "row_no": row_no,
            "headers": headers,
            "cells": cells_by_header,
        }
