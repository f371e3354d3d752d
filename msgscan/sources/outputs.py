"""Writers for a job's tables, documents and reports. Names are timestamped so runs don't overwrite each other."""

import json
import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from msgscan.session import materialize, get_checkpoint_dir
from msgscan.sources import filesystem
from msgscan.sources.workbooks import write_workbooks

logger = logging.getLogger(__name__)

FORMATS = ("parquet", "xlsx", "csv", "json", "jsonl")
EXTENSIONS = tuple(f".{name}" for name in FORMATS)
# Standard CSV options that preserve quotes, line breaks, and leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_DOCUMENT_ROWS = 10_000
BYTE_ORDER_MARK = "\ufeff"


def make_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


def save_table(
    df: DataFrame, path: str, stamped: bool = True, for_excel: bool = False
) -> str:
    """Write `df` to a directory and return its path. The format is inferred from the extension and defaults to CSV.

    `for_excel` starts each CSV file with a byte order mark, without which Excel garbles Korean text.
    """
    stem, extension = posixpath.splitext(path)
    if extension not in EXTENSIONS:
        stem, extension = path, ".csv"
    output_path = (
        f"{stem}_{make_timestamp()}{extension}" if stamped else stem + extension
    )
    match extension:
        case ".parquet":
            df.write.parquet(output_path)
        case ".xlsx":
            write_workbooks(_serialize_nested_columns(df), output_path)
        case ".csv":
            first_col, *other_cols = df.columns
            _serialize_nested_columns(df).toDF(
                BYTE_ORDER_MARK * for_excel + first_col, *other_cols
            ).write.options(**CSV_DIALECT).csv(output_path)
        case _:
            df.write.json(output_path)
    logger.info("Wrote %s", output_path)
    return output_path


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns to JSON for formats that don't support nested types."""
    return df.withColumns(
        {name: to_json(name) for name, dtype in df.dtypes if dtype.endswith(">")}
    )


class OutputFolder:
    """A job's output directory: `folder` if given, otherwise a new directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder
            or filesystem.join(get_checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")
        )

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def export(self, name: str, df: DataFrame, for_excel: bool = False) -> str:
        """Write `df` in the format given by the extension of `name` and return the path."""
        return save_table(df, self.path(name), for_excel=for_excel)

    def result(
        self, name: str, df: DataFrame, file_format: str
    ) -> tuple[DataFrame, str]:
        """Compute `df` once and write it as `file_format`. Return the materialised DataFrame and the output path."""
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
            )
        if file_format == "parquet":
            path = self.export(f"{name}.parquet", df)
            return self.spark.read.schema(df.schema).parquet(path), path
        df = materialize(df)
        return df, self.export(f"{name}.{file_format}", df)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and read it back to avoid recomputation."""
        path = self.path(f"{name}_{make_timestamp()}.parquet")
        df.write.parquet(path, partitionBy=partition_by)
        logger.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def document(self, name: str, content: Mapping) -> str:
        """Write one JSON document and return its path."""
        return self._write(
            name, "json", json.dumps(content, ensure_ascii=False, indent=2, default=str)
        )

    def figures(self, name: str, metrics: Mapping) -> str:
        """Log summary metrics and save them as a JSON document."""
        logger.info("%s: %s", name, metrics)
        return self.document(name, metrics)

    def text_report(self, name: str, sections: Mapping[str, object]) -> str:
        """Write a plain-text report with titled sections. A section is a value, a mapping or the result of `embed`."""
        return self._write(
            name,
            "txt",
            "\n".join(
                f"## {title}\n{_as_text(body)}\n" for title, body in sections.items()
            ),
        )

    def embed(self, name: str, df: DataFrame) -> list[dict] | dict:
        """Collect rows to embed in a document. Above `MAX_DOCUMENT_ROWS`, export to Parquet and return a reference."""
        rows = df.limit(MAX_DOCUMENT_ROWS + 1).collect()
        if len(rows) > MAX_DOCUMENT_ROWS:
            return {"table": self.export(f"{name}.parquet", df)}
        return [row.asDict(recursive=True) for row in rows]

    def _write(self, name: str, extension: str, content: str) -> str:
        path = self.path(f"{name}_{make_timestamp()}.{extension}")
        filesystem.write_text(self.spark, path, content)
        logger.info("Wrote %s", path)
        return path


def _as_text(body: object) -> str:
    match body:
        case float():
            return f"{body:.4f}"
        case dict():
            return "\n".join(
                f"{name}: {_as_text(value)}" for name, value in body.items()
            )
        case [dict() as first_row, *_]:
            return "\n".join(
                [
                    "\t".join(first_row),
                    *("\t".join(map(_as_text, row.values())) for row in body),
                ]
            )
        case list():
            return ", ".join(map(_as_text, body)) or "(none)"
        case _:
            return " ".join(str(body).splitlines())
