"""A common interface for a delivery of source files, regardless of source format."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from askmart.operators.ranking import top_n_rows
from askmart.schemas import QUESTION, Dataset
from askmart.sources import archives, csv_lines
from askmart.sources.landed_files import list_files
from askmart.storage.workspace import materialize

SOURCE_FORMATS = ("zip", "csv", "archive_table", "table")


@dataclass(frozen=True)
class Delivery:
    """A dataset's raw ``landed`` data, the typed ``rows`` from its ``reader``, and their order.

    ``count_source`` bypasses the parser, so it can detect rows dropped during reading.
    ``stopping_early``, if the reader supports it, returns the delivery with a per-file row limit.
    When ``count_source`` is expensive, ``lines_read`` returns the number of data lines read so far
    by actions on ``rows``; lines from re-executed tasks are double-counted.
    """

    dataset: Dataset
    reader: str
    landed: DataFrame
    rows: DataFrame
    order: Sequence[str]
    count_source: Callable[[], int]
    stopping_early: Callable[[int], Delivery] | None = None
    lines_read: Callable[[], int] | None = None

    def reusable_rows(self) -> DataFrame:
        """Return the rows for repeated use, materializing them if needed to avoid reparsing."""
        return self.rows if self.rows is self.landed else materialize(self.rows)

    def capped(self, row_limit: int) -> Delivery:
        """Return a copy limited to the first ``row_limit`` rows in file order, for development."""
        source = self.stopping_early(row_limit) if self.stopping_early else self
        return replace(
            self,
            rows=top_n_rows(source.reusable_rows(), self.order, row_limit),
            count_source=lambda: min(source.count_source(), row_limit),
            stopping_early=None,
            lines_read=None,
        )


def from_table(rows: DataFrame, dataset: Dataset) -> Delivery:
    """Create a delivery from typed rows, ordered by ``id`` (questions) or ``row_pos`` (tags)."""
    order = ["id" if dataset.name == QUESTION.name else "row_pos"]
    return Delivery(dataset, "table", rows, rows, order, rows.count)


def from_archives(landed: DataFrame, dataset: Dataset) -> Delivery:
    """ZIP archives. A bad archive or a malformed line fails the job."""

    def read(row_limit: int | None) -> Delivery:
        line_counter = landed.sparkSession.sparkContext.accumulator(0)
        return Delivery(
            dataset,
            "archives",
            landed,
            archives.read_archives(landed, dataset, row_limit, tally=line_counter),
            archives.ARCHIVE_ORDER,
            count_source=lambda: archives.count_data_lines(landed, dataset, row_limit),
            stopping_early=read,
            lines_read=lambda: line_counter.value,
        )

    return read(None)


def delivery_from_lines(
    lines: DataFrame,
    dataset: Dataset,
    order: Sequence[str] = ("line_pos",),
    strict: bool = False,
) -> Delivery:
    """Lines of CSV text. Unless ``strict``, malformed lines are left for the row count to find."""
    rows = csv_lines.select_valid_rows(
        csv_lines.parse_lines(lines, dataset), dataset, strict
    )
    reader = "strict lines" if strict else "lines"
    return Delivery(
        dataset,
        reader,
        lines,
        rows,
        order,
        csv_lines.filter_data_lines(lines, dataset).count,
    )


def open_delivery(
    spark: SparkSession, location: str, dataset: Dataset, source_format: str
) -> Delivery:
    """Open the delivery at ``location`` using one of the ``SOURCE_FORMATS``.

    The formats are ZIP files, plain CSV files, a Parquet table of archive payloads, and a Parquet
    table of typed rows. A ZIP or CSV location with no files, or with an empty file, raises
    ``EmptyDelivery``.
    """
    match source_format:
        case "zip":
            return from_archives(archives.list_zip_files(spark, location), dataset)
        case "csv":
            list_files(spark, location)
            lines = csv_lines.read_text_lines(spark, location)
            return delivery_from_lines(
                lines, dataset, csv_lines.TEXT_FILE_ORDER, strict=True
            )
        case "archive_table":
            return from_archives(spark.read.parquet(location), dataset)
        case "table":
            return from_table(spark.read.parquet(location), dataset)
    raise ValueError(
        f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
    )
