"""Full refresh pipeline: read, fingerprint, validate, model, revalidate, publish and load."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from askmart.model import star
from askmart.plans.stages import StageRunner, input_signature
from askmart.quality.checks import RowCountCheck, check_unique, require_checks_passed
from askmart.schemas import (
    DIM_DATE,
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    QUESTION_TAGS_HASH,
    QUESTIONS_HASH,
)
from askmart.session import map_concurrently, run_concurrently
from askmart.sources.delivery import Delivery
from askmart.storage.lake import Lake
from askmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshStopped(RuntimeError):
    """Raised when a refresh reaches its ``stop_before`` table."""


class Refresh:
    """A single full refresh attempt that stages its tables under ``staging``.

    Nothing is published to the lake until all six tables are staged and all checks have passed. A
    retry with the same staging location, input files and parse options skips completed tables.
    ``row_cap`` limits each input to its first N rows. ``stop_before`` ends the attempt before the
    named table, which is useful for running a refresh in steps or testing a restart.
    """

    def __init__(
        self,
        questions: Delivery,
        tags: Delivery,
        staging: str,
        row_cap: int | None = None,
        stop_before: str | None = None,
    ):
        self._questions = questions
        self._tags = tags
        self._row_cap = row_cap
        self._stop_before = stop_before
        parse_configs = [
            (delivery.reader, delivery.dataset) for delivery in (questions, tags)
        ]
        signature = f"{input_signature(questions.landed, tags.landed)}, row cap {row_cap}, {parse_configs}"
        self.stages = StageRunner(questions.rows.sparkSession, staging, signature)
        self.tables: dict[str, DataFrame] = {}
        self.row_counts: list[RowCountCheck] = []

    def run(self, lake: Lake, warehouse: Warehouse | None = None) -> None:
        """Build, validate and publish the tables, then reload the warehouse if one is given."""
        tables = self.build()
        log.info("all checks passed; publishing")
        lake.publish(tables, self._row_cap)
        if warehouse is not None:
            log.info("loading the warehouse")
            warehouse.load_star(lake, "replace")

    def build(self) -> dict[str, DataFrame]:
        """Stage and validate all six tables. Raises ``CheckFailed`` if a check fails."""
        self.row_counts = map_concurrently(
            self._stage_input, [self._questions, self._tags]
        )
        require_checks_passed(self.row_counts)
        run_concurrently(self._stage_dates, self._stage_questions, self._stage_tags)
        return self.tables

    def _stage(self, table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if table_name == self._stop_before:
            raise RefreshStopped(f"stopped before {table_name}")
        self.tables[table_name] = self.stages.stage(table_name, build)
        return self.tables[table_name]

    def _stage_input(self, delivery: Delivery) -> RowCountCheck:
        if self._row_cap is not None:
            delivery = delivery.capped(self._row_cap)
        dataset = delivery.dataset

        def get_source_count(
            count_rows: Callable[[], int] = delivery.count_source,
        ) -> int:
            return self.stages.figure(f"{dataset.name}_source_rows", count_rows)

        def stage_and_count() -> int:
            hashed_df = star.fingerprinted(delivery.rows, dataset)
            return self._stage(dataset.hashed_table, lambda: hashed_df).count()

        if delivery.lines_read is None:
            return RowCountCheck(
                dataset.name, *run_concurrently(get_source_count, stage_and_count)
            )
        # Reuse the line count collected while reading. Rescan the source only if the counts
        # don't match, which can happen after a task retry.
        n_staged = stage_and_count()
        counts_match = 0 < n_staged == delivery.lines_read()
        n_source = get_source_count(
            delivery.lines_read if counts_match else delivery.count_source
        )
        return RowCountCheck(dataset.name, n_source, n_staged)

    def _stage_dates(self) -> None:
        dates = self._stage(
            DIM_DATE, lambda: star.dim_date(self.tables[QUESTIONS_HASH])
        )
        require_checks_passed([check_unique(DIM_DATE, dates, "date")])

    def _stage_questions(self) -> None:
        self._stage(
            FACT_QUESTION, lambda: star.fact_question(self.tables[QUESTIONS_HASH])
        )

    def _stage_tags(self) -> None:
        hashed_df = self.tables[QUESTION_TAGS_HASH]
        tags = self._stage(DIM_TAG, lambda: star.dim_tag(hashed_df, self._tags.order))
        run_concurrently(
            lambda: require_checks_passed([check_unique(DIM_TAG, tags, "tag")]),
            lambda: self._stage(
                FACT_QUESTION_TAG, lambda: star.fact_question_tag(hashed_df, tags)
            ),
        )


def publish_unchecked(questions: Delivery, tags: Delivery, lake: Lake) -> None:
    """Publish all six tables directly, without staging or validation, for exploratory work."""
    lake.publish(build_unchecked_tables(questions, tags))


def build_unchecked_tables(questions: Delivery, tags: Delivery) -> dict[str, DataFrame]:
    """Build an extract's six tables, keyed by name, without staging or validation."""
    question_rows, tag_rows = map_concurrently(
        lambda delivery: star.fingerprinted(delivery.reusable_rows(), delivery.dataset),
        [questions, tags],
    )
    dim_tag_df = star.dim_tag(tag_rows, tags.order)
    return {
        QUESTIONS_HASH: question_rows,
        QUESTION_TAGS_HASH: tag_rows,
        DIM_DATE: star.dim_date(question_rows),
        DIM_TAG: dim_tag_df,
        FACT_QUESTION: star.fact_question(question_rows),
        FACT_QUESTION_TAG: star.fact_question_tag(tag_rows, dim_tag_df),
    }
