"""Full refresh in checkpointed stages, so an interrupted run can resume."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.operators import area, cases, master, outliers, stock, tallies
from quaybook.operators.invoices.results import VALIDATION_COLUMNS
from quaybook.operators.reshape import build_grid, record
from quaybook.plans.shared import (
    INVOICE_TABLES,
    routed_cases_of,
    get_stock_date_ranges,
    verdicts_of,
)
from quaybook.sources.output import Output
from quaybook.sources.storage import Storage
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)

COMPLETED = "completed"
FAILED = "failed"
SKIPPED = "skipped"

StageOutputs = Mapping[str, DataFrame]


class StageFailedError(RuntimeError):
    """Raised when a required stage fails."""


@dataclass(frozen=True)
class Stage:
    """One step of the refresh.

    Attributes:
        reads: input table names. A change to these tables or to the upstream stages in `after` makes the output stale.
        build: builds the output from the input tables and the outputs of the stages completed so far.
    """

    name: str
    required: bool
    reads: tuple[str, ...]
    build: Callable[[Tables, StageOutputs], DataFrame]
    after: tuple[str, ...] = ()


def _build_stock(tables: Tables, _: StageOutputs) -> DataFrame:
    return stock.onhand_summary(tables.read("stock_rows"))


def _build_flows(tables: Tables, _: StageOutputs) -> DataFrame:
    return cases.flow_codes(tables.register, tables.network)


def _build_area(tables: Tables, _: StageOutputs) -> DataFrame:
    return area.build_ledger(
        tallies.aggregate_floor_area(tables.register, tables.network, tables.routes),
        tables.network,
    )


def _build_invoices(tables: Tables, _: StageOutputs) -> DataFrame:
    return verdicts_of(tables).select(*VALIDATION_COLUMNS, "first_line_id")


def _master(tables: Tables, done: StageOutputs) -> DataFrame:
    tables.require_rows("case_register")
    hot_codes = master.find_hot_codes(tables.register)
    routed_cases_df = routed_cases_of(tables, whole_rows=True)
    return master.build(
        routed_cases_df, get_stock_date_ranges(tables), done.get("invoices"), hot_codes
    )


def _build_analytics(_: Tables, done: StageOutputs) -> DataFrame:
    return outliers.measure_outliers(done["master"])


_REGISTER_TABLES = ("case_register", "dim_location")

STAGES = (
    Stage("stock", True, ("stock_rows",), _build_stock),
    Stage("flows", True, _REGISTER_TABLES, _build_flows),
    Stage("area", True, (*_REGISTER_TABLES, "transfer_routes"), _build_area),
    Stage("invoices", False, INVOICE_TABLES, _build_invoices),
    Stage(
        "master", True, (*_REGISTER_TABLES, "stock_rows"), _master, after=("invoices",)
    ),
    Stage("analytics", False, (), _build_analytics, after=("master",)),
)


def staged_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    analytics: bool = True,
) -> DataFrame:
    """Refresh stock, flows, area, invoices, master and analytics in order, and return one status row per stage.

    Each stage writes a table named after it, then a checkpoint in `_stages`. A rerun in the same directory
    reuses completed stages whose inputs are unchanged. If invoices or analytics fails, the failure is recorded
    and the run continues; any other failure aborts the run.
    """
    runner = _RefreshRunner(Tables(spark, data_dir), Output(spark, out_dir, "refresh"))
    status_rows = []
    for stage_no, stage in enumerate(STAGES, start=1):
        state = (
            runner.run(stage)
            if analytics or stage.name != "analytics"
            else {"status": SKIPPED}
        )
        status_row = record(
            stage_no=F.lit(stage_no),
            stage=F.lit(stage.name),
            required=F.lit(stage.required),
            status=F.lit(state["status"]),
            row_count=F.lit(state.get("row_count")).cast("bigint"),
        )
        status_rows.append(status_row)
    return build_grid(spark, line=F.array(*status_rows)).select("line.*")


class _RefreshRunner:
    """Runs stages against one output directory and checkpoints their state."""

    def __init__(self, tables: Tables, output: Output) -> None:
        self._tables = tables
        self._output = output
        self._storage = Storage(tables.spark)
        self._outputs: dict[str, DataFrame] = {}
        self._sources: dict[str, dict] = {}

    def run(self, stage: Stage) -> dict:
        """Build the stage unless it is up to date, and return its state."""
        fingerprints = {
            name: self._storage.fingerprint(self._tables.path(name))
            for name in stage.reads
        }
        fingerprints |= {name: self._sources.get(name) for name in stage.after}
        state = self._recorded(stage)
        if state.get("status") == COMPLETED and state["sources"] == fingerprints:
            log.info("stage %s is up to date", stage.name)
            self._outputs[stage.name] = self._tables.spark.read.parquet(
                self._output.path(stage.name)
            )
        else:
            state = self._build(stage, fingerprints)
        if state["status"] == COMPLETED:
            self._sources[stage.name] = fingerprints
        return state

    def _build(self, stage: Stage, fingerprints: dict) -> dict:
        self._record(stage, status="started")
        try:
            self._tables.require(*stage.reads)
            written_df = self._output.write(
                stage.name, stage.build(self._tables, self._outputs)
            )
            row_count = written_df.count()
        except Exception as error:
            state = self._record(stage, status=FAILED, error=str(error))
            if stage.required:
                raise StageFailedError(f"stage {stage.name} failed: {error}") from error
            log.warning("optional stage %s failed: %s", stage.name, error)
            return state
        self._outputs[stage.name] = written_df
        log.info("stage %s stored %d rows", stage.name, row_count)
        return self._record(
            stage, status=COMPLETED, row_count=row_count, sources=fingerprints
        )

    def _record(self, stage: Stage, **state) -> dict:
        self._output.write_json(f"_stages/{stage.name}.json", state)
        return state

    def _recorded(self, stage: Stage) -> dict:
        """Load the stage's last checkpoint, or return an empty dict if it is missing or only partially written."""
        try:
            return json.loads(
                self._storage.read_text(self._output.path(f"_stages/{stage.name}.json"))
            )
        except (FileNotFoundError, json.JSONDecodeError):
            return {}
