"""Row count and duration metrics for job steps."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger("tillhouse")

_STEP_SCHEMA = pa.schema(
    {"step": pa.string(), "row_count": pa.int64(), "seconds": pa.float64()}
)


@dataclass
class Step:
    step: str
    row_count: int | None = None
    seconds: float = 0.0


class StepLog:
    """Times and logs steps. `on_step` is called after each completed step and may raise to abort the job."""

    def __init__(self, on_step: Callable[[Step], None] | None = None):
        self.steps: list[Step] = []
        self._on_step = on_step

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        step = Step(name)
        start_time = time.monotonic()
        yield step
        step.seconds = round(time.monotonic() - start_time, 3)
        self.steps.append(step)
        row_count_suffix = "" if step.row_count is None else f", {step.row_count} rows"
        logger.info("%s: %.1f s%s", name, step.seconds, row_count_suffix)
        if self._on_step:
            self._on_step(step)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the completed steps as a small DataFrame (about a dozen rows), in completion order."""
        arrow_table = pa.Table.from_pylist(
            [asdict(step) for step in self.steps], _STEP_SCHEMA
        )
        return spark.createDataFrame(arrow_table).coalesce(1)
