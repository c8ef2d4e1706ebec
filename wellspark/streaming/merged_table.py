"""A merge-on-read Parquet table with exactly-once writes whose cost scales with batch size."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, count, count_if, lit, struct, when

from wellspark.functions.months import month_ordinal
from wellspark.sources import files

SNAPSHOT = "snapshot"


def observe_batch(
    batch_df: DataFrame, observation: Observation, condition: Column
) -> DataFrame:
    """Record the count and distinct months of rows matching ``condition`` on the next action."""
    # Wrap the month in a struct so that collect_set does not drop nulls.
    months = collect_set(when(condition, struct("production_month")))
    return batch_df.observe(
        observation, count_if(condition).alias("rows"), months.alias("months")
    )


def get_batch_months(batch: DataFrame | Observation) -> list[str]:
    """Return the sorted distinct months of a batch or of its ``observe_batch`` observation.

    Months have low cardinality, so they are safe to collect. A null or malformed month raises
    ``ValueError`` before any data is written for it.
    """
    if isinstance(batch, Observation):
        months = batch.get["months"]
    else:
        months = batch.select("production_month").distinct().collect()
    return sorted((row[0] for row in months), key=month_ordinal)


class MergedTable:
    """A merge-on-read table updated by named batches. Supports one writer at a time.

    Each batch is written once to a new part in ``data``, then committed by an empty marker file
    named ``<part>_<rows>.batch-<name>`` in ``applied``. Only committed parts are read, so a batch
    is atomic even if the run fails. On read or compaction, ``merge_fn`` reduces the rows of all
    parts to one row per key, preserving the schema.
    """

    def __init__(
        self,
        folder: str,
        template_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._merge = merge_fn
        self._data = f"{folder}/data"
        self._applied = f"{folder}/applied"

    def read(self) -> DataFrame:
        """Return the merged rows, or an empty DataFrame if no batch has been committed."""
        if parts := self._live_parts():
            return self._merge(self._spark.read.schema(self._schema).parquet(*parts))
        null_columns = (lit(None).cast(f.dataType).alias(f.name) for f in self._schema)
        return self._spark.range(0).select(*null_columns).limit(0)

    def stored_rows(self) -> int | None:
        """Return the row count before merging, or None if a live part's marker has no count."""
        row_counts = self._live_parts().values()
        return None if None in row_counts else sum(row_counts)

    def apply(self, batch_id: int | str, df: DataFrame) -> bool:
        """Commit a batch unless it was already committed, and return whether it was new."""
        label = "batch-" + quote(str(batch_id), safe="")
        is_new = all(committed_label != label for _, committed_label in self._notes())
        if is_new:
            self._add_part(df, label)
        return is_new

    def compact(self) -> None:
        """Write the merged rows as a single snapshot that supersedes all earlier parts."""
        if len(self._live_parts()) > 1:
            self._add_part(self.read(), SNAPSHOT)

    def _notes(self) -> list[list[str]]:
        return [
            name.split(".", 1) for name in files.list_names(self._spark, self._applied)
        ]

    def _live_parts(self) -> dict[str, int | None]:
        parts = {}
        for name, label in self._notes():
            if label == SNAPSHOT:
                parts.clear()
            part, _, row_count = name.partition("_")
            parts[f"{self._data}/{part}"] = int(row_count) if row_count else None
        return parts

    def _add_part(self, df: DataFrame, label: str) -> None:
        if files.exists(self._spark, self._data) and not files.exists(
            self._spark, self._applied
        ):
            raise ValueError(
                f"{self._data} already exists and belongs to something else"
            )
        files.make_folder(self._spark, self._applied)
        part = f"{len(self._notes()):09}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        observed_df = df.select(*self._schema.names).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.parquet(f"{self._data}/{part}")
        files.touch(
            self._spark, f"{self._applied}/{part}_{observation.get['rows']}.{label}"
        )
