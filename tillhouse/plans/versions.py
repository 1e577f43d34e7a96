"""Payment version history for incremental deduplication: one raw row per payment and source.

The table is append-only and bucketed by ``payment_id``. Looking up the existing versions of a batch
shuffles only the batch; history is never shuffled, sorted or deduplicated again.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.layers import silver
from tillhouse.operators.sizes import ROWS_PER_TASK
from tillhouse.sources.schemas import PAYMENT_COLUMNS, SCHEMAS
from tillhouse.sources.warehouse import Warehouse

_BUCKETS_TAG_PREFIX = "buckets-"


class PaymentVersions:
    """A table of raw payments, each with its ``created_time`` and the name of its ``source``."""

    def __init__(self, warehouse: Warehouse, table: str):
        self._warehouse, self.table = warehouse, table

    def start_over(self, expected_rows: int = 0) -> None:
        """Truncate the table and size its buckets, with at least one per shuffle partition."""
        schema_ddl = f"{SCHEMAS['raw_payments'].toDDL()}, created_time timestamp_ntz, source string"
        min_buckets = int(
            self._warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )
        buckets_tag = f"{_BUCKETS_TAG_PREFIX}{max(min_buckets, math.ceil(expected_rows / ROWS_PER_TASK))}"
        self._warehouse.truncate(
            self.table, StructType.fromDDL(schema_ddl), [buckets_tag]
        )

    def add(self, source: str, raw_df: DataFrame) -> None:
        """Append a source's deduplicated payments. Replays do not affect later deduplication."""
        deduped_df = silver.deduplicate_payments(
            raw_df.select(*PAYMENT_COLUMNS), self._buckets()
        )
        bucketed_df = self._in_buckets(deduped_df.withColumn("source", F.lit(source)))
        with self._registered() as table_name:
            bucketed_df.sortWithinPartitions("payment_id").write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return all stored payment versions."""
        with self._registered() as table_name:
            return self._warehouse.spark.table(table_name)

    def of_payments(
        self, batch_df: DataFrame, excluded_sources: Sequence[str] = ()
    ) -> DataFrame:
        """Return the versions of a stored batch's payments, omitting ``excluded_sources``."""
        ids = batch_df.select("payment_id")
        candidates_df = self.read().filter(
            _in_id_range(ids) & ~F.col("source").isin(list(excluded_sources))
        )
        return candidates_df.join(
            self._in_buckets(ids.distinct()).hint("shuffle_hash"), "payment_id"
        )

    def contestants(
        self,
        batch_df: DataFrame,
        steps: Mapping[str, int],
        excluded_sources: Sequence[str] = (),
    ) -> DataFrame:
        """Return an already appended batch and its existing versions, preserving bucketing.

        ``steps`` maps each source in the batch to its ``step``; existing versions get 0.
        """
        ids = batch_df.select("payment_id")
        source = F.col("source")
        step_map = F.create_map(
            *(F.lit(part) for entry in steps.items() for part in entry)
        )
        is_new = source.isin(list(steps))
        candidates_df = self.read().filter(
            is_new | (_in_id_range(ids) & ~source.isin(list(excluded_sources)))
        )
        batch_keys_df = self._in_buckets(ids.distinct()).withColumn(
            "is_named", F.lit(True)
        )
        joined_df = candidates_df.join(
            batch_keys_df.hint("shuffle_hash"), "payment_id", "left"
        )
        # Keep new rows with a null id, even though they never match in the join.
        versions_df = joined_df.filter(is_new | F.col("is_named"))
        step = F.zeroifnull(F.try_element_at(step_map, source))
        return versions_df.select(*PAYMENT_COLUMNS, "created_time", step.alias("step"))

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets(), "payment_id")

    def _buckets(self) -> int:
        (tag,) = (
            tag
            for tag in self._warehouse.tags(self.table)
            if tag.startswith(_BUCKETS_TAG_PREFIX)
        )
        return int(tag.removeprefix(_BUCKETS_TAG_PREFIX))

    def _registered(self) -> AbstractContextManager[str]:
        return self._warehouse.bucketed(self.table, "payment_id", self._buckets())


def _in_id_range(ids: DataFrame) -> Column:
    """Build an id range filter, which lets scans skip older files if ids increase over time."""
    min_id, max_id = ids.agg(F.min("payment_id"), F.max("payment_id")).first()
    return F.col("payment_id").between(min_id, max_id)
