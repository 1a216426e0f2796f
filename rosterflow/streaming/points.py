"""Streaming tables built from points transactions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterflow.functions.times import epoch_to_timestamp
from rosterflow.operators.distinct import deduplicate_within_batches
from rosterflow.plans.points.completion import get_required_modules, exclude_modules
from rosterflow.plans.points.transactions import balance_change, filter_redemptions
from rosterflow.settings import EXCLUDED_MODULE_IDS
from rosterflow.sources.tables import read_table
from rosterflow.streaming.base import LiveTable

# Members whose IDs differ only in these low bits share a state entry, as per-entry overhead far exceeds the unlock data.
_RANGE_BITS = 6


class LivePointsBalances(LiveTable):
    """Maintain each member's points balance; a micro-batch writes only the members it updates."""

    follows = "user_points"
    columns = "user_id bigint, balance bigint, transactions bigint, last_transaction_at timestamp_ntz"
    key = ("user_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(
                F.sum(balance_change()).alias("balance"),
                count("*").alias("transactions"),
                epoch_to_timestamp(F.max("transaction_date")).alias(
                    "last_transaction_at"
                ),
            )
        )


class CompletionMilestones(LiveTable):
    """Record when each member reached the required number of modules; a late-arriving redemption can backdate it."""

    follows = "user_points"
    columns = "user_id bigint, completed_at timestamp_ntz, unlocked bigint"
    key = ("user_id",)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        excluded_ids: Sequence[int] = EXCLUDED_MODULE_IDS,
    ):
        super().__init__(spark, source, output)
        self._excluded_ids = excluded_ids
        self._required = get_required_modules(
            read_table(spark, source, "point_rules"), excluded_ids
        ).count()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Track the earliest unlock per member and module in keyed state, emitting a milestone only on change."""
        required_count = self._required
        input_columns = ["user_id", "module_id", "transaction_date"]

        def update_state(
            key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            earliest_unlocks = defaultdict(dict)
            updated_user_ids = set()
            for user_id, module_id, unlocked_at in (
                zip(*state.get) if state.exists else ()
            ):
                earliest_unlocks[user_id][module_id] = unlocked_at
            for batch in batches:
                for user_id, module_id, unlocked_at in zip(
                    *(batch[column].tolist() for column in input_columns)
                ):
                    if (
                        module_id not in earliest_unlocks[user_id]
                        or unlocked_at < earliest_unlocks[user_id][module_id]
                    ):
                        earliest_unlocks[user_id][module_id] = unlocked_at
                        updated_user_ids.add(user_id)
            if updated_user_ids:
                entries = (
                    (user_id, *unlock)
                    for user_id, unlocks in earliest_unlocks.items()
                    for unlock in unlocks.items()
                )
                state.update(tuple(map(list, zip(*entries))))

            # A worker buffers state updates in memory until it has a full batch of output rows to send with them.
            # Emit a row for every member so the buffer flushes, with seconds = 0 if there is nothing to record.
            rows = []
            for user_id, unlocks in earliest_unlocks.items():
                has_milestone_update = (
                    user_id in updated_user_ids and 0 < required_count <= len(unlocks)
                )
                rows.append(
                    (
                        user_id,
                        (
                            sorted(unlocks.values())[required_count - 1]
                            if has_milestone_update
                            else 0
                        ),
                        len(unlocks),
                    )
                )
            yield pd.DataFrame(rows, columns=["user_id", "seconds", "unlocked"])

        unlocks_df = filter_redemptions(
            exclude_modules(stream_df, self._excluded_ids)
        ).where("transaction_date > 0")
        deduplicated_df = deduplicate_within_batches(
            unlocks_df.select(*input_columns), least="transaction_date"
        )
        grouped_by_range = deduplicated_df.withColumn(
            "id_range", shiftright("user_id", _RANGE_BITS)
        ).groupBy("id_range")
        completed_df = grouped_by_range.applyInPandasWithState(
            update_state,
            outputStructType="user_id bigint, seconds bigint, unlocked bigint",
            stateStructType="members array<bigint>, modules array<bigint>, seconds array<bigint>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        ).where("seconds > 0")
        return completed_df.select(
            "user_id", epoch_to_timestamp("seconds").alias("completed_at"), "unlocked"
        )
