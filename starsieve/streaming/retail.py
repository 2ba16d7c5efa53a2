"""Incrementally update the retail fact table and daily totals from transaction messages.

There is no watermark: a higher-priority message updates its transaction however late it arrives.
State is kept in the stored fact table, so executors hold no state that grows with the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.retail import facts
from starsieve.retail.staging import MESSAGES_TABLE, TABLE_SCHEMAS
from starsieve.sources.files import Location
from starsieve.sources.upserts import UpsertTable
from starsieve.streaming.feed import Feed

_DECIMAL_TYPE = "decimal(38,18)"
_CONTRIBUTION_COLUMNS = (*facts.DAILY_KEY, "status", "amount_usd")


class FactFeed(Feed):
    """Maintain the fact table, with the load position and arrival time of each retained message.

    The ``replaces`` column holds what a fact's previous version, if any, contributed to the totals.
    """

    source_schema = TABLE_SCHEMAS[MESSAGES_TABLE]

    def __init__(self, folder: Location, lookups: facts.Lookups):
        super().__init__(folder)
        lookups.require_unique_keys()
        self.lookups = lookups
        contribution_fields = ", ".join(
            f"{name}: {facts.FACT_COLUMNS[name]}" for name in _CONTRIBUTION_COLUMNS
        )
        metadata_fields = f"row_id bigint, received_at timestamp, replaces struct<{contribution_fields}>"
        schema = f"{facts.FACT_SCHEMA}, {metadata_fields}"
        self.facts = UpsertTable(folder / facts.FACT_TABLE, schema, ["txn_id"])

    def upsert_facts(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the facts that are new or take precedence over the stored version."""
        rank = F.struct(*facts.DEDUP_ORDER)
        stored_df = self.facts.read(before=batch_id, keys_of=messages_df).select(
            "txn_id",
            rank.alias("stored_rank"),
            F.struct(*_CONTRIBUTION_COLUMNS).alias("replaces"),
        )
        joined_df = facts.build_transactions(messages_df).join(
            stored_df, "txn_id", "left"
        )
        updates_df = joined_df.where(
            F.isnull("stored_rank") | (rank < F.col("stored_rank"))
        )
        lookups = self.lookups.for_messages(messages_df)
        enriched_df = lookups.enrich(updates_df, "row_id", "received_at", "replaces")
        return self.facts.upsert(batch_id, enriched_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.upsert_facts(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.facts.read().drop("replaces")


class DailyTotalsFeed(FactFeed):
    """Maintain the fact table and its daily paid totals. A batch rewrites only affected totals.

    Amounts are bucketed by magnitude and summed as decimal multiples of the bucket's unit: 1, 1e6,
    1e12 dollars and so on. Retracting an amount of any size therefore exactly reverses adding it.
    """

    _ACCOUNT = (*facts.DAILY_KEY, "unit")

    def __init__(self, folder: Location, lookups: facts.Lookups):
        super().__init__(folder, lookups)
        schema = (
            f"{facts.DAILY_KEY_SCHEMA}, unit double, units {_DECIMAL_TYPE}, n bigint"
        )
        self.totals = UpsertTable(folder / facts.DAILY_TABLE, schema, self._ACCOUNT)

    @staticmethod
    def _bookings(facts_df: DataFrame, sign: int) -> DataFrame:
        amount = F.coalesce("amount_usd", F.lit(0.0))
        is_finite = F.abs(amount) < float("inf")
        unit = F.pow(1e6, F.floor(F.log10(F.greatest(F.abs(amount), F.lit(1))) / 6))
        return facts.filter_for_daily_totals(facts_df).select(
            *facts.DAILY_KEY,
            F.when(is_finite, unit).otherwise(amount).alias("unit"),
            (sign * F.when(is_finite, amount / unit).otherwise(1))
            .cast(_DECIMAL_TYPE)
            .alias("units"),
            F.lit(sign).cast("bigint").alias("n"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.upsert_facts(batch_df, batch_id)
        replaced_df = upserted_df.select("replaces.*")
        deltas_df = self._bookings(upserted_df, 1).unionByName(
            self._bookings(replaced_df, -1)
        )
        combined_df = deltas_df.unionByName(
            self.totals.read(before=batch_id, keys_of=deltas_df)
        )
        sums = (F.sum(name).alias(name) for name in ("units", "n"))
        self.totals.upsert(batch_id, combined_df.groupBy(*self._ACCOUNT).agg(*sums))

    def result(self) -> DataFrame:
        amount_usd = F.col("units").cast("double") * F.col("unit")
        grouped_totals = (
            self.totals.read().where(F.col("n") > 0).groupBy(*facts.DAILY_KEY)
        )
        return grouped_totals.agg(
            F.sum(amount_usd).alias("total_usd"), F.sum("n").alias("n")
        )
