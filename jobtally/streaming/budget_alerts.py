"""Streaming alerts for campaigns whose spend reaches a budget threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from jobtally.operators.events import CLICK, is_event_type
from jobtally.operators.messages import message_events
from jobtally.reports.budgets import parse_campaign_budgets
from jobtally.sources.datasets import open_dataset_table, stream_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.tables import MicroBatchId, Table
from jobtally.streaming.changes import ChangeTable, latest_by
from jobtally.streaming.runner import drain, for_each_batch

THRESHOLDS_PCT = (50, 80, 100)

CAMPAIGN_SPEND_SCHEMA = build_schema("campaign_id bigint, spend double")
ALERT_SCHEMA = build_schema(
    "campaign_id bigint, threshold_pct int, budget double, spend_at_alert double"
)


class BudgetAlerts:
    """Emits one alert per campaign and threshold, in the micro-batch that reaches the threshold.

    Spark's state store holds one running sum per campaign. Budgets are reloaded for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, campaigns: Table):
        resolver = latest_by(["campaign_id"])
        self.table = ChangeTable(
            spark, f"{folder}/spend", CAMPAIGN_SPEND_SCHEMA, resolver
        )
        self._alerts = FolderTable(spark, f"{folder}/alerts", ALERT_SCHEMA).create()
        self._campaigns = campaigns

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that tracks spend and emits alerts from a stream of topic messages."""
        spend = (
            message_events(messages)
            .filter(
                is_event_type(CLICK) & (col("bid") > 0) & col("campaign_id").isNotNull()
            )
            .groupBy("campaign_id")
            .agg(F.sum("bid").alias("spend"))
        )
        return for_each_batch(spend, self._raise_alerts).outputMode("update")

    def read(self) -> DataFrame:
        """Return all alerts so far, each with its campaign's current spend."""
        return (
            self._alerts.read()
            .join(
                self.table.read().withColumnRenamed("spend", "final_spend"),
                "campaign_id",
            )
            .select(
                "campaign_id",
                "threshold_pct",
                "budget",
                "final_spend",
                "spend_at_alert",
            )
        )

    def _raise_alerts(
        self, spend_updates: DataFrame, batch_id: MicroBatchId, staging: str
    ) -> None:
        # Evaluate replayed batches too, or the state store would miss their updates.
        spend_updates = materialize(spend_updates, staging)
        if not self.table.has_applied(batch_id):
            self.table.upsert(spend_updates, batch_id)
        if self._alerts.has_applied(batch_id):
            return
        budgets = parse_campaign_budgets(self._campaigns.read()).filter(
            col("budget") > 0
        )
        new_alerts = (
            spend_updates.join(budgets, "campaign_id")
            .withColumn("threshold_pct", explode(lit(list(THRESHOLDS_PCT))))
            .filter(100 * col("spend") >= col("threshold_pct") * col("budget"))
            .join(self._alerts.read(), ["campaign_id", "threshold_pct"], "left_anti")
            .withColumnRenamed("spend", "spend_at_alert")
        )
        self._alerts.append(new_alerts.select(ALERT_SCHEMA.names), batch_id)


def stream_campaign_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and alert at 50%, 80% and 100% of each campaign's budget."""
    folder = create_scratch_folder(spark)
    job = BudgetAlerts(
        spark, f"{folder}/budgets", open_dataset_table(spark, data_dir, "campaigns")
    )
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    drain(job.writer(messages), f"{folder}/checkpoint")
    return job.read()
