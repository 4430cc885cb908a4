"""The stored tables of one deployment and the shared frames derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators import facts as facts_ops
from topupflow.schemas import DEFAULT_TOPIC
from topupflow.session import table_path
from topupflow.sources import counters, ledger, log, province


class RechargeInputs:
    """Lazily built frames over the tables in ``data_dir``.

    ``data_dir`` holds ``recharge_log``, ``province_lines``, ``offset_ledger``,
    ``counter_store`` and ``hour_ranking`` as ``<name>.parquet``. Frames are
    plain lazy DataFrames; nothing is collected.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        topic: str = DEFAULT_TOPIC,
        zone: str = "UTC",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.topic = topic
        self.zone = zone

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return log.read_log(self.spark, self.path("recharge_log"))

    @cached_property
    def province_lines(self) -> DataFrame:
        return province.read_province_lines(self.spark, self.path("province_lines"))

    @cached_property
    def dim(self) -> DataFrame:
        return province.load_province_dim(self.province_lines)

    @cached_property
    def dim_rows(self) -> int:
        """Upper bound on the dimension's rows: the province file's line count."""
        return self.province_lines.count()

    @cached_property
    def offset_ledger(self) -> DataFrame:
        return ledger.read_offset_ledger(self.spark, self.path("offset_ledger"))

    @cached_property
    def parsed_ledger(self) -> DataFrame:
        return ledger.ledger_parse(self.offset_ledger)

    @cached_property
    def counter_store(self) -> DataFrame:
        return counters.read_counter_store(self.spark, self.path("counter_store"))

    @cached_property
    def hour_ranking(self) -> DataFrame:
        from topupflow.schemas import RANKING_TABLE_SCHEMA

        return self.spark.read.schema(RANKING_TABLE_SCHEMA).parquet(self.path("hour_ranking"))

    @cached_property
    def classified(self) -> DataFrame:
        return facts_ops.classify_records(self.log, self.dim, self.topic, self.zone, self.dim_rows)

    @cached_property
    def details(self) -> DataFrame:
        return facts_ops.fact_details(self.classified)

    @cached_property
    def facts(self) -> DataFrame:
        return self.unique_facts(*facts_ops.FACT_COLUMNS[2:])

    def unique_facts(self, *columns: str) -> DataFrame:
        """Facts projected to ``partition, offset`` plus ``columns``, each position once.

        Projecting before removing repeated deliveries keeps the shuffle that
        removes them down to the columns a report actually reads.
        """
        cols = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
        return facts_ops.fact_details(self.classified, dedupe=False).select(*cols).distinct()

    @cached_property
    def parsed(self) -> DataFrame:
        """Every record of the topic with its parsed fields (repeated deliveries kept)."""
        from topupflow.operators import records

        topic_log = self.log.where(self.log["topic"] == self.topic)
        return records.with_parsed_fields(topic_log.select("partition", "offset", "timestamp", "value"))

    @cached_property
    def notifications(self) -> DataFrame:
        """Parsed recharge notifications of the topic (repeated deliveries kept)."""
        from topupflow.operators import records

        return records.filter_recharge_notify(self.parsed)
