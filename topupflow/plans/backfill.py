"""All reports once, as a batch, over the whole stored log.

Records are classified once and the classification is checkpointed to the
shared checkpoint folder, so the quarantine, counters and ranking each read it
without re-parsing JSON and a lost executor recomputes nothing upstream of
it. The checkpoint keeps raw message text only for rejected records, so it is
about the size of the facts, not of the log. Counters go to the counter store
as one batch; the ranking table gets one row per whole hour (replacing that
hour's rows); the ledger comes last. A rerun with the same ``batch_id``
rewrites the same outputs, never doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from topupflow.operators import counters, facts, offsets, ranking, reports
from topupflow.sinks.batch_table import write_batch
from topupflow.sinks.counter_store import CounterStore
from topupflow.sinks.ranking_table import upsert_ranking_rows
from topupflow.streaming.app import ReportOutputs


def run_backfill(
    log: DataFrame,
    dim: DataFrame,
    outputs: ReportOutputs,
    batch_id: int = 0,
    topic: str = "topup-events",
    k: int = 10,
    zone: str = "UTC",
) -> CounterStore:
    """Write quarantine, counters, whole-hour rankings and the ledger; return the counter store."""
    classified = facts.slim_classification(facts.classify_records(log, dim, topic, zone)).checkpoint(
        eager=True
    )
    write_batch(facts.rejected_records(classified), outputs.quarantine, batch_id)

    fact_rows = facts.fact_details(classified).select(*facts.FACT_COLUMNS)
    store = CounterStore(log.sparkSession, outputs.counters)
    store.add_batch(counters.counter_layout(fact_rows), batch_id)

    rates = reports.hour_province_success_rate(fact_rows)
    wide = ranking.ranking_wide_rows(ranking.ranking_list(ranking.top_provinces_per_hour(rates, k)))
    if outputs.jdbc_url is None:
        write_batch(wide, outputs.ranking, batch_id)
    else:
        upsert_ranking_rows(wide, outputs.jdbc_url, outputs.ranking_table, outputs.jdbc_properties)

    write_batch(offsets.end_offsets(log, topic), outputs.ledger, batch_id)
    return store
