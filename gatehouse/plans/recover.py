"""Finish what runs left pending when they stopped before promotion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.timestamps import batch_clock
from gatehouse.operators import versions
from gatehouse.operators.golden import GOLDEN_COLUMNS
from gatehouse.sources.layers import RunStore, run_id_for


def recover_stopped_runs(store: RunStore, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """Bring pending history rows into golden unless a later load has replaced them; return golden.

    Golden's changes and the rows' new status become visible together, when the recovery commits. Pending rows
    that golden could not take stay pending and are stored as ``refused_pending``.
    """
    attempt = store.begin(f"recovery-{run_id_for(as_of)}")
    history, golden = store.history(before=attempt.place), store.golden(before=attempt.place)
    store.write(versions.unusable_rows(history, *versions.PENDING, contract=contract), "refused_pending", attempt)
    changes = versions.unfinished_changes(history, golden, contract).withColumn("load_timestamp", batch_clock(as_of))
    store.write(changes.select(*GOLDEN_COLUMNS), "golden_changes", attempt)
    store.write(store.spark.range(1), "recoveries", attempt)
    store.commit(attempt, close_earlier=False)
    return store.golden()
