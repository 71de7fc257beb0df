"""The named tables: made once, filled by defaults, loaded once, and audited in SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from plain_parsers import plain_time
from table_checks import rows_of_spark, table_dir

from gatehouse import jobs
from gatehouse.operators.golden import ConstraintViolation
from gatehouse.session import new_store_root
from gatehouse.sources import named


def test_audit_equals_plain_counts_also_when_repeated(spark):
    folder = table_dir("odd")
    golden, history = jobs.upsert_golden(spark, folder), jobs.append_history(spark, folder)
    ids = {r.id for r in golden.select("id").collect()}
    rows, known = Counter(), Counter()
    for r in history.select("id", "noted_date", "load_status").collect():
        time = plain_time(r.noted_date) if r.noted_date is not None else None
        key = time and time.date(), r.load_status
        rows[key] += 1
        known[key] += r.id in ids
    for _ in range(2):
        found = jobs.audit_named_layers(spark, folder, prefix="audit_")
        assert found.columns == ["reading_date", "load_status", "rows", "in_golden"]
        assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == {key: (n, known[key]) for key, n in rows.items()}
        assert rows_of_spark(spark.table("audit_processed.temperature_readings").select(*history.columns)) == rows_of_spark(history)
        assert rows_of_spark(spark.table("audit_golden.temperature_readings").select(*golden.columns)) == rows_of_spark(golden)


def test_plain_names_defaults_and_creating_again(spark):
    layers = named.NamedLayers(spark, location=new_store_root(spark, "plain"))
    layers.create()
    spark.sql("INSERT INTO staging.temperature_readings_stg (id, room_id, noted_date, temp, out_or_in) VALUES ('a', 'r', '1-1-2024 8:00', '20', 'In')")
    spark.sql("INSERT INTO processed.temperature_readings (id) VALUES ('b')")
    spark.sql("INSERT INTO dwh_audit.rejected_files_log (file_name, reason) VALUES ('f.csv', 'Incorrect format')")
    layers.create({named.STAGING: spark.table("processed.temperature_readings")})
    assert spark.sql("SELECT id, load_timestamp IS NOT NULL, source_file_name FROM staging.temperature_readings_stg").collect() == [("a", True, None)]
    assert spark.sql("SELECT load_timestamp IS NOT NULL, load_status, current_run FROM processed.temperature_readings").first() == (True, "Processing", True)
    assert spark.sql("SELECT log_timestamp IS NOT NULL FROM dwh_audit.rejected_files_log").first()[0]

    layers.load_staged("2024-02-01T00:00:00")
    assert spark.table("golden.temperature_readings").count() == 1 and spark.table("processed.temperature_readings").count() == 2
    spark.sql(f"INSERT INTO staging.temperature_readings_stg (id, room_id, noted_date, temp, out_or_in) VALUES ('c', '{'r' * 256}', '1-1-2024', '1', 'In')")
    with pytest.raises(ConstraintViolation):
        layers.load_staged("2024-02-02T00:00:00")
    assert spark.table("golden.temperature_readings").count() == 1 and spark.table("processed.temperature_readings").count() == 2
