import unicodedata

import pytest

from lakesync.plans import ledger_reports as R
from tests.oracle import assert_same, duck

CASES = {
    "latest_watermark": (R.latest_watermark, R.LATEST_WATERMARK_SQL),
    "overlap_lower_bounds": (R.overlap_lower_bounds, R.OVERLAP_LOWER_BOUNDS_SQL),
    "ledger_health": (R.ledger_health, R.LEDGER_HEALTH_SQL),
    "run_freshness": (R.run_freshness, R.RUN_FRESHNESS_SQL),
    "watermark_text": (R.watermark_text, R.WATERMARK_TEXT_SQL),
    "compaction_schedule": (R.compaction_schedule, R.COMPACTION_SCHEDULE_SQL),
    "ledger_batch_consistency": (R.ledger_batch_consistency, R.LEDGER_BATCH_CONSISTENCY_SQL),
    "orphan_files": (R.orphan_files, R.ORPHAN_FILES_SQL),
    "write_volume_by_run": (R.write_volume_by_run, R.WRITE_VOLUME_BY_RUN_SQL),
    "consolidate_small_files": (R.consolidate_small_files, R.CONSOLIDATE_SMALL_FILES_SQL),
    "source_type_changes": (R.source_type_changes, R.SOURCE_TYPE_CHANGES_SQL),
    "day_partition_audit": (R.day_partition_audit, R.DAY_PARTITION_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = duck(tables).execute("SELECT DISTINCT run_id, side, lower(column_name) FROM column_catalog").fetchall()
    sides = {}
    for run, side, name in rows:
        sides.setdefault(run, {}).setdefault(side, set()).add(name)
    want = {}
    for run, s in sides.items():
        if "source" in s and "lake" in s:
            lake = s["lake"] - {"order_date", "ingested_at"}
            added, removed = sorted(s["source"] - lake), sorted(lake - s["source"])
            if added or removed:
                want[run] = (added, removed)
    got = {r.run_id: (list(r.added), list(r.removed)) for r in R.schema_drift_check(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_variants_match_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cities = [c for (c,) in duck(tables).execute("SELECT city FROM source_orders").fetchall() if c is not None]
    want = {}
    for c in cities:
        key = " ".join(unicodedata.normalize("NFC", c).split()).lower()
        raw, n = want.get(key, (set(), 0))
        raw.add(c)
        want[key] = (raw, n + 1)
    got = {r.city_key: (r.variants, r.rows) for r in R.city_name_variants(spark, tables).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in want.items()}


def test_watermark_text_round_trips_in_any_zone(spark, sf001):
    from pyspark.sql import functions as F

    from lakesync.functions import text_to_timestamp

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Pacific/Apia", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = R.watermark_text(spark, sf001)
            assert df.where(text_to_timestamp("watermark_text") != F.col("watermark")).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
