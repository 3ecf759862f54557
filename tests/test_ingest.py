"""Raw event ingest: malformed rows quarantined, replayed copies merged, reloads add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loginlens.sources import ingest
from loginlens.sources.warehouse import Warehouse
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_ingest_twice(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest.auth_events_ingest(spark, d, wh)
    out = ingest.auth_events_ingest(spark, d, wh)
    assert_same(out, duck(d), ingest.AUTH_EVENTS_INGEST_SQL)
    assert out.groupBy("evnt_key").count().where("count > 1").count() == 0


def test_malformed_rows_are_quarantined(spark, tmp_path):
    import datetime as dt

    from loginlens.sources.tables import AUTH_EVENTS_SCHEMA

    base = {f.name: None for f in AUTH_EVENTS_SCHEMA.fields}
    day = dt.date(2026, 3, 5)
    epoch = int(dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc).timestamp())
    # Made-up rows: one good event twice, and one of each malformed kind.
    good = {**base, "evnt_key": 1, "evnt_dt": day, "evnt_ts_epoch": epoch, "evnt_ts_msecs": 5, "biz_evnt_key": 37,
            "component": "login_ui", "ingest_ts": dt.datetime(2026, 3, 5, 13)}
    rows = [
        good,
        good,
        {**good, "evnt_key": 2, "evnt_ts_msecs": 1000},
        {**good, "evnt_key": 3, "biz_evnt_key": 99},
        {**good, "evnt_key": 4, "evnt_dt": dt.date(2026, 3, 6)},
    ]
    src = str(tmp_path / "src")
    spark.createDataFrame([tuple(r.values()) for r in rows], AUTH_EVENTS_SCHEMA).write.parquet(src)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = ingest.ingest_auth_events(spark, src, wh)
    assert [r.evnt_key for r in out.collect()] == [1]
    reasons = {r.evnt_key: r.reason for r in wh.read(ingest.QUARANTINE_TABLE).collect()}
    assert reasons == {2: "msecs_out_of_range", 3: "unknown_event_family", 4: "date_not_utc_day_of_time"}
    ingest.ingest_auth_events(spark, src, wh)
    assert wh.read(ingest.QUARANTINE_TABLE).count() == 3
    assert wh.read(ingest.EVENT_TABLE).where(F.col("evnt_key") == 1).count() == 1
