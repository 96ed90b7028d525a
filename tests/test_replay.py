"""Replaying a quarantine: nothing lost or doubled, stopped or not; values lost on publishing are kept apart."""

from collections import Counter

import pytest

from datasieve import contracts as C
from datasieve.plans import audit, etl, replay
from datasieve.sources.sinks import current_rows

from .helpers import write_csv
from .oracle import assert_same, duck_connection, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(replay.quarantine_replay(spark, tables), duck_connection(tables), replay.QUARANTINE_REPLAY_SQL)


def test_a_stopped_replay_neither_loses_nor_doubles_rows(spark, scratch, monkeypatch):
    item = lambda i, freight: (f"{i:032d}", "1", "p" * 32, "s" * 32, "2018-01-02 00:00:00", "5.00", freight)
    rows = [item(1, "1.00"), item(2, "0.00"), item(2, "0.00"), item(3, "-0.0"), item(4, "abc"), item(5, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.ORDER_ITEMS.columns))
    path, quarantine = f"{scratch}/items", scratch.rsplit("/", 1)[1].replace("-", "_")
    replay.publish_raw(spark, raw, C.ORDER_ITEMS, path, quarantine)
    run = lambda: replay.replay_quarantine(spark, replay.ITEMS_WITH_FREE_FREIGHT, path, quarantine)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replay, "replace_rows", stop)
        run()
    assert [run(), run(), run()] == [3, 0, 0]
    published = rows_of_spark(replay.read_published_raw(spark, path, C.ORDER_ITEMS))
    held = rows_of_spark(current_rows(spark, quarantine, raw.schema))
    assert published == Counter(rows[:4]) and held == Counter(rows[4:])


def test_values_too_large_to_publish_are_counted_and_quarantined(spark, scratch):
    rows = [("a" * 32, "1", "boleto", n, "5.00") for n in ("2", "1e30", "1e30", "9223372036854775808")] + [
        ("a" * 32, "1", None, "0", "5.00")]
    write_csv(f"{scratch}/in/{C.PAYMENTS.file_name()}", C.PAYMENTS.columns, rows)
    reports, _ = etl.run_etl(spark, f"{scratch}/in", f"{scratch}/out", [C.PAYMENTS], quarantine_prefix=f"{scratch}/q")
    assert reports[0].nulled == {"payment_sequential": 0, "payment_installments": 3, "payment_type": 0}
    held = spark.read.parquet(f"{scratch}/q/{C.PAYMENTS.dataset}")
    assert Counter(r["payment_installments"] for r in held.collect()) == Counter(r[3] for r in rows[1:])
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.PAYMENTS.columns))
    found = {r["column_name"]: tuple(r)[2:] for r in audit.publish_audit(spark, reports, lambda _: raw).collect()}
    assert found["payment_installments"] == (4, 1, 3) and found["order_id"] == (4, 4, 0)
