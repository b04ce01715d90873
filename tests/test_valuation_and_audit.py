"""As-of prices, income, net worth, audits, profiles, the clean layer and binary imports on made-up rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.operators import valuation
from chainledger.session import fresh_dir
from chainledger.sources import binary, tables
from chainledger.sources.tables import read_table, table_path
from tests.conftest import rows
from tests.ledger_builder import (
    C1, C2, OPERATING, TKA, TREASURY, USD, addr, at, price, trace, transfer, tx, tx_hash, write_ledger)


def test_as_of_equals_a_plain_search(spark):
    r = random.Random(4)
    start = at(2024, 3, 1, 0)
    moment = lambda seconds: start + dt.timedelta(seconds=seconds)
    ticks = [("a", moment(60 * r.randrange(5000)), float(r.randrange(1, 99))) for _ in range(300)]
    ticks += [("a", moment(60 * 20_000), 5.0), ("a", moment(60 * 20_000), 7.0), ("b", moment(0), 1.0)]  # a tie after a gap of days
    events = [(k, r.choice("aabc"), moment(r.randrange(-9000, 60 * 25_000))) for k in range(600)]
    events += [(600 + k, a, t) for k, (a, t, _) in enumerate(ticks)]  # at the very time of a tick
    joined = valuation.as_of(spark.createDataFrame(events, "id int, asset string, t timestamp"), "t",
                            spark.createDataFrame(ticks, "asset string, price_time timestamp, price double"))
    found = {x.id: (x.price_time, x.price) for x in joined.collect()}
    assert len(found) == joined.count() == len(events)
    for k, asset, t in events:
        known = sorted(x[1:] for x in ticks if x[0] == asset)
        n = bisect.bisect_right(known, (t, float("inf")))
        time, value = known[n - 1] if n else (None, None)
        assert found[k] == (time and time.replace(tzinfo=None), value)


def test_income_is_valued_at_the_time_of_each_call(spark, tmp_path):
    calls = [trace(1, addr(50), C1, 2, at(2024, 3, 1, 8)),  # before the first price
             trace(2, addr(50), C1, 2, at(2024, 3, 1, 12)), trace(3, addr(50), C1, 1, at(2024, 3, 9)),
             trace(4, C1, C2, 1, at(2024, 3, 2)),  # both revenue and payout
             trace(5, C1, TREASURY, 3, at(2024, 4, 1, 0)), trace(6, C2, OPERATING, 1, at(2024, 4, 2)), trace(7, C2, None, 9, at(2024, 4, 2)),
             trace(8, addr(50), C1, 9, at(2024, 4, 2), success=False), trace(9, addr(50), C1, 9, at(2024, 4, 2), call_type="staticcall")]
    ticks = [price(at(2024, 3, 1, 12), 10), price(at(2024, 3, 1, 12), 11), price(at(2024, 3, 5), 20),
             price(at(2024, 3, 8), 99, chain="harbor"), price(at(2024, 4, 1, 0), 30)]
    base = write_ledger(spark, str(tmp_path), traces=calls + calls[:1], prices=ticks)
    found = {(x.month.month, x.flow): (x.calls, x.amount_native, x.amount_usd) for x in jobs.platform_income_monthly(spark, base).collect()}
    assert found == {(3, "revenue"): (4, 6.0, 22.0 + 11.0 + 20.0), (3, "payout"): (1, 1.0, 11.0), (4, "treasury"): (1, 3.0, 90.0),
                    (4, "operating"): (1, 1.0, 30.0)}


def test_every_day_has_a_balance_and_the_last_known_price(spark, tmp_path):
    base = write_ledger(
        spark, str(tmp_path), prices=[price(at(2024, 3, 2), 10), price(at(2024, 3, 5, 0), 20)],
        traces=[trace(1, addr(50), TREASURY, 5, at(2024, 3, 1)), trace(2, TREASURY, addr(50), 2, at(2024, 3, 4)),
                trace(3, TREASURY, TREASURY, 1, at(2024, 3, 5))],
        token_transfers=[transfer(4, TKA, addr(50), OPERATING, 1, at(2024, 3, 2)), transfer(5, USD, OPERATING, None, 1e-12, at(2024, 3, 3))])
    found = {(x.token, x.day.day): x[2:] for x in jobs.treasury_value_daily(spark, base).collect()}
    assert len(found) == 4 * 5
    assert [found["RDG", d][0] for d in range(1, 6)] == [5.0, 5.0, 5.0, 3.0, 3.0]
    assert [found["RDG", d][1] for d in range(1, 6)] == [None, 10.0, 10.0, 10.0, 20.0]
    assert found["RDG", 4][2:] == (dt.datetime(2024, 3, 2, 12), 30.0)
    assert found["TKA", 1] == (0.0, None, None, None) and found["TKA", 5] == (1.0, None, None, None)
    assert found["USD", 2] == (0.0, 1.0, None, 0.0) and found["USD", 5] == (-1.0, 1.0, None, -1.0)


def test_each_kind_of_disagreement_is_found(spark, tmp_path):
    when = at(2024, 3, 1)
    receipt = lambda n, status: (tx_hash(n), "0x1", status, "0x5208")
    sent = [tx(n, addr(50), C1, 1, when, success=n != 4) for n in range(1, 8)] + [tx(9, addr(50), C1, 1, when, success=None)]
    calls = [trace(n, addr(50), C1, 1, when, success=n != 4) for n in (1, 3, 4, 5, 6)] + [
        trace(2, addr(50), C1, 1, when, path="0"), trace(7, addr(51), C1, 1, when), trace(9, addr(50), C1, 1, when, success=None),
        trace(20, addr(50), C1, 1, when)]
    base = write_ledger(
        spark, str(tmp_path), transactions=sent + sent[:1], traces=calls, token_transfers=[transfer(21, TKA, C1, C2, 1, when)],
        receipts=[receipt(1, "0x1"), receipt(2, "0x1"), receipt(3, "0x0"), receipt(4, "0x1"), receipt(22, "0x1")],
        archived_receipts=[receipt(5, "0x1")])
    found = {(int(x.tx_hash, 16), x.problem) for x in jobs.ledger_consistency_audit(spark, base).collect()}
    assert found == {(20, "no_transaction"), (21, "no_transaction"), (22, "no_transaction"), (2, "no_top_call"), (3, "status_differs"),
                     (4, "status_differs"), (6, "no_receipt"), (7, "call_differs"), (7, "no_receipt")}


def test_profiles_of_tagged_and_platform_addresses(spark, tmp_path):
    when = at(2024, 3, 1)
    base = write_ledger(
        spark, str(tmp_path), transactions=[tx(1, addr(50), C1, 1, when)], traces=[trace(1, C1, addr(60), 2, at(2024, 3, 2))],
        token_transfers=[transfer(2, TKA, addr(0), addr(60), 1, at(2024, 3, 3))],
        address_tags=[(addr(70), "bot", "manual", when)])
    found = {x.address: x[1:] for x in jobs.address_profiles(spark, base).collect()}
    day = lambda d: dt.datetime(2024, 3, d, 12)
    assert found[addr(60)] == (None, None, day(2), day(3), 2.0, 1, 0, 2.0)
    assert found[addr(50)] == (None, None, day(1), day(1), 0.0, 0, 1, 0.0)
    assert found[C1] == ("contract", None, day(1), day(2), -2.0, 0, 0, 0.0)
    assert found[addr(0)] == (None, None, day(3), day(3), 0.0, 0, 0, 0.0)
    assert found[addr(70)] == (None, "bot", None, None, 0.0, 0, 0, 0.0)


def test_reports_read_the_clean_layer_and_reruns_replace_it(spark, sf001, tmp_path):
    out = str(tmp_path / "platform")
    first = jobs.refresh_platform(spark, sf001, out).collect()
    assert len(first) == 10 and jobs.refresh_platform(spark, sf001, out).collect() == first
    for name, conform in (("transactions", tables.conform_transactions), ("prices", tables.conform_prices)):
        clean, plain = read_table(spark, out, name), conform(read_table(spark, sf001, name))
        assert rows(clean.collect()) == rows(plain.collect())
    report = spark.read.parquet(table_path(out, "user_leaderboard"))
    assert rows(report.collect()) == rows(jobs.user_leaderboard(spark, sf001).collect())


@pytest.mark.parametrize("name", sorted(binary.CONFORM))
def test_binary_exports_are_imported_as_text(spark, sf001, name):
    export, out = fresh_dir(spark, "test-export"), fresh_dir(spark, "test-import")
    for table in binary.CONFORM:
        text = read_table(spark, sf001, table)
        text.withColumns({c: F.unhex(F.substring(c, 3, 99)) for c in binary.BYTE_COLUMNS if c in text.columns}).write.parquet(table_path(export, table))
    binary.import_binary_ledger(spark, export, out)
    found, plain = read_table(spark, out, name), binary.CONFORM[name](read_table(spark, sf001, name))
    assert rows(found.collect()) == rows(plain.collect())


def test_bytes_keep_leading_zeros(spark):
    data = spark.createDataFrame([(bytearray([0, 1, 255]),), (bytearray(),), (None,)], "b binary")
    assert [x[0] for x in data.select(binary.hex_text(F.col("b"))).collect()] == ["0x0001ff", "0x", None]
