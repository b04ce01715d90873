"""Hand-computed cases for the reports' documented behaviour, on made-up rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from chainledger import jobs
from chainledger.operators import treasury
from chainledger.plans import reports
from tests.ledger_builder import (
    C1, C2, C3, OPERATING, TKA, TKB, TREASURY, USD, addr, at, holdings_rows, price, trace, transfer, tx,
    write_ledger,
)

A, B = addr(1000), addr(1001)


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="ledger-cases-")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_failures_count_in_daily_report_but_not_in_leaderboard(spark, root):
    base = write_ledger(spark, root, transactions=[
        tx(1, A, C1, 2, at(2024, 5, 1)), tx(2, A, C1, 3, at(2024, 5, 1, 13), success=False)],
        prices=[price(at(2024, 5, 1, 0), 10)])
    r = one(jobs.daily_platform_report(spark, base))
    assert (r.daily_transactions, r.daily_volume_native, r.daily_volume_usd) == (2, 5.0, 50.0)
    board = one(jobs.user_leaderboard(spark, base))
    assert (board.total_transactions, board.total_native_sent) == (1, 2.0)


def test_inflow_only_day_has_no_row_and_missing_midnight_tick(spark, root):
    base = write_ledger(
        spark, root,
        transactions=[tx(1, A, C1, 2, at(2024, 5, 2))],
        traces=[trace(5, B, TREASURY, 1, at(2024, 5, 2)), trace(6, B, TREASURY, 4, at(2024, 5, 3))],
        prices=[price(at(2024, 5, 2, 0, 1), 10)])
    r = one(jobs.daily_platform_report(spark, base))
    assert r.daily_volume_usd is None and r.treasury_inflow_usd == 0.0 and r.treasury_inflow_native == 1.0


def test_two_midnight_ticks_give_two_rows(spark, root):
    base = write_ledger(spark, root, transactions=[tx(1, A, C1, 2, at(2024, 5, 2))],
                        prices=[price(at(2024, 5, 2, 0), 10), price(at(2024, 5, 2, 0), 11)])
    assert sorted(r.daily_volume_usd for r in jobs.daily_platform_report(spark, base).collect()) == [20.0, 22.0]


def test_rows_chosen_by_count_and_volume_rank_over_all_wallets(spark, root):
    rows = [tx(i, A, C1, 0.25, at(2024, 5, 1, 10 + i)) for i in range(1, 5)]
    rows += [tx(10 + i, B, c, 3, at(2024, 5, i)) for i, c in zip((1, 2, 3), (C1, C2, C3))]
    base = write_ledger(spark, root, transactions=rows)
    from chainledger.operators import wallets
    led = jobs.Ledger(spark, base)
    r = one(wallets.user_leaderboard(led.tx, led.prices, led.cfg, top_n=1))
    assert (r.user_address, r.activity_score, r.volume_rank, r.tx_rank) == (A, 2.2, 2, 1)


def test_usd_value_at_last_active_hour_and_unpivoted_contract(spark, root):
    base = write_ledger(spark, root,
                        transactions=[tx(1, A, C3, 1, at(2024, 5, 1, 9)), tx(2, A, C3, 2, at(2024, 5, 2, 9, 30))],
                        prices=[price(at(2024, 5, 2, 9, 0), 10), price(at(2024, 5, 2, 9, 40), 20,
                                                                       chain="harbor", contract=addr(30))])
    r = one(jobs.user_leaderboard(spark, base))
    assert (r.total_usd_value, r.contract_1_transactions, r.contract_2_transactions) == (45.0, 0, 0)


def test_cohort_across_the_year_boundary(spark, root):
    base = write_ledger(spark, root, transactions=[tx(1, A, C1, 1, at(2024, 12, 31)), tx(2, A, C1, 1, at(2025, 1, 1))])
    rows = jobs.retention_report(spark, base).collect()
    dec = [r for r in rows if r.day.month == 12]
    jan = [r for r in rows if r.day.month == 1]
    assert sorted(r.months_since_join for r in dec) == [0, 1]
    assert len(jan) == 1 and jan[0].cohort_month is None


def test_first_day_is_new_and_idle_offsets_have_no_row(spark, root):
    base = write_ledger(spark, root, transactions=[
        tx(1, A, C1, 1, at(2025, 1, 5, 9)), tx(2, A, C1, 1, at(2025, 1, 5, 10)),
        tx(3, A, C1, 1, at(2025, 4, 2)), tx(4, A, C1, 1, at(2025, 5, 2))])
    mix = {r.day.month: r for r in jobs.daily_user_mix(spark, base).collect()}
    assert (mix[1].new_users, mix[1].returning_users) == (1, 0)
    offsets = sorted(r.months_since_join for r in jobs.cohort_retention(spark, base).collect())
    assert offsets == [0, 3]


def test_all_history_at_newest_price_and_no_price_gives_nulls(spark, root):
    calls = [trace(1, A, C1, 3, at(2024, 5, 1)), trace(2, C1, B, 2, at(2024, 5, 2))]
    base = write_ledger(spark, root, traces=calls,
                        prices=[price(at(2024, 5, 1), 10), price(at(2024, 5, 3), 20)])
    assert one(jobs.total_revenue(spark, base)).total_revenue == 60.0
    r = one(jobs.creator_payout_total(spark, base))
    assert (r.total_native, r.total_usd) == (2.0, 40.0)
    bare = write_ledger(spark, root, traces=calls)
    assert one(jobs.total_revenue(spark, bare)).total_revenue is None
    r = one(jobs.creator_payout_total(spark, bare))
    assert (r.total_native, r.total_usd) == (None, None)


def test_native_balance_is_gross_inflow_unless_wallets_match(spark, root):
    calls = [trace(1, B, TREASURY, 10, at(2024, 5, 1)), trace(2, TREASURY, B, 1, at(2024, 5, 2)),
             trace(3, OPERATING, B, 4, at(2024, 5, 3))]
    base = write_ledger(spark, root, traces=calls, prices=[price(at(2024, 5, 1), 1)])
    native = {r.token: r for r in jobs.treasury_portfolio(spark, base).collect()}["RDG"]
    assert native.balance == 10.0
    same = write_ledger(spark, root, traces=calls, prices=[price(at(2024, 5, 1), 1)],
                        holdings=holdings_rows(outflow_native=TREASURY))
    assert {r.token: r for r in jobs.treasury_portfolio(spark, same).collect()}["RDG"].balance == 9.0


def test_outflow_only_token_pegged_and_unpriced_holdings(spark, root):
    base = write_ledger(
        spark, root,
        token_transfers=[transfer(1, TKA, OPERATING, B, 5, at(2024, 5, 1)),
                         transfer(2, TKB, B, OPERATING, 7, at(2024, 5, 1))],
        prices=[price(at(2024, 5, 1), 2, symbol="TKA", contract=TKA)])
    got = {r.token: (r.balance, r.price, r.usd_value) for r in jobs.treasury_portfolio(spark, base).collect()}
    assert got["TKA"] == (0.0, 0.0, 0.0) and got["TKB"] == (7.0, 0.0, 0.0) and got["USD"] == (0.0, 1.0, 0.0)
    led = jobs.Ledger(spark, base)
    opt = treasury.treasury_portfolio(led.traces, led.transfers, led.prices, treasury.holdings_frame(spark, led.cfg),
                                      led.cfg, include_outflow_only=True)
    assert {r.token: (r.balance, r.price, r.usd_value) for r in opt.collect()}["TKA"] == (-5.0, 2.0, -10.0)


def test_payout_exclusions(spark, root):
    base = write_ledger(spark, root, traces=[
        trace(1, C1, OPERATING, 1, at(2024, 5, 1)), trace(2, C1, A, 50, at(2024, 5, 1)),
        trace(3, C2, TREASURY, 2, at(2024, 5, 1)), trace(4, C3, None, 4, at(2024, 5, 1))],
        prices=[price(at(2024, 5, 1), 1)])
    assert one(jobs.creator_payout_total(spark, base)).total_native == 52.0


def test_rosters_use_monthly_and_lifetime_counts(spark, root):
    base = write_ledger(spark, root, transactions=[
        tx(1, A, C1, 1, at(2025, 1, 7, 9)), tx(2, A, C1, 1, at(2025, 1, 7, 10)), tx(3, A, C1, 1, at(2025, 2, 3))])
    offset0 = [r for r in jobs.cohort_retention(spark, base).collect() if r.months_since_join == 0][0]
    assert offset0.roster == "Wallet_1 (2 txns)"
    day = [r for r in jobs.daily_wallet_rosters(spark, base).collect() if r.day.day == 7][0]
    assert (day.new_wallets, day.returning_wallets) == ("Wallet_1 (3 txns)", "")


def test_ties_broken_by_address_and_numbers_sort_numerically(spark, root):
    when = at(2024, 6, 1, 8)
    base = write_ledger(spark, root, transactions=[tx(i, addr(2000 + i), C1, 1, when) for i in range(11)],
                        prices=[price(at(2024, 6, 2), 10), price(at(2024, 6, 2), 11)])
    labels = {r.user_address: r.wallet_number for r in jobs.wallet_labels(spark, base).collect()}
    assert [labels[addr(2000 + i)] for i in range(11)] == list(range(1, 12))
    roster = [r for r in jobs.daily_wallet_rosters(spark, base).collect()][0].new_wallets
    assert roster.index("Wallet_2 ") < roster.index("Wallet_10 ")
    assert {r.contract_address: r.price for r in jobs.latest_prices(spark, base).collect()}[addr(20)] == 11.0


def test_sums_are_exact_under_any_partitioning(spark, root):
    base = write_ledger(spark, root, traces=[trace(i, C1, A, 0.1, at(2024, 5, 1)) for i in range(1, 11)])
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert one(jobs.recipient_payouts(spark, base)).total_native == 1.0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_two_casings_are_one_wallet(spark, root):
    base = write_ledger(spark, root, transactions=[
        tx(1, "0xAbCd" + "0" * 36, C1.upper().replace("0X", "0x"), 1, at(2024, 5, 1)),
        tx(2, "0xabcd" + "0" * 36, C1, 1, at(2024, 5, 2))])
    r = one(jobs.wallet_activity(spark, base))
    assert (r.user_address, r.total_transactions) == ("0xabcd" + "0" * 36, 2)


def test_repeated_rows_count_once(spark, root):
    row = tx(1, A, C1, 1, at(2024, 5, 1))
    base = write_ledger(spark, root, transactions=[row, row, row])
    assert one(jobs.daily_activity(spark, base)).tx_count == 1


def test_successful_variant_reconciles_with_leaderboard(spark, root):
    base = write_ledger(spark, root, transactions=[
        tx(1, A, C1, 2, at(2024, 5, 1)), tx(2, A, C1, 3, at(2024, 5, 1), success=False),
        tx(3, A, C1, 3, at(2024, 5, 1), success=None)],
        traces=[trace(9, B, TREASURY, 1, at(2024, 5, 1), success=False)])
    led = jobs.Ledger(spark, base)
    r = one(reports.daily_platform_report(led.tx, led.traces, led.prices, led.cfg, successful_only=True))
    assert (r.daily_transactions, r.daily_volume_native, r.treasury_inflow_native) == (1, 2.0, 0.0)


def test_amounts_above_64_bits_are_exact(spark, root):
    base = write_ledger(spark, root, transactions=[tx(1, A, C1, Decimal("123456.789012345678"), at(2024, 5, 1))])
    assert one(jobs.contract_interactions(spark, base)).native_value == 123456.789012345678
