"""Builds small made-up ledger folders for tests: every address, hash and amount is invented."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from chainledger import schemas

UTC = dt.timezone.utc
WEI = 10 ** 18


def addr(n: int) -> str:
    return "0x" + format(n, "040x")


def tx_hash(n: int) -> str:
    return "0x" + format(n, "064x")


C1, C2, C3 = addr(1), addr(2), addr(3)
TREASURY, OPERATING = addr(10), addr(11)
NATIVE_CONTRACT = addr(20)
TKA, TKB, USD = addr(21), addr(22), addr(23)


def at(y, m, d, hh=12, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def coins(x) -> Decimal:
    return Decimal(int(Decimal(str(x)) * WEI))


def watchlist_rows():
    return [(C1, "contract", "One", 1), (C2, "contract", "Two", 2), (C3, "contract", "Three", None),
            (TREASURY, "treasury", "Treasury", None), (OPERATING, "operating", "Operations", None)]


def holdings_rows(inflow_native=TREASURY, outflow_native=OPERATING):
    return [("RDG", None, 18, inflow_native, outflow_native, None),
            ("TKA", TKA, 18, OPERATING, OPERATING, None),
            ("TKB", TKB, 18, OPERATING, OPERATING, None),
            ("USD", USD, 6, OPERATING, OPERATING, 1.0)]


def tx(n, sender, to, value, when, success=True, gas=25 * 10 ** 9):
    """A transactions row: (hash, block, time, index, from, to, value_raw, gas_raw, success, input)."""
    return (tx_hash(n), n, when, 0, sender, to, coins(value), Decimal(gas), success, "0x")


def trace(n, sender, to, value, when, success=True, call_type="call", path=""):
    return (when, n, tx_hash(n), path, sender, to, coins(value), success, call_type)


def price(when, p, symbol="RDG", chain="ridge", contract=NATIVE_CONTRACT):
    return (when, chain, contract, symbol, 18, float(p))


def transfer(n, token, sender, to, amount, when, index=0):
    return (when, n, tx_hash(n), index, token, sender, to, coins(amount))


def write_ledger(spark, root: str, **tables) -> str:
    """Write the given tables (rows per schema) under a new folder; absent tables are empty."""
    base = os.path.join(root, f"ledger-{uuid.uuid4().hex}")
    tables.setdefault("watchlist", watchlist_rows())
    tables.setdefault("holdings", holdings_rows())
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base
