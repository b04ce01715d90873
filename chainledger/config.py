"""Platform configuration.

The platform is described by two small fixed tables: ``watchlist`` (contract,
treasury and operating addresses, and which two contracts get their own
leaderboard column) and ``holdings`` (tokens the treasury report values).
They are configuration, not data, so they are read once on the driver and
turned into literals that Catalyst can fold into filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Holding:
    token: str
    contract_address: str | None
    decimals: int
    inflow_wallet: str
    outflow_wallet: str
    peg_usd: float | None


@dataclass(frozen=True)
class PlatformConfig:
    """Addresses are stored lower-case; compare against lower-cased columns."""

    contracts: tuple[str, ...] = ()
    pivot_contracts: tuple[str | None, str | None] = (None, None)
    treasury_wallets: tuple[str, ...] = ()
    operating_wallets: tuple[str, ...] = ()
    platform_addresses: tuple[str, ...] = ()
    holdings: tuple[Holding, ...] = ()
    native_symbol: str = "RDG"
    native_decimals: int = 18
    chain: str = "ridge"
    second_chain: str = "harbor"
    score_weights: tuple[str, str, str] = ("0.4", "0.3", "0.3")
    top_n: int = 100
    day_limit: int = 1000
    max_month_offset: int = 3
    whale_usd: float = 5000.0
    session_gap_seconds: int = 1800


def _lower(value):
    return value.lower() if value is not None else None


def load_config(watchlist: DataFrame, holdings: DataFrame | None = None, **overrides) -> PlatformConfig:
    """Build the configuration from the watchlist and holdings tables."""
    rows = watchlist.select("address", "role", "pivot_slot").collect()
    contracts = sorted({_lower(r["address"]) for r in rows if r["role"] == "contract"})
    slots = {r["pivot_slot"]: _lower(r["address"]) for r in rows
             if r["role"] == "contract" and r["pivot_slot"] is not None}
    wallets = {role: tuple(sorted({_lower(r["address"]) for r in rows if r["role"] == role}))
               for role in ("treasury", "operating")}
    held: tuple[Holding, ...] = ()
    if holdings is not None:
        held = tuple(
            Holding(
                token=r["token"],
                contract_address=_lower(r["contract_address"]),
                decimals=int(r["decimals"]),
                inflow_wallet=_lower(r["inflow_wallet"]),
                outflow_wallet=_lower(r["outflow_wallet"]),
                peg_usd=r["peg_usd"],
            )
            for r in holdings.collect()
        )
    cfg = PlatformConfig(
        contracts=tuple(contracts),
        pivot_contracts=(slots.get(1), slots.get(2)),
        treasury_wallets=wallets["treasury"],
        operating_wallets=wallets["operating"],
        platform_addresses=tuple(sorted({_lower(r["address"]) for r in rows})),
        holdings=held,
    )
    if overrides:
        cfg = PlatformConfig(**{**cfg.__dict__, **overrides})
    return cfg
