"""Block ingestion: idempotent loading of landed transactions into the stored table.

The stored table is keyed by hash; a hash seen before keeps its first
values ("first write wins").  Stored hashes may lack the ``0x`` prefix or
differ in case, so hashes are compared after normalising both sides.  New
rows are found with a left anti-join of the batch against the target's hash
column (only that column is read), then appended, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger import schemas
from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, utc_day
from chainledger.functions.hexnum import hex_to_long
from chainledger.functions.ranking import global_row_number
from chainledger.session import cut_lineage, exists, fresh_dir
from chainledger.sources.blocks import SQL_DECODED, block_quarantine, decoded_transactions
from chainledger.sources.tables import in_list

STORED_COLUMNS = [f.name for f in schemas.STORED_TRANSACTIONS]


def normalise_hash(col) -> F.Column:
    """Lower-case with a ``0x`` prefix added where missing."""
    low = F.lower(col)
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def rows_to_store(decoded: DataFrame) -> DataFrame:
    """Stored-table rows for decoded transactions: addresses exactly as landed."""
    return decoded.select(
        normalise_hash(F.col("tx_hash")).alias("hash"), "block_number",
        F.col("from_raw").alias("from_address"), F.col("to_raw").alias("to_address"), "value", "gas_price")


def filter_watchlist(decoded: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Only transactions sent to watched contracts; an empty watch list keeps nothing."""
    return decoded.filter(in_list(F.col("to_address"), cfg.contracts))


def ensure_target(spark: SparkSession, path: str) -> None:
    """Create an empty stored-transactions table at ``path`` if there is none."""
    if not exists(spark, path):
        spark.createDataFrame([], schemas.STORED_TRANSACTIONS).write.parquet(path)


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STORED_TRANSACTIONS).parquet(path)


def unseen(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows (already one per hash) whose normalised hash the target lacks."""
    seen = target.select(normalise_hash(F.col("hash")).alias("hash"))
    return batch.join(seen, "hash", "left_anti")


def _remove_own_dir(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def append_new_transactions(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Append the batch's unseen hashes to the Parquet table at ``path``; returns rows added.

    The new rows are first written to a staging folder of this run (under the
    shared checkpoint folder), so the anti-join never reads the files being
    appended and a lost executor recomputes from durable input.  One writer
    per target at a time.
    """
    ensure_target(spark, path)
    new = unseen(batch.select(*STORED_COLUMNS), read_target(spark, path))
    staging = fresh_dir(spark, "ingest-staging")
    new.write.parquet(staging)
    staged = read_target(spark, staging)
    added = staged.count()
    if added:
        staged.write.mode("append").parquet(path)
    _remove_own_dir(spark, staging)
    return added


def quarantine_path(path: str) -> str:
    """Where ingestion into ``path`` lists the transactions that it can't store."""
    return path.rstrip("/") + "_quarantine"


def append_quarantine(spark: SparkSession, blocks: DataFrame, path: str) -> None:
    """List unstorable transactions beside the target, once for each hash and field."""
    found = block_quarantine(blocks)
    found.limit(0).write.mode("append").parquet(quarantine_path(path))  # so that there is a table to read
    known = spark.read.schema(found.schema).parquet(quarantine_path(path)).select("tx_hash", "field")
    cut_lineage(found.join(known, ["tx_hash", "field"], "left_anti")).write.mode("append").parquet(quarantine_path(path))


def ingest_blocks(spark: SparkSession, blocks: DataFrame, path: str, cfg: PlatformConfig | None = None) -> int:
    """Decode landed blocks and store every unseen transaction (watched contracts only if ``cfg``)."""
    append_quarantine(spark, blocks, path)
    decoded = decoded_transactions(blocks)
    if cfg is not None:
        decoded = filter_watchlist(decoded, cfg)
    return append_new_transactions(spark, rows_to_store(decoded), path)


def write_transactions_jdbc(spark: SparkSession, batch: DataFrame, url: str, table: str,
                            properties: dict | None = None) -> None:
    """Insert the batch's unseen hashes into a database table in one commit.

    The rows go to a staging table through Spark's JDBC writer (in parallel,
    per partition); a single set-based ``INSERT ... WHERE NOT EXISTS`` then
    moves them into the target inside one transaction, so after a failure the
    target is unchanged.  The target is created with a primary key on hash
    if missing.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    rows = batch.select(*STORED_COLUMNS).dropDuplicates(["hash"])
    rows.write.mode("overwrite").options(**props).jdbc(url, staging)
    jprops = spark._jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table.upper(), None)
        exists = found.next()
        found.close()
        stmt = conn.createStatement()
        if not exists:
            stmt.executeUpdate(
                f"CREATE TABLE {table} (hash VARCHAR(80) NOT NULL PRIMARY KEY, block_number BIGINT NOT NULL, "
                f"from_address VARCHAR(64) NOT NULL, to_address VARCHAR(64), value DECIMAL(38,18) NOT NULL, "
                f"gas_price DECIMAL(38,9) NOT NULL)")
        conn.setAutoCommit(False)
        stmt.executeUpdate(
            f"INSERT INTO {table} (hash, block_number, from_address, to_address, value, gas_price) "
            f"SELECT s.hash, s.block_number, s.from_address, s.to_address, s.value, s.gas_price FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE LOWER(t.hash) = s.hash "
            f"OR '0x' || LOWER(t.hash) = s.hash)")
        conn.commit()
        conn.setAutoCommit(True)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def conform_ingested(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Report-ready transactions from landed blocks: time and success from receipts.

    success is true for status 0x1, false for 0x0 and NULL while no receipt
    exists.
    """
    decoded = decoded_transactions(blocks)
    rec = receipts.select(F.lower("transactionHash").alias("tx_hash"), "status").dropDuplicates(["tx_hash"])
    return decoded.join(rec, "tx_hash", "left").select(
        "tx_hash", "block_time", "from_address", "to_address", "value_raw",
        F.when(F.col("status") == "0x1", True).when(F.col("status") == "0x0", False).alias("success"))


def block_gap_report(blocks: DataFrame) -> DataFrame:
    """Maximal runs of block numbers that never landed, between the lowest and highest landed.

    A gap starts after a landed number whose successor is missing and ends
    before a landed number whose predecessor is missing; the k-th start pairs
    with the k-th end.  Both sides are numbered with a distributed row
    number, so no window sees all blocks at once.
    """
    landed = blocks.select(hex_to_long(F.col("number")).alias("n")).distinct()
    nxt = landed.select((F.col("n") + 1).alias("n"))
    prv = landed.select((F.col("n") - 1).alias("n"))
    lo, hi = landed.agg(F.min("n"), F.max("n")).first()
    if lo is None:
        lo, hi = 0, -1
    starts = nxt.join(landed, "n", "left_anti").filter(F.col("n") <= F.lit(hi)).select(
        F.col("n").alias("first_missing"))
    ends = prv.join(landed, "n", "left_anti").filter(F.col("n") >= F.lit(lo)).select(
        F.col("n").alias("last_missing"))
    s = global_row_number(starts, [F.col("first_missing").asc()], "k")
    e = global_row_number(ends, [F.col("last_missing").asc()], "k")
    return s.join(e, "k").select(
        "first_missing", "last_missing", (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_blocks"))


def reconcile_stored_transactions(stored: DataFrame, blocks: DataFrame) -> DataFrame:
    """Classify each stored row against the landed blocks: match, value_differs, address_differs, not_landed."""
    d = decoded_transactions(blocks).select(
        F.col("tx_hash").alias("hash"), F.col("value").alias("d_value"), F.col("gas_price").alias("d_gas"),
        F.col("from_address").alias("d_from"), F.col("to_address").alias("d_to"))
    s = stored.select(normalise_hash(F.col("hash")).alias("hash"), "block_number", "value", "gas_price",
                      F.lower("from_address").alias("s_from"), F.lower("to_address").alias("s_to"))
    j = s.join(d, "hash", "left")
    status = (
        F.when(F.col("d_value").isNull(), F.lit("not_landed"))
        .when((F.col("value") != F.col("d_value")) | (F.col("gas_price") != F.col("d_gas")), F.lit("value_differs"))
        .when(~F.col("s_from").eqNullSafe(F.col("d_from")) | ~F.col("s_to").eqNullSafe(F.col("d_to")),
              F.lit("address_differs"))
        .otherwise(F.lit("match"))
    )
    return j.select("hash", "block_number", status.alias("status"))


def landed_fee_daily(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Daily fees on landed blocks: gas used (receipts) times gas price, exact."""
    decoded = decoded_transactions(blocks).select("tx_hash", "block_time", "gas_price_raw")
    rec = receipts.select(F.lower("transactionHash").alias("tx_hash"), "status",
                          hex_to_long(F.col("gasUsed")).alias("gas_used")).dropDuplicates(["tx_hash"])
    j = decoded.join(rec, "tx_hash")
    fee = (F.col("gas_used").cast("decimal(20,0)") * F.col("gas_price_raw")).cast("decimal(38,0)")
    return j.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(F.col("status") == "0x0", 1)).alias("failed_count"),
        F.sum(fee).alias("fee_raw"),
        F.avg("gas_used").alias("avg_gas_used"),
    ).select("day", "tx_count", "failed_count", native(F.col("fee_raw")).alias("fee_native"), "avg_gas_used")


# Reference SQL (DuckDB) of the landed-block reports.

CONFORM_INGESTED_SQL = f"""
SELECT d.tx_hash, d.block_time, d.from_address, d.to_address, d.value_raw,
       CASE r.status WHEN '0x1' THEN true WHEN '0x0' THEN false END AS success
FROM ({SQL_DECODED}) d
LEFT JOIN (SELECT DISTINCT lower(transactionHash) AS h, status FROM receipts) r ON r.h = d.tx_hash
"""

BLOCK_GAP_REPORT_SQL = """
WITH n AS (SELECT DISTINCT CAST(number::UHUGEINT AS BIGINT) AS n FROM blocks),
g AS (SELECT n, lead(n) OVER (ORDER BY n) AS nx FROM n)
SELECT n + 1 AS first_missing, nx - 1 AS last_missing, nx - n - 1 AS missing_blocks FROM g WHERE nx - n > 1
"""

RECONCILE_STORED_TRANSACTIONS_SQL = f"""
WITH d AS ({SQL_DECODED}),
s AS (SELECT CASE WHEN starts_with(lower(hash), '0x') THEN lower(hash) ELSE '0x' || lower(hash) END AS hash,
             block_number, value, gas_price, lower(from_address) AS f, lower(to_address) AS t
      FROM stored_transactions)
SELECT s.hash, s.block_number,
       CASE WHEN d.tx_hash IS NULL THEN 'not_landed'
            WHEN s.value <> d.value OR s.gas_price <> d.gas_price THEN 'value_differs'
            WHEN s.f IS DISTINCT FROM d.from_address OR s.t IS DISTINCT FROM d.to_address THEN 'address_differs'
            ELSE 'match' END AS status
FROM s LEFT JOIN d ON d.tx_hash = s.hash
"""

LANDED_FEE_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT lower(transactionHash) AS h, status, CAST(gasUsed::UHUGEINT AS BIGINT) AS g FROM receipts)
SELECT date_trunc('day', d.block_time) AS day, count(*) AS tx_count,
       count(*) FILTER (WHERE r.status = '0x0') AS failed_count,
       CAST(CAST(sum(CAST(r.g AS DECIMAL(38,0)) * d.gas_price_raw) AS VARCHAR) || 'E-18' AS DOUBLE) AS fee_native,
       avg(r.g) AS avg_gas_used
FROM ({SQL_DECODED}) d JOIN r ON r.h = d.tx_hash
GROUP BY 1
"""

# The stored table after ingesting every landed block into a target that
# starts as the given stored_transactions table.
_NEW_ROWS = f"""
SELECT '0x' || CASE WHEN starts_with(d.tx_hash, '0x') THEN substr(d.tx_hash, 3) ELSE d.tx_hash END AS hash,
       d.block_number, d.from_raw AS from_address, d.to_raw AS to_address, d.value, d.gas_price
FROM ({SQL_DECODED}) d
WHERE d.tx_hash NOT IN (SELECT CASE WHEN starts_with(lower(hash), '0x') THEN lower(hash) ELSE '0x' || lower(hash) END
                        FROM stored_transactions)
"""

INGEST_BLOCKS_BATCH_SQL = f"""
SELECT hash, block_number, from_address, to_address, value, gas_price FROM stored_transactions
UNION ALL {_NEW_ROWS}
"""

INGEST_WATCHED_ONLY_SQL = f"""
SELECT hash, block_number, from_address, to_address, value, gas_price FROM stored_transactions
UNION ALL SELECT * FROM ({_NEW_ROWS})
WHERE lower(to_address) IN (SELECT lower(address) FROM watchlist WHERE role = 'contract')
"""
