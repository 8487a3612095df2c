"""The trade fact keyed to the versions of its dimensions that were valid at trade time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.version_keys import VersionKeys, latest_before
from lakeload.plans.model import Warehouse
from lakeload.plans.reports import security_versions
from lakeload.session import run_dir
from lakeload.tables import VersionedTable

DIMENSIONS = {"account": "account_id", "customer": "customer_id", "security": "symbol"}


class VersionDimensions:
    """Account, customer and security versions with lasting keys, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.keys = {name: VersionKeys(spark, f"{path}/{name}_keys", key) for name, key in DIMENSIONS.items()}
        self.tables = {name: VersionedTable(spark, f"{path}/{name}_versions") for name in DIMENSIONS}

    def apply(self, w: Warehouse) -> None:
        """Bring the dimensions to the state of the model, which ends with some batch."""
        versions = {"account": w.account_history, "customer": w.customer_history, "security": security_versions(w)}
        for name, rows in versions.items():
            self.keys[name].add(rows)
            self.tables[name].commit(self.keys[name].keyed(rows))

    def versions(self, name: str, *more: str) -> DataFrame:
        """Business key, validity, key of each version, and further columns."""
        start = F.col("effective").alias(f"{name}_effective")
        return self.tables[name].read().select(DIMENSIONS[name], start, "end_ts", F.col("sk").alias(f"sk_{name}"), *more)


def keyed_trades(trades: DataFrame, dimensions: VersionDimensions) -> DataFrame:
    """Trades (trade_id, trade_dts, account_id, symbol) with the versions valid at their time:
    of the account, of the customer whom that account version names, and of the security."""
    found = trades
    for name, more in (("account", ["customer_id"]), ("customer", []), ("security", [])):
        columns = [f"sk_{name}", f"{name}_effective", *more]
        history = dimensions.versions(name, *more)
        found = latest_before(found, history, [DIMENSIONS[name]], "trade_dts", f"{name}_effective", "end_ts", columns)
    keys = {f"sk_{name}": F.coalesce(f"sk_{name}", F.lit(-1)) for name in DIMENSIONS}
    return found.withColumns(keys).select(
        "trade_id", "trade_dts", "account_id", "sk_account", "account_effective", "customer_id", "sk_customer", "customer_effective",
        "symbol", "sk_security", "security_effective",
    )


def trade_version_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current trades with the keys of the dimension versions valid at trade time.

    The version dimensions are built batch by batch, as they would be on the day, so that each
    version has the key that it got first. A trade without such a version has key -1.
    """
    w, folder = Warehouse(spark, root), run_dir(spark, "trade_version_keys")
    batches = w.batches
    w.stage(folder, sources=("customer", "account"))
    dimensions = VersionDimensions(spark, folder)
    for batch_id in batches:
        dimensions.apply(w.up_to(batch_id))
    trades = w.trades_current.select("trade_id", F.col("effective").alias("trade_dts"), "account_id", "symbol")
    return keyed_trades(trades, dimensions)
