"""Run metrics and pre-parse checks over the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import layouts as L
from lakeload.functions.fields import utf8_bytes
from lakeload.plans.model import Warehouse
from lakeload.sources import tables as T


def _all_lines(w: Warehouse, names=T.ALL_INPUTS) -> DataFrame:
    out = None
    for name in names:
        df = w.lines(name).select(F.lit(name).alias("table_name"), "batch_id", "file_name", "raw_line")
        out = df if out is None else out.unionByName(df)
    return out


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct lines and UTF-8 bytes per input table and batch.

    Lines are first grouped by exact content (a partial aggregate collapses repeats before
    the shuffle), then summed per table and batch.
    """
    w = Warehouse(spark, root)
    lines = _all_lines(w)
    per_line = lines.groupBy("table_name", "batch_id", "raw_line").agg(
        F.count(F.lit(1)).alias("_n"), F.first(utf8_bytes(F.col("raw_line"))).alias("_b")
    )
    return per_line.groupBy("table_name", "batch_id").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("_n") * F.col("_b")).alias("bytes"),
    )


def raw_bytes_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Raw size per batch folder and file (bytes include one newline per line), with folder totals."""
    w = Warehouse(spark, root)
    lines = _all_lines(w).select(
        F.substring_index("file_name", "/", 1).alias("folder"), "file_name", (utf8_bytes(F.col("raw_line")) + 1).alias("_b")
    )
    r = lines.rollup("folder", "file_name").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum("_b").alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_g"),
    )
    return r.filter(F.col("_g") < 3).select("folder", "file_name", "files", F.col("bytes").cast("bigint").alias("bytes"), "lines")


def column_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Field-count histogram per pipe file and batch, against the layout width."""
    w = Warehouse(spark, root)
    out = None
    for lay in L.PIPE_LAYOUTS.values():
        df = w.lines(lay.table).select(
            "file_name",
            "batch_id",
            F.size(F.split("raw_line", r"\|", -1)).alias("fields"),
            (F.lit(lay.width) + F.when(F.col("batch_id") >= w.calendar.first_change_batch, 2).otherwise(0)).alias("expected"),
        )
        out = df if out is None else out.unionByName(df)
    g = out.groupBy("file_name", "batch_id", "fields", "expected").agg(F.count(F.lit(1)).alias("lines"))
    status = F.when(F.col("fields") == F.col("expected"), "ok").when(F.col("fields") < F.col("expected"), "short").otherwise("long")
    return g.select("file_name", "batch_id", "fields", "expected", "lines", status.alias("status"))


SNIFF_CANDIDATES = ("|", ",", "\t")
SNIFF_TABLES = T.PIPE_TABLES + ("prospect_lines", "ref_lines")


def sniff_delimiters(lines: DataFrame, candidates=SNIFF_CANDIDATES) -> DataFrame:
    """Choose each file's separator by the share of lines agreeing on one field count.

    Quoted text is removed before counting. Per file and candidate the most common field
    count (ties to the larger) and its share of lines; a candidate whose most common count
    is 1 scores 0. The best score wins, ties to the earlier candidate.
    """
    unquoted = F.regexp_replace(F.col("raw_line"), '"[^"]*"', "")
    per_cand = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pref"),
                    F.lit(c).alias("delimiter"),
                    (F.lit(1) + F.length(unquoted) - F.length(F.replace(unquoted, F.lit(c), F.lit("")))).alias("n"),
                )
                for i, c in enumerate(candidates)
            ]
        )
    )
    x = lines.select("file_name", per_cand.alias("_c")).select("file_name", "_c.pref", "_c.delimiter", F.col("_c.n").alias("fields"))
    counts = x.groupBy("file_name", "pref", "delimiter", "fields").agg(F.count(F.lit(1)).alias("_k"))
    w_mode = Window.partitionBy("file_name", "pref").orderBy(F.col("_k").desc(), F.col("fields").desc())
    w_tot = Window.partitionBy("file_name", "pref")
    modes = counts.withColumn("_rn", F.row_number().over(w_mode)).withColumn("_tot", F.sum("_k").over(w_tot)).filter("_rn = 1")
    scored = modes.withColumn("score", F.when(F.col("fields") == 1, F.lit(0.0)).otherwise(F.col("_k") / F.col("_tot")))
    w_best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), F.col("pref").asc())
    best = scored.withColumn("_rb", F.row_number().over(w_best)).filter("_rb = 1")
    return best.select("file_name", "delimiter", F.col("fields").cast("int").alias("fields"), F.col("score").cast("double").alias("score"))


def delimiter_sniff(spark: SparkSession, root: str) -> DataFrame:
    """Field separator of every delimited raw file among pipe, comma and tab."""
    w = Warehouse(spark, root)
    return sniff_delimiters(_all_lines(w, SNIFF_TABLES))


DISTINCT_KEYS = (
    ("trade", ("trade_id",)),
    ("cash", ("account_id", "ct_dts")),
    ("watch", ("customer_id", "symbol")),
    ("market", ("dm_date", "symbol")),
    ("holding", ("holding_trade_id",)),
)


def distinct_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct business keys and rows per source and batch (NULL key parts left out)."""
    w = Warehouse(spark, root)
    out = None
    for source, key in DISTINCT_KEYS:
        c = w.changes(source)
        for k in key:
            c = c.filter(F.col(k).isNotNull())
        acct = F.count_distinct("account_id") if source == "trade" else F.lit(None).cast("bigint")
        g = c.groupBy("batch_id").agg(
            F.lit(source).alias("source"),
            F.count_distinct(*key).alias("keys"),
            F.count(F.lit(1)).alias("rows"),
            acct.alias("accounts"),
        )
        out = g.select("source", "batch_id", "keys", "rows", "accounts") if out is None else out.unionByName(
            g.select("source", "batch_id", "keys", "rows", "accounts")
        )
    return out


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades, accounts and symbols per trading day (HyperLogLog++).

    Sketches merge map-side, so each day's state is a few kilobytes whatever its volume.
    """
    t = Warehouse(spark, root).changes("trade").filter(F.col("trade_dts").isNotNull())
    return t.groupBy(F.to_date("trade_dts").alias("trade_date")).agg(
        F.approx_count_distinct("trade_id", rsd).alias("trades"),
        F.approx_count_distinct("account_id", rsd).alias("accounts"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
        F.count(F.lit(1)).alias("rows"),
    )
