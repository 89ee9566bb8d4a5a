"""Refresh jobs: the daily full rebuild, snapshot merging and the incremental fact.

Tables are written under the warehouse folder (see :mod:`shipwise.session`),
each replaced in full so that a rerun, also after a stop at any stage,
leaves identical tables. Models are built from the *stored* raw and fact
tables, so the extract is scanned once and the fact is computed once.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import history, marts, quality, reports, snapshots, staging
from shipwise.plans.checks import build_models
from shipwise.plans.versions import BASE_VERSION, SnapshotStore, snapshot_files
from shipwise.session import source_key, table_path
from shipwise.sources import extracts, fs
from shipwise.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

MODEL_ORDER = (
    "stg_orders", "stg_customers", "stg_products", "stg_web_traffic", "fct_orders",
    "dim_customers", "dim_products", "dim_geography", "rpt_delivery_kpis",
    "rpt_revenue_analysis", "rpt_risk_prediction", "rpt_web_traffic",
)
STORED_MODELS = MODEL_ORDER[4:]
CHECK_COLUMNS = ("model", "column_name", "check", "failures")
# Independent table writes of the build stage submitted at once.
CONCURRENT_WRITES = 4


class RefreshFailed(RuntimeError):
    """A refresh stage failed; tables written before it stay."""


@dataclass
class RefreshResult:
    model_counts: dict[str, int] = field(default_factory=dict)
    failed_stage: str | None = None
    failing_checks: list[tuple[str, str, str, int]] = field(default_factory=list)
    reconciliation: dict | None = None
    order_source: str = "order_lines"

    @property
    def passed(self) -> bool:
        return self.failed_stage is None


def merged_orders(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return snapshots.merge_order_updates(extracts.read_extract(spark, root, extracts.ORDERS),
                                         extracts.read_extract(spark, root, extracts.ORDER_UPDATES),
                                         as_of)


def merge_order_updates(spark: SparkSession, root: str, as_of: str | None = None,
                        target: str | None = None) -> DataFrame:
    """Write the merged order table (replacing the previous one) and return it."""
    target = target or table_path(
        spark, f"orders_merged/{source_key(root)}/as_of={as_of or 'latest'}")
    overwrite_table(merged_orders(spark, root, as_of), target, "merged_orders")
    return spark.read.parquet(target)


# --- daily full refresh ------------------------------------------------------------

def _order_input(spark: SparkSession, root: str, as_of: str | None) -> tuple[DataFrame, str]:
    base = extracts.read_extract(spark, root, extracts.ORDERS)
    if as_of is None:
        return base, "order_lines"
    updates = extracts.read_extract(spark, root, extracts.ORDER_UPDATES)
    if snapshots.applying_snapshots(updates, as_of).limit(1).count() == 0:
        log.warning("no order snapshot dated on or before %s; loading the base extract", as_of)
        return base, "order_lines"
    merged = snapshots.merge_order_updates(base, updates, as_of)
    return merged.drop(snapshots.SNAPSHOT_COLUMN), f"snapshots up to {as_of}"


def daily_refresh(spark: SparkSession, root: str, as_of: str | None = None,
                  target: str | None = None, raise_on_failure: bool = True) -> RefreshResult:
    """Load both extracts, build the twelve models, run the checks and reconcile counts.

    Stages run in order load, build, check, reconcile. A failing stage stops
    the later ones and, with ``raise_on_failure``, raises :class:`RefreshFailed`.
    """
    target = (target or table_path(spark, f"daily/{source_key(root)}")).rstrip("/")
    result = RefreshResult()
    raw, raw_web, models = _load_and_build(spark, root, as_of, target, result)

    # check: every declared check over the stored tables, recorded with its count
    check_path = f"{target}/check_results"
    overwrite_table(quality.run_checks(models), check_path, "checks")
    failing = spark.read.parquet(check_path).where(~F.col("passed"))
    result.failing_checks = [tuple(r) for r in failing.select(
        "model", "check", "column_name", "failures").collect()]
    if result.failing_checks:
        result.failed_stage = "check"
        return _finish(result, raise_on_failure,
                       f"{len(result.failing_checks)} data checks failed")

    # reconcile
    rec = quality.reconcile_row_counts(raw, raw_web, models["stg_orders"]).first().asDict()
    result.reconciliation = rec
    if not rec["passed"]:
        result.failed_stage = "reconcile"
        return _finish(result, raise_on_failure, f"row counts do not reconcile: {rec}")
    return result


def _load_and_build(spark: SparkSession, root: str, as_of: str | None, target: str, result: RefreshResult,
                    keep_visits: bool = False) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Write the raw, fact, dimension and report tables; return the raw tables and all models.

    With ``keep_visits`` the two tables of web visits in ``target`` are used as they are.
    """
    # load: the sensitive columns are dropped before anything is written
    orders, result.order_source = _order_input(spark, root, as_of)
    raw_path, web_path = f"{target}/raw_supply_chain", f"{target}/raw_web_traffic"
    raw_rows = overwrite_table(extracts.load_order_snapshot(orders), raw_path, "raw_orders")
    if keep_visits:
        web_rows = spark.read.parquet(web_path).count()
    else:
        web_rows = overwrite_table(
            extracts.load_web_snapshot(extracts.read_extract(spark, root, extracts.ACCESS_LOG)),
            web_path, "raw_web")
    raw, raw_web = spark.read.parquet(raw_path), spark.read.parquet(web_path)

    # build: staging stays lazy; the fact is written once and read back
    counts: dict[str, int] = {}
    fct_path = f"{target}/fct_orders"
    counts["fct_orders"] = overwrite_table(marts.fct_orders(staging.stg_orders(raw)), fct_path,
                                           "fct_orders")
    fct = spark.read.parquet(fct_path)
    stg_customers, stg_products = staging.stg_customers(raw), staging.stg_products(raw)
    stg_web = staging.stg_web_traffic(raw_web)
    built = {
        "dim_customers": marts.dim_customers(stg_customers, fct),
        "dim_products": marts.dim_products(stg_products, fct),
        "dim_geography": marts.dim_geography(fct),
        "rpt_delivery_kpis": reports.rpt_delivery_kpis(fct),
        "rpt_revenue_analysis": reports.rpt_revenue_analysis(fct),
        "rpt_risk_prediction": reports.rpt_risk_prediction(fct),
        "rpt_web_traffic": reports.rpt_web_traffic(stg_web),
    }
    if keep_visits:
        del built["rpt_web_traffic"]
        counts["rpt_web_traffic"] = spark.read.parquet(f"{target}/rpt_web_traffic").count()
    # The seven tables only read the stored fact and raw tables, so their
    # jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = {name: pool.submit(overwrite_table, df, f"{target}/{name}", name)
                   for name, df in built.items()}
        for name, job in written.items():
            counts[name] = job.result()
    counts["stg_orders"] = raw_rows
    counts["stg_web_traffic"] = web_rows
    # Both dimensions have one row per staged tuple.
    counts["stg_customers"] = counts["dim_customers"]
    counts["stg_products"] = counts["dim_products"]
    result.model_counts = {m: counts[m] for m in MODEL_ORDER}

    models = build_models(raw, raw_web, fct)
    for name in STORED_MODELS:
        models[name] = spark.read.parquet(f"{target}/{name}")
    return raw, raw_web, models


def _finish(result: RefreshResult, raise_on_failure: bool, message: str) -> RefreshResult:
    log.error("daily refresh failed at %s: %s", result.failed_stage, message)
    if raise_on_failure:
        raise RefreshFailed(message)
    return result


def model_counts_frame(spark: SparkSession, result: RefreshResult) -> DataFrame:
    return spark.createDataFrame(list(result.model_counts.items()), "model string, row_count bigint")


def daily_refresh_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily refresh and return one row per model with its row count.

    Failing checks are recorded in the run's check table; the counts do not
    depend on them.
    """
    return model_counts_frame(spark, daily_refresh(spark, root, raise_on_failure=False))


def record_checks(spark: SparkSession, root: str, run_date: str, keep_visits: bool = False) -> str:
    """Refresh as of ``run_date`` and keep its check counts in the history table.

    Rows of the same run date are replaced, those of other dates stay as they
    are. Failing checks are recorded like passing ones. Returns the table's path.
    ``keep_visits`` is for a run right after another one: the access log has no
    snapshots, so its tables are the same for every date.
    """
    history_path = table_path(spark, f"check_history/{source_key(root)}")
    target = table_path(spark, f"check_runs/{source_key(root)}")
    _, _, models = _load_and_build(spark, root, run_date, target, RefreshResult(), keep_visits)
    overwrite_table(quality.check_values(models), f"{history_path}/run_date={run_date}", "check_history")
    return history_path


def check_results_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh and its checks for every snapshot date; return the stored history."""
    dates = [r[0] for r in extracts.read_extract(spark, root, extracts.ORDER_UPDATES)
             .select(snapshots.SNAPSHOT_COLUMN).distinct().orderBy(snapshots.SNAPSHOT_COLUMN).collect()]
    columns = "model string, column_name string, check string, failures long, run_date string"
    if not dates:
        return spark.createDataFrame([], columns).select("run_date", *CHECK_COLUMNS)
    for date in dates:
        path = record_checks(spark, root, date, keep_visits=date != dates[0])
    return spark.read.schema(columns).parquet(path).select("run_date", *CHECK_COLUMNS)


def stored_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four report tables of the current extracts, built only if they are not stored yet.

    They lie in a folder named by the extracts' files, and are complete once
    it has a marker; so reports of replaced extracts are never returned.
    """
    files = {name: fs.file_versions(spark, extracts.extract_path(root, name))
             for name in (extracts.ORDERS, extracts.ACCESS_LOG)}
    digest = hashlib.sha1(repr(sorted((n, sorted(f.items())) for n, f in files.items())).encode()).hexdigest()
    target = table_path(spark, f"reports/{source_key(root)}-{digest[:12]}")
    if not fs.exists(spark, f"{target}/_complete"):
        daily_refresh(spark, root, target=target, raise_on_failure=False)
        fs.touch(spark, f"{target}/_complete")
    return {name: spark.read.parquet(f"{target}/{name}") for name in (*ORDER_REPORTS, "rpt_web_traffic")}


# --- incremental fact ----------------------------------------------------------------

class IncrementalFact(SnapshotStore):
    """The order-item fact kept current by applying dated snapshots one at a time.

    Reading resolves each item to its latest version: base rows are kept
    unless a snapshot restates the item.
    """

    def prepare(self, orders: DataFrame) -> DataFrame:
        return marts.fct_orders(staging.stg_orders(extracts.load_order_snapshot(orders.distinct())))

    def current(self, as_of: str | None = None) -> DataFrame:
        """The resolved fact: each item's rows from its latest applied version."""
        base, delta = self.base(), self.later(as_of)
        latest = delta.groupBy("order_item_id").agg(F.max(snapshots.SNAPSHOT_COLUMN).alias("_latest"))
        restated = (delta.join(latest, on="order_item_id")
                    .where(F.col(snapshots.SNAPSHOT_COLUMN) == F.col("_latest")))
        kept = base.join(latest.select("order_item_id"), on="order_item_id", how="left_anti")
        return kept.unionByName(restated.select(*base.columns))


class ItemHistory(SnapshotStore):
    """What each dated source said about every order item.

    The history is written anew after a snapshot has been applied, beside
    the earlier one, so applying a snapshot again changes nothing.
    """

    def prepare(self, orders: DataFrame) -> DataFrame:
        return history.item_states(extracts.load_order_snapshot(orders))

    def table(self, as_of: str | None = None) -> DataFrame:
        held = [m for m in self.markers()
                if as_of is None or m == BASE_VERSION or m.split(".")[0] <= as_of]
        path = f"{self.path}/history/{hashlib.sha1('|'.join(held).encode()).hexdigest()[:12]}"
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            overwrite_table(history.item_history(self.base(), self.later(as_of)), path, "history")
        return self.spark.read.parquet(path)


def _applied(spark: SparkSession, root: str, kind: type[SnapshotStore], path: str,
             as_of: str | None) -> SnapshotStore:
    """The store under ``path`` with every snapshot up to ``as_of`` applied.

    It begins anew once a file of the base extract or a known file of the
    updates has been replaced; added update files are applied to it.
    """
    base, updates = (fs.file_versions(spark, extracts.extract_path(root, name))
                     for name in (extracts.ORDERS, extracts.ORDER_UPDATES))
    store = kind(spark, fs.folder_for_inputs(spark, path, base, updates))
    rows = extracts.read_extract(spark, root, extracts.ORDER_UPDATES)
    store.apply(extracts.read_extract(spark, root, extracts.ORDERS), rows, as_of, snapshot_files(rows))
    return store


def refresh_fct_incremental(spark: SparkSession, root: str, as_of: str | None = None,
                            path: str | None = None) -> DataFrame:
    """Apply dated snapshots to the stored fact one at a time; return the current fact."""
    path = path or table_path(spark, f"fct_incremental/{source_key(root)}")
    return _applied(spark, root, IncrementalFact, path, as_of).current(as_of)


def order_item_history(spark: SparkSession, root: str, as_of: str | None = None,
                       path: str | None = None) -> DataFrame:
    """Every item's status, delivery outcome and benefit over time, with validity dates."""
    path = path or table_path(spark, f"item_history/{source_key(root)}")
    return _applied(spark, root, ItemHistory, path, as_of).table(as_of)


ORDER_REPORTS = ("rpt_delivery_kpis", "rpt_revenue_analysis", "rpt_risk_prediction")


def load_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A stored report from a refresh target; the order reports come sorted by month."""
    df = spark.read.parquet(f"{target.rstrip('/')}/{name}")
    return df.orderBy(F.col("order_month").asc_nulls_last()) if name in ORDER_REPORTS else df
