"""The end-to-end analysis run, result exports and their reload check.

A run writes every result table under ``<output_root>/runs/<run id>/`` and
then appends one record to ``<output_root>/_commits``. Readers take the
newest committed run, so a run that stops half way is never seen and a rerun
replaces earlier results without deleting anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import cleaning, customers, forecast, inventory, pricing, reviews, sales
from shelfwise.plans import stages
from shelfwise.plans.report import display_tables, executive_summary
from shelfwise.session import ensure_checkpoint_dir, fresh_key

COMMITS = "_commits"
CSV_RESULTS = ("inventory_plan", "pricing_plan", "segment_personas", "review_sentiment")
JSON_RESULTS = ("cleaning_profile", "executive_summary")
#: Stands for a quoted empty text while a CSV file is read; an empty value itself would become null.
_EMPTY = "\ue000empty\ue000"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
    ]
)


@dataclass(frozen=True)
class AnalysisParams:
    n_top: int = sales.DEFAULT_TOP_PRODUCTS
    horizon: int = forecast.DEFAULT_HORIZON
    k: int = customers.DEFAULT_K

    def validate(self) -> "AnalysisParams":
        if not 3 <= self.n_top <= 15:
            raise ValueError(f"n_top must be between 3 and 15, got {self.n_top}")
        if not forecast.MIN_HORIZON <= self.horizon <= forecast.MAX_HORIZON:
            raise ValueError(f"horizon must be between 7 and 30, got {self.horizon}")
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        return self


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def commit_run(spark: SparkSession, output_root: str, run_id: str, kind: str) -> None:
    """Append the record that makes a finished run visible."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run_id, now, kind)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{output_root}/{COMMITS}"
    )


def latest_run(spark: SparkSession, output_root: str, kind: str) -> str | None:
    """Folder of the newest committed run of ``kind``, or None."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{output_root}/{COMMITS}")
        row = commits.filter(F.col("kind") == kind).orderBy(F.desc("committed_at"), F.desc("run_id")).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):  # a root with no commits yet
            return None
        raise
    return None if row is None else f"{output_root}/runs/{row['run_id']}"


def analysis_tables(raw: DataFrame, review_feed: DataFrame, lexicon: DataFrame, run_dir: str,
                    params: AnalysisParams) -> dict[str, DataFrame]:
    """Compute and write every result table of one run; each is read back from its written copy."""
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    out: dict[str, DataFrame] = {}
    tx = _save(cleaning.clean_transactions(raw), f"{run_dir}/clean_transactions")
    out["clean_transactions"] = tx
    out["cleaning_profile"] = _save(cleaning.cleaning_profile(raw, tx), f"{run_dir}/cleaning_profile")
    fc = stages.demand_forecast(tx, params.n_top, params.horizon, stages.BOOSTED)
    out["top_products"] = _save(fc.products, f"{run_dir}/top_products")
    out["forecast_summary"] = _save(fc.summary, f"{run_dir}/forecast_summary")
    out["sku_forecast"] = _save(fc.forecast, f"{run_dir}/sku_forecast")
    out["inventory_plan"] = _save(stages.stock_policy(fc), f"{run_dir}/inventory_plan")
    out["pricing_plan"] = _save(
        stages.price_advice(tx, out["top_products"], params.n_top), f"{run_dir}/pricing_plan"
    )
    rfm = _save(customers.customer_rfm(tx), f"{run_dir}/customer_rfm")
    out["customer_rfm"] = rfm
    seg = stages.customer_segments(rfm, params.k)
    out["customer_segments"] = _save(seg.segmented, f"{run_dir}/customer_segments")
    out["segment_personas"] = _save(
        customers.segment_personas(out["customer_segments"]), f"{run_dir}/segment_personas"
    )
    out["review_sentiment"] = _save(reviews.score_reviews(review_feed, lexicon), f"{run_dir}/review_sentiment")
    share = reviews.positive_share(out["review_sentiment"])
    out["executive_summary"] = _save(
        executive_summary(
            out["cleaning_profile"],
            inventory.stock_risk_counts(out["inventory_plan"]),
            pricing.pricing_overview(out["pricing_plan"]),
            customers.vip_segment(out["segment_personas"]),
            share,
        ),
        f"{run_dir}/executive_summary",
    )
    return out


def headline(tables: dict[str, DataFrame]) -> DataFrame:
    """One row of headline figures over the written result tables."""
    def scalar(df: DataFrame, expr):
        return df.select(expr).scalar()

    inv = tables["inventory_plan"]
    plan = tables["pricing_plan"]
    share = reviews.positive_share(tables["review_sentiment"])
    return tables["cleaning_profile"].select(
        "rows_in",
        "rows_after_cleaning",
        "total_revenue",
        scalar(tables["forecast_summary"], F.count(F.lit(1))).cast("long").alias("skus_forecast"),
        scalar(inv, F.count_if(F.col("status") == inventory.UNDERSTOCK)).cast("long").alias("understocked"),
        scalar(inv, F.count_if(F.col("status") == inventory.OVERSTOCK)).cast("long").alias("overstocked"),
        scalar(plan, F.count(F.lit(1))).cast("long").alias("skus_priced"),
        scalar(plan, F.count("elasticity")).cast("long").alias("skus_with_elasticity"),
        scalar(tables["customer_rfm"], F.count(F.lit(1))).cast("long").alias("customers"),
        scalar(tables["segment_personas"], F.count(F.lit(1))).cast("long").alias("segments"),
        scalar(share, F.col("positive_pct")).alias("positive_pct"),
    )


def run_analysis(raw: DataFrame, review_feed: DataFrame, lexicon: DataFrame, output_root: str,
                 params: AnalysisParams = AnalysisParams()) -> DataFrame:
    """Clean once, run every analysis on the shared cleaned lines, write all tables, commit the run."""
    params.validate()
    spark = raw.sparkSession
    run_id = fresh_key()
    tables = analysis_tables(raw, review_feed, lexicon, f"{output_root}/runs/{run_id}", params)
    commit_run(spark, output_root, run_id, "analysis")
    return headline(tables)


def export_results(tables: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Write four results as CSV with a header and two as JSON Lines, as one committed export.

    Each result is first written as Parquet, the copy that the reload check
    compares against.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    run_id = fresh_key()
    run_dir = f"{output_root}/runs/{run_id}"
    rows = []
    for name in CSV_RESULTS + JSON_RESULTS:
        source = _save(tables[name], f"{run_dir}/_source/{name}")
        if name in CSV_RESULTS:
            # The writer would trim texts by default.
            source.write.options(
                header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
            ).csv(f"{run_dir}/{name}")
            fmt = "csv"
        else:
            source.write.json(f"{run_dir}/{name}")
            fmt = "json"
        rows.append((name, fmt, source.select(F.count(F.lit(1))).scalar()))
    commit_run(spark, output_root, run_id, "export")
    written = F.create_map(*[x for n, _, c in rows for x in (F.lit(n), c)])
    names = spark.createDataFrame([(n, f) for n, f, _ in rows], "name string, format string")
    return names.select("name", "format", written[F.col("name")].cast("long").alias("rows"))


def reload_results(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the newest export back with declared schemas and check each result round-trips.

    ``matches`` is true when the reloaded rows equal the written rows as a
    multiset (both differences empty).
    """
    run_dir = latest_run(spark, output_root, "export")
    if run_dir is None:
        raise FileNotFoundError(f"no committed export under {output_root}")
    parts = []
    for name in CSV_RESULTS + JSON_RESULTS:
        source = spark.read.parquet(f"{run_dir}/_source/{name}")
        if name in CSV_RESULTS:
            back = spark.read.schema(source.schema).option("header", True).option("multiLine", True).option("escape", '"').option(
                "nullValue", ""
            ).option("emptyValue", _EMPTY).option("enforceSchema", False).csv(f"{run_dir}/{name}")
            back = back.replace(_EMPTY, "")
        else:
            back = spark.read.schema(source.schema).json(f"{run_dir}/{name}")
        missing = source.exceptAll(back).select(F.count(F.lit(1))).scalar()
        extra = back.exceptAll(source).select(F.count(F.lit(1))).scalar()
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("name"),
                back.select(F.count(F.lit(1))).scalar().cast("long").alias("rows"),
                ((missing == 0) & (extra == 0)).alias("matches"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_display_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Export-ready text rows of the inventory, pricing, segment and review tables."""
    return display_tables(
        tables["inventory_plan"], tables["pricing_plan"], tables["segment_personas"], tables["review_sentiment"]
    )
