"""Clustering and decomposition jobs: k-means per point set, elbow sweeps and PCA.

Every point set is clustered on its own, but all sets, cluster counts and
restarts share each Lloyd pass.  Side tables (centres, inertia, components,
means) are written to ``out_dir`` (a fresh folder under the checkpoint
directory by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.kmeans import KMeans
from tabml.operators.linear import finite_all
from tabml.operators.pca import PCA
from tabml.plans.common import usable_vectors, vector_cols
from tabml.plans.neighbor_jobs import COORDS, points
from tabml.session import output_path, read_table


def kmeans_job(spark: SparkSession, base_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """(row_id, set_id, cluster, dist): k-means with 3 bounding-box restarts per point set."""
    pts = points(spark, base_dir)
    model = KMeans(k, max_iter=10, n_init=3, seed=42).fit(pts, COORDS, "set_id")
    model.centre_table(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "kmeans_centres"))
    model.inertia_table(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "kmeans_inertia"))
    return model.assign(pts, k).select("row_id", "set_id", "cluster", "dist")


def kmeans_k_sweep(spark: SparkSession, base_dir: str, ks=range(2, 9)) -> DataFrame:
    """(set_id, k, n, inertia): best of 3 restarts for every k, all in shared passes."""
    pts = points(spark, base_dir)
    model = KMeans(list(ks), max_iter=10, n_init=3, seed=42).fit(pts, COORDS, "set_id")
    sizes = pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    return model.inertia_table(spark).join(sizes, "set_id").select("set_id", "k", "n", "inertia")


def _pca(spark: SparkSession, base_dir: str, n_components: int, out_dir: str | None):
    rows = usable_vectors(spark, base_dir).select("row_id", *vector_cols())
    model = PCA(n_components).fit(rows, vector_cols())
    model.component_table(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "pca_components"))
    model.mean_table(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "pca_means"))
    return rows, model


def pca_job(spark: SparkSession, base_dir: str, n_components: int = 3, out_dir: str | None = None) -> DataFrame:
    """(row_id, pc_0, pc_1, pc_2): centred vectors projected on the three leading components."""
    rows, model = _pca(spark, base_dir, n_components, out_dir)
    return model.transform(rows, keep=["row_id"])


def pca_then_kmeans(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(row_id, pc_0, pc_1, pc_2, cluster): PCA to three components, then k-means with k = 10."""
    rows, model = _pca(spark, base_dir, 3, out_dir)
    projected = model.transform(rows, keep=["row_id"]).persist()
    pcs = ["pc_0", "pc_1", "pc_2"]
    km = KMeans(k, max_iter=10, n_init=3, seed=42).fit(projected, pcs)
    km.centre_table(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "pca_kmeans_centres"))
    labelled = km.assign(projected.withColumn("_group", F.lit(0)), k)
    return labelled.select("row_id", *pcs, "cluster")


def customer_segments(spark: SparkSession, base_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """(custkey, recency_days, n_orders, spend, segment): customers grouped by how recently, often and much they ordered.

    The three measures are standardised over all customers.  Orders without a customer, a date or a finite price do not
    count.  Also writes the size and mean measures of each segment.
    """
    measures = ["recency_days", "n_orders", "spend"]
    orders = (read_table(spark, base_dir, "orders").where(finite_all(["o_totalprice"]))
              .where("o_custkey is not null and o_orderdate is not null"))
    customers = orders.groupBy(F.col("o_custkey").alias("custkey")).agg(
        F.max(F.to_date("o_orderdate")).alias("last"), F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("spend"))
    latest = orders.agg(F.max(F.to_date("o_orderdate"))).first()[0]
    path = output_path(spark, None, "customers")
    customers.select("custkey", F.datediff(F.lit(latest).cast("date"), "last").alias("recency_days"), "n_orders", "spend").write.parquet(path)
    customers = spark.read.parquet(path)
    over_all = customers.agg(*[f(m).alias(f"{name}_{m}") for m in measures
                               for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    scaled = customers.withColumns({
        f"scaled_{m}": F.lit(0.0) if over_all[f"low_{m}"] == over_all[f"high_{m}"]
        else (F.col(m) - over_all[f"mean_{m}"]) / over_all[f"dev_{m}"] for m in measures})
    model = KMeans(k, max_iter=10, n_init=3, seed=42).fit(scaled, [f"scaled_{m}" for m in measures])
    found = (model.assign(scaled.withColumn("_group", F.lit(0)), k)
             .select("custkey", *measures, F.col("cluster").alias("segment")))
    (found.groupBy("segment").agg(F.count("*").alias("customers"), *[F.avg(m).alias(m) for m in measures])
     .write.parquet(output_path(spark, out_dir, "segment_profiles")))
    return found
