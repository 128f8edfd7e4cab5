"""Geospatial analytics: customer and seller locations, and freight cost by distance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    expr,
    floor,
    hypot,
    lit,
    struct,
)

from cartledger.cleaning.tables import ZIP_PREFIX, apply_schema, with_padded_zips
from cartledger.functions.figures import ratio
from cartledger.functions.places import great_circle_km
from cartledger.kpis.activity import filter_known_customers
from cartledger.model.facts import with_customers
from cartledger.operators.geometric_median import geometric_medians
from cartledger.schemas import PERSON_KEY
from cartledger.session import materialize

DISTANCE_BAND_KM = 100
# Maximum number of k-means runs; clustering is retried if it produces an empty cluster.
MAX_CLUSTERING_ATTEMPTS = 10


def build_zip_coordinate_lookup(geolocation: DataFrame) -> DataFrame:
    """Build a zip prefix to `position` lookup from clean geolocation, materialized for reuse."""
    position = expr("struct(geolocation_lat AS lat, geolocation_lng AS lng)")
    geocoded = geolocation.dropna(subset=["geolocation_lat", "geolocation_lng"])
    return materialize(geocoded.select(ZIP_PREFIX, position.alias("position")))


def with_coordinates(df: DataFrame, entity: str, zip_lookup: DataFrame) -> DataFrame:
    """Add `<entity>_position` by joining on `<entity>_zip_code_prefix`; null if unmatched."""
    join_key = f"{entity}_zip_code_prefix"
    return df.join(zip_lookup.toDF(join_key, f"{entity}_position"), join_key, "left")


def compute_freight_by_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Compute average freight per order line by seller-to-customer distance band."""
    zip_lookup = build_zip_coordinate_lookup(geolocation)
    shipments = (
        items.filter(col("freight_value").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("lines"), F.sum("freight_value").alias("freight"))
        .join(with_coordinates(sellers, "seller", zip_lookup), "seller_id")
        .join(
            with_customers(orders, with_coordinates(customers, "customer", zip_lookup)),
            "order_id",
        )
        .withColumn(
            "km", great_circle_km(col("seller_position"), col("customer_position"))
        )
    )
    distance_band = (floor(col("km") / DISTANCE_BAND_KM) * DISTANCE_BAND_KM).cast("int")
    line_count = F.sum("lines")
    return shipments.groupBy(distance_band.alias("band_from_km")).agg(
        line_count.alias("line_count"),
        (F.sum(col("km") * col("lines")) / line_count).alias("average_km"),
        ratio(F.sum("freight"), line_count).alias("average_freight"),
    )


def compute_robust_zip_centres(raw_geolocation: DataFrame) -> DataFrame:
    """Compute the outlier-resistant geometric median of each zip prefix's distinct points."""
    points = (
        with_padded_zips(apply_schema(raw_geolocation, "geolocation"))
        .selectExpr(ZIP_PREFIX, "geolocation_lng AS x", "geolocation_lat AS y")
        .dropna()
        .distinct()
    )
    return geometric_medians(points, ZIP_PREFIX).select(
        ZIP_PREFIX,
        "point_count",
        col("y").alias("centre_lat"),
        col("x").alias("centre_lng"),
        "total_distance",
    )


def cluster_delivery_regions(
    customers: DataFrame, geolocation: DataFrame, num_regions: int = 12
) -> DataFrame:
    """Cluster zip prefixes into delivery regions using k-means, weighted by customer count."""
    customers_by_zip = filter_known_customers(customers).groupBy(
        "customer_zip_code_prefix"
    )
    locations = materialize(
        customers_by_zip.agg(count_distinct(PERSON_KEY).alias("customers"))
        .join(geolocation, col("customer_zip_code_prefix") == col(ZIP_PREFIX))
        .select(
            "customer_zip_code_prefix",
            "customers",
            col("geolocation_lat").alias("lat"),
            col("geolocation_lng").alias("lng"),
        )
        .dropna()
    )
    candidates = [
        struct(
            hypot(col("lat") - lat, col("lng") - lng).alias("distance"),
            lit(region_id).alias("region_id"),
            lit(lat).alias("centre_lat"),
            lit(lng).alias("centre_lng"),
        )
        for region_id, (lat, lng) in enumerate(
            sorted(_fit_region_centroids(locations, num_regions)), start=1
        )
    ]
    assignments = locations.withColumn("nearest", array_min(array(*candidates)))
    return assignments.select(*locations.columns, "nearest.*").drop("distance")


def _fit_region_centroids(
    locations: DataFrame, num_regions: int
) -> list[tuple[float, float]]:
    sample_points = [
        tuple(row)
        for row in locations.select("lat", "lng").distinct().take(num_regions + 1)
    ]
    if len(sample_points) <= num_regions:
        # Each point is its own centroid. For empty input, a placeholder keeps the columns typed.
        return sample_points or [(0.0, 0.0)]
    points = locations.withColumn("features", array_to_vector(array("lat", "lng")))
    kmeans = KMeans(k=num_regions, weightCol="customers", tol=1e-7, maxIter=1000)
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        # An extreme outlier can consume a whole initialization step, so each retry adds steps.
        model = (
            kmeans.setSeed(attempt).setInitSteps(2 + attempt * num_regions).fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_regions:
            return [(float(lat), float(lng)) for lat, lng in model.clusterCenters()]
    raise RuntimeError(
        f"Clustering did not find {num_regions} regions that all have customers"
    )
