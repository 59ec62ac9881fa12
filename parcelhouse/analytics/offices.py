"""Network centrality and clustering of post offices."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, get, lit

from parcelhouse.analytics.profit import aggregate_office_fees
from parcelhouse.session import materialize

_CHECKPOINT_INTERVAL = 10


def compute_office_pagerank(
    revenue_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute office PageRank, treating each shipment between two different offices as an edge. Scores sum to 1.

    Shipments are aggregated by route once, so each iteration is one join and one sum over the routes.
    """
    edges_df = revenue_df.filter("origin_pos_id <> dest_pos_id")
    routes_df = materialize(
        edges_df.groupBy(
            expr("origin_pos_id AS source"), expr("dest_pos_id AS target")
        ).count(),
        "routes",
    )
    endpoints_df = routes_df.selectExpr(
        "stack(2, source, 0L, count, target, count, 0L) AS (pos_id, inbound, outbound)"
    )
    offices_df = endpoints_df.groupBy("pos_id").agg(
        expr("sum(inbound) AS inbound"), expr("sum(outbound) AS outbound")
    )
    transitions_df = materialize(_shares(routes_df, offices_df), "shares")

    scores_df = transitions_df.filter("source IS NULL").selectExpr(
        "target AS pos_id", "share AS score"
    )
    updated_score = expr(
        f"sum(share * ({damping}D * score + IF(source IS NULL, 1 - {damping}D, 0))) AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df, "scores")
        contributions_df = scores_df.join(transitions_df, expr("pos_id <=> source"))
        scores_df = contributions_df.groupBy(expr("target AS pos_id")).agg(
            updated_score
        )
    return offices_df.join(scores_df, "pos_id")


def _shares(routes_df: DataFrame, offices_df: DataFrame) -> DataFrame:
    """Return the PageRank transition weight from each ``source`` to each ``target``.

    Dangling nodes (offices with no outgoing edges) distribute their score to all offices. To avoid a quadratic
    number of edges, a virtual node with a null id gets a copy of their incoming score and redistributes it.
    """
    route_edges_df = routes_df.join(offices_df, expr("source = pos_id")).selectExpr(
        "source", "target", "count / outbound AS share"
    )
    uniform_weight = offices_df.selectExpr("try_divide(1, count(*))").scalar()
    teleport_df = offices_df.select(lit(None), "pos_id", uniform_weight)
    receivers_df = offices_df.selectExpr(
        "pos_id AS target",
        "explode(IF(outbound = 0, array(pos_id, NULL), array(pos_id))) AS receiver",
    )
    edges_df = (
        route_edges_df.union(teleport_df)
        .join(receivers_df, "target")
        .select("source", "receiver", "share")
    )
    # A zero-weight self-loop keeps the virtual node in the scores when there are no dangling nodes.
    all_edges_df = edges_df.union(routes_df.sparkSession.sql("SELECT NULL, NULL, 0D"))
    return all_edges_df.groupBy("source", expr("receiver AS target")).agg(
        expr("sum(share) AS share")
    )


def cluster_offices(
    delivery_df: DataFrame,
    num_clusters: int = 4,
    seed: int = 1,
    num_partitions: int = 4,
) -> DataFrame:
    """Cluster offices with k-means on their standardised log volume and mean fee.

    Clusters are numbered by ascending volume. ``seed`` and ``num_partitions`` determine the initialisation.
    """
    office_stats_df = aggregate_office_fees(
        delivery_df.filter("delivery_pos_id IS NOT NULL")
    ).selectExpr("delivery_pos_id", "deliveries", "fee_per_shipment AS mean_fee")
    offices_df = materialize(office_stats_df, "offices")
    features = ("ln(deliveries)", "mean_fee")
    moments = [
        expr(f"struct(avg({feature}), nullif(stddev_pop({feature}), 0))")
        for feature in features
    ]
    office_count, *feature_stats = offices_df.agg(count("*"), *moments).first()
    if office_count == 0:
        return offices_df.withColumn("cluster_no", lit(0))

    z_scores = [
        (expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = offices_df.withColumn("features", array_to_vector(array(*z_scores)))
    # Seeded k-means initialisation depends on partitioning and row order, so make both deterministic.
    partitioned_df = features_df.repartition(num_partitions, "delivery_pos_id")
    model = KMeans(k=num_clusters, seed=seed).fit(
        partitioned_df.sortWithinPartitions("delivery_pos_id")
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *offices_df.columns, get(labels, "prediction").alias("cluster_no")
    )
