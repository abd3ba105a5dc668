WITH members AS (SELECT cluster_id, point FROM segment_assign JOIN buyer_points USING (customer_id)),
centroids AS (
    SELECT cluster_id,
           [avg(point[1]), avg(point[2]), avg(point[3]), avg(point[4]), avg(point[5]), avg(point[6]), avg(point[7]),
            avg(point[8])] AS centroid
    FROM members
    GROUP BY cluster_id
),
shapes AS (
    SELECT cluster_id, centroid, count(*) AS n_customers, sum(list_distance(point, centroid) ** 2) AS inertia,
           avg(list_distance(point, centroid)) AS scatter
    FROM members JOIN centroids USING (cluster_id)
    GROUP BY cluster_id, centroid
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin
FROM (
    SELECT own.cluster_id, own.n_customers, own.inertia, own.scatter,
           max((own.scatter + other.scatter) / list_distance(own.centroid, other.centroid)) AS worst_ratio
    FROM shapes own LEFT JOIN shapes other ON other.cluster_id <> own.cluster_id
    GROUP BY ALL
)
