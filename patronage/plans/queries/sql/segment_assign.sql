SELECT customer_id, list_position(distances, list_min(distances)) - 1 AS cluster_id, list_min(distances) AS distance
FROM (
    SELECT customer_id,
           [list_distance(point, [-0.3, -0.3, -0.3, -0.3, -0.3, 0.6, -0.1, -0.2]),
            list_distance(point, [-0.1, -0.1, -0.1, -0.1, -0.1, -1.4, -0.5, -0.3]),
            list_distance(point, [4, 4, 4, 4, 0, 0.5, 3.5, 3.5]),
            list_distance(point, [-0.4, -0.3, -0.2, -0.2, 2.5, 0.2, -0.3, -0.2]),
            list_distance(point, [1.2, 1, 1, 1, 0, 0.6, 1.5, 1.3])] AS distances
    FROM buyer_points
)
