-- Fixed recency bins closed on the right; the first also on the left.
SELECT *,
       CASE WHEN recency_days BETWEEN 0 AND 7 THEN 0 WHEN recency_days > 7 AND recency_days <= 14 THEN 1
            WHEN recency_days > 14 AND recency_days <= 30 THEN 2 WHEN recency_days > 30 AND recency_days <= 60 THEN 3
            WHEN recency_days > 60 AND recency_days <= 90 THEN 4 WHEN recency_days > 90 AND recency_days <= 120 THEN 5
            WHEN recency_days > 120 AND recency_days <= 180 THEN 6 END AS bin
FROM {customer_snapshot}
