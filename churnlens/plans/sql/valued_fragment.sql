-- Scored snapshot with spend tercile, uniform EV and segmented EV.
WITH sc AS (SELECT * FROM {scored}),
e AS (SELECT * FROM {tercile_edges}),
seg AS (
    SELECT sc.*, CASE greatest((SELECT count(*) FROM e WHERE e.edge < sc.monetary_180d) - 1, 0)
                 WHEN 0 THEN 'low' WHEN 1 THEN 'mid' ELSE 'high' END AS value_segment
    FROM sc
),
u AS (SELECT max(cost) AS ucost, max(uplift) AS uuplift FROM retention_policies
      WHERE policy = 'uniform' AND value_segment IS NULL),
sp AS (SELECT DISTINCT value_segment, cost, uplift FROM retention_policies WHERE policy = 'segmented')
SELECT seg.*, seg.risk_score AS p_proxy, seg.risk_score * u.uuplift * seg.monetary_180d - u.ucost AS EV,
       sp.cost, sp.uplift, seg.risk_score * sp.uplift * seg.monetary_180d - sp.cost AS EV_segmented
FROM seg CROSS JOIN u LEFT JOIN sp ON sp.value_segment = seg.value_segment
