-- Running uniform and segmented EV in risk order at the standard capacities.
WITH v AS (
    SELECT row_number() OVER w AS pos,
           sum(EV) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_u,
           sum(EV_segmented) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_s
    FROM {valued}
    WINDOW w AS (ORDER BY risk_score DESC, CustomerID)
)
SELECT CAST(pos AS INTEGER) AS K, cum_u, cum_s FROM v
WHERE pos IN (50, 100, 200, 300, 500, 800, 1000, 1500, 2000)
