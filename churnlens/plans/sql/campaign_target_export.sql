SELECT CAST(row_number() OVER w AS INTEGER) AS position, CustomerID, risk_score, value_segment, cost,
       EV_segmented, sum(EV_segmented) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_EV,
       reference_date
FROM {valued}
WINDOW w AS (ORDER BY risk_score DESC, CustomerID)
QUALIFY position <= 1000
