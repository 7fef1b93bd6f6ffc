SELECT row_number() OVER w AS position, CustomerID, risk_score, EV,
       sum(EV) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_EV
FROM {valued}
WINDOW w AS (ORDER BY risk_score DESC, CustomerID)
