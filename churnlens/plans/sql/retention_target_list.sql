SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, CustomerID) AS INTEGER) AS position,
       CustomerID, risk_score, churn_60d, monetary_180d
FROM {scored}
QUALIFY position <= 1000
