SELECT CustomerID, recency_pct AS recency_rank, 1 - frequency_pct AS frequency_rank,
       1 - monetary_pct AS monetary_rank, risk_score, churn_60d, monetary_180d
FROM {scored}
