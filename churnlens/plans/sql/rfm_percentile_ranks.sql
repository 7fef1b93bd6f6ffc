SELECT CustomerID, recency_pct, frequency_pct, monetary_pct FROM {scored}
