SELECT * FROM {churn_by_recency}
