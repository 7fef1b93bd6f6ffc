SELECT * FROM {churn_by_frequency}
