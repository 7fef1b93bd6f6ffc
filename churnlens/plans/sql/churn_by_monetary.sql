SELECT * FROM {churn_by_monetary}
