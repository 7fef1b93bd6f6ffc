SELECT * FROM {customer_snapshot}
