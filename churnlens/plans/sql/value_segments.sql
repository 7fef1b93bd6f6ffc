SELECT CustomerID, monetary_180d, value_segment FROM {valued}
