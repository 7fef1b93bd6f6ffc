SELECT CustomerID, p_proxy, monetary_180d, EV FROM {valued}
