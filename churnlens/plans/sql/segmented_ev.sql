SELECT CustomerID, value_segment, cost, uplift, EV_segmented FROM {valued}
