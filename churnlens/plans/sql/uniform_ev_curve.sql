SELECT K, cum_u AS cum_EV FROM {curves}
