SELECT K, cum_s AS cum_EV FROM {curves}
