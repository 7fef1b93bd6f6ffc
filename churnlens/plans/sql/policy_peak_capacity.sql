SELECT policy, K AS best_K, cum_EV AS best_cum_EV, cum_EV > 0 AS worth_contacting
FROM {compare_policies}
QUALIFY row_number() OVER (PARTITION BY policy ORDER BY cum_EV DESC, K) = 1
