WITH c AS (
    SELECT 'uniform' AS policy, K, cum_u AS cum_EV FROM {curves}
    UNION ALL SELECT 'segmented', K, cum_s FROM {curves}
)
SELECT policy, K, cum_EV, cum_EV = max(cum_EV) OVER (PARTITION BY policy) AS is_peak FROM c
