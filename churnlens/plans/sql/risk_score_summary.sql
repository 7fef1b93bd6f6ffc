SELECT count(*) AS count, avg(risk_score) AS mean, stddev_samp(risk_score) AS std, min(risk_score) AS min,
       quantile_cont(risk_score, 0.25) AS q25, quantile_cont(risk_score, 0.5) AS q50,
       quantile_cont(risk_score, 0.75) AS q75, max(risk_score) AS max
FROM {scored}
