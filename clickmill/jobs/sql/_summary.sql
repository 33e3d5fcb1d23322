count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
max(value) AS max_value
