WITH ${clicks}
SELECT split, id,
       if(app IS NULL, NULL, dense_rank() OVER (ORDER BY app NULLS LAST) - 1)::INT AS app_code,
       if(device IS NULL, NULL, dense_rank() OVER (ORDER BY device NULLS LAST) - 1)::INT AS device_code,
       if(os IS NULL, NULL, dense_rank() OVER (ORDER BY os NULLS LAST) - 1)::INT AS os_code,
       if(channel IS NULL, NULL, dense_rank() OVER (ORDER BY channel NULLS LAST) - 1)::INT AS channel_code,
       (dense_rank() OVER (ORDER BY hour) - 1)::INT AS hour_code,
       (dense_rank() OVER (ORDER BY day) - 1)::INT AS day_code
FROM clicks
