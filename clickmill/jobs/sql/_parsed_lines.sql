${data_lines},
split_lines AS (SELECT path, line_no, string_split(text, ',') AS f, string_split(header, ',') AS h FROM data_lines),
texts AS (
    SELECT path, line_no, len(f) = len(h) AS same_width,
           f[list_position(h, 'click_id')] AS click_id, f[list_position(h, 'ip')] AS ip,
           f[list_position(h, 'app')] AS app, nullif(f[list_position(h, 'device')], '') AS device,
           nullif(f[list_position(h, 'os')], '') AS os, nullif(f[list_position(h, 'channel')], '') AS channel,
           f[list_position(h, 'click_time')] AS click_time, f[list_position(h, 'is_attributed')] AS is_attributed
    FROM split_lines
),
judged AS (
    SELECT *, coalesce(
        same_width
        AND regexp_full_match(concat_ws(',', click_id, ip, app, device, os, channel), '[0-9]+(,[0-9]+)*')
        AND try_cast(ip AS DOUBLE) <= 4294967295
        AND try_cast(coalesce(click_id, '0') AS DOUBLE) <= 4294967295
        AND try_cast(app AS DOUBLE) <= 65535
        AND try_cast(coalesce(device, '0') AS DOUBLE) <= 65535
        AND try_cast(coalesce(os, '0') AS DOUBLE) <= 65535
        AND try_cast(coalesce(channel, '0') AS DOUBLE) <= 65535
        AND coalesce(is_attributed, '0') IN ('0', '1')
        AND click_time >= '0001'
        AND strftime(try_strptime(click_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = click_time
        AND length(click_time) = 19,
        false) AS valid
    FROM texts
),
parsed AS (
    SELECT path, line_no, valid,
           if(valid, click_id, NULL)::BIGINT AS click_id, if(valid, ip, NULL)::BIGINT AS ip,
           if(valid, app, NULL)::INT AS app, if(valid, device, NULL)::INT AS device,
           if(valid, os, NULL)::INT AS os, if(valid, channel, NULL)::INT AS channel,
           if(valid, click_time, NULL)::TIMESTAMP AS click_time, if(valid, is_attributed, NULL)::INT AS is_attributed
    FROM judged
)
