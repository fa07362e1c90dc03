SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start, count(*) AS message_count,
       count(*) FILTER (lateness > 10e6) AS over_10_seconds,
       count(*) FILTER (lateness > 600e6) AS over_10_minutes,
       count(*) FILTER (lateness > 3600e6) AS over_1_hour, max(lateness) AS max_lateness_micros
FROM (SELECT timestamp, max(epoch_us(timestamp)) OVER (ORDER BY msg_offset) - epoch_us(timestamp) AS lateness
      FROM trans_messages)
GROUP BY 1
