SELECT
    ModifiedDate::DATE AS change_day,
    count(DISTINCT ChangeID) AS change_count,
    count(DISTINCT ChangeID) FILTER (ReceivedAt > ModifiedDate + INTERVAL 48 HOUR) AS late_count,
    count(*) - count(DISTINCT ChangeID) AS redelivered_count,
    floor(max(epoch_us(ReceivedAt) - epoch_us(ModifiedDate)) / 1000000)::BIGINT AS max_delay_seconds
FROM order_detail_changes
GROUP BY ALL
