-- Once all rows have arrived, the stream's table is the batch job's.
FROM publish_orders
