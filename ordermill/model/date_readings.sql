-- Every text in a date column that has one of the accepted forms, with its timestamp if it is real.
SELECT
    written,
    try_strptime(
        trim(written, ' '),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m', '%m/%d/%Y']
    ) AS moment
FROM (
    SELECT unnest([OrderDate, ShipDate]) AS written FROM sales_order_header
    UNION SELECT unnest([OrderDate, ShipDate]) FROM order_header_changes
)
WHERE regexp_full_match(written, ' *(\d{4}-\d\d(-\d\d([ T]\d\d:\d\d:\d\d)?)?|\d\d?/\d\d?/\d{4}) *')
    AND NOT contains(written, '0000')
