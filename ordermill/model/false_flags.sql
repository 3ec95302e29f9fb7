-- Every text in a flag column that means false.
SELECT written
FROM (
    SELECT MakeFlag AS written FROM products
    UNION SELECT MakeFlag FROM product_changes
    UNION SELECT OnlineOrderFlag FROM sales_order_header
    UNION SELECT OnlineOrderFlag FROM order_header_changes
)
WHERE lower(trim(written, ' ')) IN ('false', 'f', 'no', 'n')
    OR regexp_full_match(written, ' *[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)? *')
