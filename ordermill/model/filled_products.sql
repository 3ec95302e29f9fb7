-- Typed products with colour and category filled, and what the category was and would be by rule.
SELECT
    * REPLACE (
        coalesce(Color, 'N/A') AS Color,
        coalesce(given_category, rule_category) AS ProductCategoryName
    )
FROM (
    SELECT
        *,
        ProductCategoryName AS given_category,
        CASE
            WHEN ProductSubCategoryName IN (
                'Gloves', 'Shorts', 'Socks', 'Tights', 'Vests', 'Caps', 'Jerseys', 'Bib-Shorts'
            ) THEN 'Clothing'
            WHEN ProductSubCategoryName IN (
                'Locks', 'Lights', 'Headsets', 'Helmets', 'Pedals', 'Pumps', 'Panniers',
                'Bottles and Cages', 'Bike Racks', 'Cleaners', 'Bike Stands', 'Hydration Packs',
                'Fenders'
            ) THEN 'Accessories'
            WHEN contains(ProductSubCategoryName, 'Frames') OR ProductSubCategoryName IN (
                'Wheels', 'Saddles', 'Forks', 'Derailleurs', 'Brakes', 'Cranksets', 'Chains',
                'Bottom Brackets', 'Tires and Tubes'
            ) THEN 'Components'
        END AS rule_category
    FROM typed_products
)
