SELECT * EXCLUDE (ChangeID, IsDeleted, is_current, given_category, rule_category)
FROM filled_products
WHERE ChangeID IS NULL
