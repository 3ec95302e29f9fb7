SELECT * EXCLUDE (IsDeleted, is_current, given_category, rule_category)
FROM filled_products
QUALIFY count(ChangeID) OVER (PARTITION BY ProductID) = 0 OR (is_current AND NOT IsDeleted)
