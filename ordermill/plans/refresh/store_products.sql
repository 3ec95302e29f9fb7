SELECT * EXCLUDE (ChangeID, IsDeleted, is_current)
FROM typed_products
WHERE ChangeID IS NULL
