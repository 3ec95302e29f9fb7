SELECT * EXCLUDE (ChangeID, IsDeleted, is_current, TotalLineExtendedPrice)
FROM typed_lines
WHERE ChangeID IS NULL
