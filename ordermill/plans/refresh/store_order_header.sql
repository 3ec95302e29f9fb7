SELECT * EXCLUDE (ChangeID, IsDeleted, is_current, is_month_only)
FROM typed_headers
WHERE ChangeID IS NULL
