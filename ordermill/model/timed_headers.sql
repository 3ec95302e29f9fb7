-- Typed headers under their published names, with the lead time counted day by day.
SELECT
    * RENAME (Freight AS TotalOrderFreight, ModifiedDate AS ModifiedDate_header),
    len([day FOR day IN range(OrderDate::DATE, ShipDate::DATE, INTERVAL 1 DAY) IF isodow(day) < 6])
    - len([day FOR day IN range(OrderDate::DATE, ShipDate::DATE, -INTERVAL 1 DAY) IF isodow(day) < 6])
        AS LeadTimeInBusinessDays
FROM typed_headers
