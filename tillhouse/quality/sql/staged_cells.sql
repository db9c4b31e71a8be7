-- uses: declared_columns
-- Every value of the staging table as text, beside its column's declaration. An empty table has no cells present.
SELECT *
FROM (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::TEXT FROM staged_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
RIGHT JOIN declared_columns USING (column_name)
