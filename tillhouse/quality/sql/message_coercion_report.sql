-- uses: message_values
SELECT column_name AS field_name,
       (SELECT count(*) FROM well_formed_messages) - count(written) AS absent,
       count(*) FILTER (written = '') AS empty,
       count(reading) AS parsed,
       count(*) FILTER (written <> '' AND reading IS NULL) AS failed
FROM declared_columns LEFT JOIN message_values USING (column_name)
WHERE kind <> 'string'
GROUP BY column_name
