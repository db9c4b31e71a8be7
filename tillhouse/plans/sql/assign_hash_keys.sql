-- uses: staged_keys
SELECT dimension,
       sha256(array_to_string([coalesce(length(part) || ':' || part, '-') FOR part IN parts], '|')) AS hash_key,
       count(*) AS staged_rows
FROM staged_keys
GROUP BY dimension, parts
