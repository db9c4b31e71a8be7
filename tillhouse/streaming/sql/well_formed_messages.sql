SELECT *
FROM sale_messages
WHERE CASE WHEN json_valid(payload)
           THEN json_type(payload) = 'OBJECT' AND list_unique(json_keys(payload)) = len(json_keys(payload)) END
