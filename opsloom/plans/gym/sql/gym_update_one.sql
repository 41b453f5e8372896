WITH marked AS (
    SELECT *, doc_id IS NOT DISTINCT FROM min(if(client_id = 3 AND type = 'monthly', doc_id, NULL)) OVER ()
        AS updated
    FROM {{gym_documents}} WHERE collection_name = 'memberships'
)
SELECT doc_id, if(updated, 'premium', type) AS membership_type, field_count, updated FROM marked
