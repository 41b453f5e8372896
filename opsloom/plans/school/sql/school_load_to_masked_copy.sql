SELECT DISTINCT * FROM {{masked_family_report}}
WHERE parent_name IN (
    SELECT 'Parent' || id FROM {{school_load}} WHERE table_name = 'parents' AND outcome = 'loaded'
)
