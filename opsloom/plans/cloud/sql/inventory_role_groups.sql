SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (
    SELECT DISTINCT resource_id, if(tags['Role'] <> '', 'role_' || tags['Role'], 'ungrouped') AS group_name,
        public_ip AS host_address
    FROM cloud_resources
    WHERE side = 'actual' AND kind = 'instance' AND region = 'eu-central-1' AND state = 'running'
        AND tags['Ansible'] = 'true'
)
