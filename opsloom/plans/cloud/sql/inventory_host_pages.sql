SELECT DISTINCT resource_id,
    E'<!DOCTYPE html>\n<title>It works</title>\n<p>'
        || concat('Served by ', name, ' (', resource_id, ') at ', public_ip, ' in ', region, '.')
            .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        || E'</p>\n' AS page
FROM cloud_resources
WHERE side = 'actual' AND kind = 'instance' AND state = 'running'
    AND tags['Ansible'] = 'true' AND tags['Role'] = 'webserver'
