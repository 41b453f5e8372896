SELECT probe_id, status,
    printf('[%s] %-4s | %s | %s', strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S'), status, url,
        if(status = 'DOWN',
            printf('Connection failed (curl exit code: %d)', exit_code),
            printf('HTTP %03d', coalesce(http_code, 0)))) AS line
FROM {{classified_probes}}
