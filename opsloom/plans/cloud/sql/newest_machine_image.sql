SELECT region, resource_id, name, created_at FROM cloud_resources
WHERE side = 'actual' AND kind = 'image' AND created_at IS NOT NULL AND name GLOB 'al2023-ami-*-kernel-*-x86_64'
    AND settings['owner'] = 'amazon' AND settings['virtualization'] = 'hvm'
QUALIFY row_number() OVER (PARTITION BY region ORDER BY created_at DESC, resource_id) = 1
