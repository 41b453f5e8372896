SELECT email, row_id,
    concat_ws(chr(10), '🆕 New Support Request!', '',
        concat('👤 Name: ', name), concat('📧 Email: ', email), concat('🔧 Type: ', request_type),
        concat('📝 Description: ', description), concat('🚨 Priority: ', priority), concat('🕐 Time: ', sent_time)
    ) AS notice
FROM {{storable_requests}} WHERE turn = 1
