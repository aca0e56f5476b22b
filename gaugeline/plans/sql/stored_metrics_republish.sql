-- Merging into an empty object drops the null fields.
SELECT row_key AS message_key, json_merge_patch('{}', to_json({
    'hostname': hostname,
    '@timestamp': sample_time,
    'dstat': {
        'total_cpu_usage': {
            'usr': cpu_usage_usr, 'sys': cpu_usage_sys, 'idl': cpu_usage_idl,
            'wai': cpu_usage_wai, 'hiq': cpu_usage_hiq, 'siq': cpu_usage_siq
        },
        'memory_usage': {
            'used': mem_usage_used, 'buff': mem_usage_buff, 'free': mem_usage_free,
            'cach': mem_usage_cach
        },
        'dsk/total': {
            'writ': dsk_total_writ, 'read': dsk_total_read
        },
        'paging': {
            'in': paging_usage_in, 'out': paging_usage_out
        },
        'net/total': {
            'recv': net_total_recv, 'send': net_total_send
        },
        'system': {
            'int': system_usage_int, 'csw': system_usage_csw
        }
    }
}))::VARCHAR AS payload
FROM stored_metrics
