SELECT DISTINCT md5(device_type || '-' || os) AS device_sk, device_type, os
FROM {{ base_viewing_logs }}
WHERE device_type IS NOT NULL AND os IS NOT NULL
