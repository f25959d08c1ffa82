SELECT * REPLACE (nullif(bus_stop_code, '') AS bus_stop_code, nullif(service_no, '') AS service_no,
                  nullif(operator, '') AS operator)
FROM (${numbered_kpis})
