SELECT DISTINCT request_id, address, requested_at FROM forecast_requests
