SELECT request_id, is_valid, bad_fields, if(is_valid, 200, 422) AS status_code FROM checked_requests
