SELECT line_id, received_at, line_text, reason FROM screened_feed WHERE reason IS NOT NULL
