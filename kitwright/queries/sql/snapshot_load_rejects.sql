SELECT * FROM ${judged_status} WHERE reject_reason IS NOT NULL
