SELECT * EXCLUDE (reject_reason) FROM ${judged_status} WHERE reject_reason IS NULL
