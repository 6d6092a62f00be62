make_timestamp(created_utc * 1000000)::DATE
