SELECT load_id, strftime(make_timestamp(t_load_start * 1000000), '%Y-%m-%d %H:%M:%S') AS t_load_start_text, strftime(make_timestamp(t_load_end * 1000000), '%Y-%m-%d %H:%M:%S') AS t_load_end_text,
       strftime(make_timestamp(max_t_at_load_start * 1000000), '%Y-%m-%d %H:%M:%S') AS max_t_at_load_start_text, t_load_start, t_load_end, max_t_at_load_start
FROM load_history
