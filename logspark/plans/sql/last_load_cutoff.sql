SELECT max(max_t_at_load_start) AS cutoff FROM load_history
