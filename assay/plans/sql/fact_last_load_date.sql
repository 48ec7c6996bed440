-- Reference result of the fact last load date report.
SELECT strftime(max(src_load_dt_bex), '%Y-%m-%d') AS last_load_date FROM profit_lines
