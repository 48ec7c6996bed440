-- Reference result of the program violation summary report.
SELECT lead, lead_name, count(account) AS count_of_account FROM {program_violations} GROUP BY lead, lead_name
